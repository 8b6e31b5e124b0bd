"""Lookup of job functions by name."""

from __future__ import annotations

from vigil.plans.catalog import jobs


def job(name: str):
    return jobs()[name]
