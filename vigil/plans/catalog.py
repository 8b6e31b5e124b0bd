"""The catalog of jobs: every function of ``(spark, data_dir)`` in the job modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from vigil.plans import dashboard, ingest, publish, refresh, saved_views

MODULES = (dashboard, saved_views, publish, refresh, ingest)


def jobs() -> dict[str, Callable]:
    """Job name to function of ``(spark, data_dir)``."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    out[name] = fn
    return out
