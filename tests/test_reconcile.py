"""Consistent forecasts: they agree, keep the bounds, and no small change makes them better."""

from __future__ import annotations

import os

import numpy as np
import pytest

from datafolder import data_root
from jobs import job
from vigil.operators.reconcile import agree


def loss(values, factory, checks, units, factories, whole):
    sizes = np.bincount(factory, checks)
    means = np.bincount(factory, checks * values) / sizes
    return (checks * (values - units) ** 2).sum() + (sizes * (means - factories) ** 2).sum() + checks.sum() * (np.average(values, weights=checks) - whole) ** 2


def test_no_change_lowers_the_sum():
    r = np.random.default_rng(4)
    for k in range(40):
        n = int(r.integers(1, 9))
        factory = np.unique(r.integers(0, 3, n), return_inverse=True)[1]
        checks = r.integers(1, 1000, n).astype(float)
        spread = 100 if k % 2 else 1  # half of the cases press against the bounds
        units = np.clip(r.normal(50, spread, n), 0, 100)
        factories, whole = np.clip(r.normal(50, spread, factory.max() + 1), 0, 100), float(np.clip(r.normal(50, spread), 0, 100))
        problem = (factory, checks, units, factories, whole)
        best = agree(*problem)
        assert best.min() >= 0 and best.max() <= 100
        least = loss(best, *problem)
        for step in (1e-3, 0.1, 5):
            for _ in range(60):
                other = np.clip(best + r.normal(0, step, n), 0, 100)
                assert loss(other, *problem) >= least - 1e-7 * max(1.0, least)


def test_forecasts_that_agree_stay():
    factory, checks, units = np.array([0, 0, 1]), np.array([1.0, 3.0, 4.0]), np.array([10.0, 30.0, 0.0])
    assert agree(factory, checks, units, np.array([25.0, 0.0]), 12.5) == pytest.approx(units, abs=1e-12)


def test_levels_are_means_of_their_units(spark):
    rows = job("consistent_forecasts")(spark, os.path.join(data_root(), "sf0.001")).toPandas()
    predicted = job("unit_next_month_predictions")(spark, os.path.join(data_root(), "sf0.001")).toPandas()
    for mode, nodes in rows.groupby("mode"):
        units = nodes[nodes["department"].notna()]
        for _, node in nodes[nodes["department"].isna()].iterrows():
            mine = units if node["factory"] is None else units[units["factory"] == node["factory"]]
            assert node["total_checks"] == mine["total_checks"].sum()
            assert node["consistent_prediction"] == pytest.approx(np.average(mine["consistent_prediction"], weights=mine["total_checks"]))
        both = units.merge(predicted[predicted["mode"] == mode], on=["factory", "department"])
        assert len(both) == len(units) and np.allclose(both["prediction_x"], both["prediction_y"])
