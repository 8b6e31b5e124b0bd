"""Rate change points against trying every split of short series."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np

from vigil.operators.changepoints import best_periods, rate_change_points


def every_split(checks, violations):
    """The cheapest split by trying all, with the tie rules of the operator."""
    days, best = len(checks), None
    for size in range(days):
        for cuts in itertools.combinations(range(1, days), size):
            bounds, total = [0, *cuts, days], 0.0
            for a, b in zip(bounds, bounds[1:]):
                n, v = sum(checks[a:b]), sum(violations[a:b])
                total += 3 * math.log(days) - 2 * sum(x * math.log(x / n) for x in (v, n - v) if x)
            if best is None or total < best[0] - 1e-9:
                best = (total, [(a, b - 1) for a, b in zip(bounds, bounds[1:])])
    return best[1]


def test_best_split_of_all():
    r = np.random.default_rng(2)
    for k in range(150):
        days = int(r.integers(1, 11))
        rate = np.where(np.arange(days) < r.integers(0, days + 1), *r.random(2))
        checks = r.integers(1, 60, days)
        violations = r.binomial(checks, rate)
        assert best_periods(checks, violations) == every_split(checks.tolist(), violations.tolist()), k


def test_ties_take_the_earliest_change():
    # Made-up days: the middle one fits either side equally well.
    checks, violations = np.array([4, 2, 4]), np.array([0, 1, 4])
    assert best_periods(checks, violations) == every_split([4, 2, 4], [0, 1, 4]) == [(0, 0), (1, 2)]


def test_long_series_finds_planted_shifts():
    r = np.random.default_rng(8)
    checks = np.full(2500, 40)
    rate = np.repeat([0.2, 0.5, 0.3], [900, 600, 1000])
    found = best_periods(checks, r.binomial(checks, rate))
    assert [a for a, _ in found][0] == 0 and len(found) == 3
    assert abs(found[1][0] - 900) <= 3 and abs(found[2][0] - 1500) <= 3


def test_periods_cover_each_day_once(spark):
    rows = [("1", "2", dt.date(2024, 1, 1 + d), "Compliant" if d < 12 else None) for d in range(25) if d != 7 for _ in range(9)]
    rows += [("1", None, dt.date(2024, 1, 1), None), ("3", "1", None, None), ("3", "2", dt.date(2024, 5, 1), "Other")]
    df = spark.createDataFrame(rows, "factory string, department string, check_date date, violation_type string")
    found = sorted(map(tuple, rate_change_points(df).collect()))
    assert found == [
        ("1", "2", dt.date(2024, 1, 1), dt.date(2024, 1, 12), 99, 0, 0.0),
        ("1", "2", dt.date(2024, 1, 13), dt.date(2024, 1, 25), 117, 117, 100.0),
        ("3", "2", dt.date(2024, 5, 1), dt.date(2024, 5, 1), 1, 1, 100.0),
    ]
    assert rate_change_points(df.limit(0)).count() == 0
