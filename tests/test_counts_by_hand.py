"""Every breakdown of a six-row log, counted by hand.  All checks are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from vigil.operators import counts, filters, rates
from vigil.sources.checklog import with_check_date, with_month

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 2)
ROWS = [
    (JAN, "Ada", "Day", "1", "1", "c1", "Compliant"),
    (JAN, "Ada", "Day", "1", "1", "c1", "No Vest"),
    (JAN, "Ben", "Night", "1", "2", "c2", "No Vest"),
    (FEB, None, "Night", "2", "1", "c2", "Compliant"),
    (FEB, "Ben", "Night", "2", "1", "c2", None),
    (FEB, "Ada", "Day", "1", "1", "c1", "Compliant"),
]

# Operator -> what it counts for violations and for compliant checks.
EXPECTED = {
    counts.counts_by_factory_shift: ({("1", "Day"): 1, ("1", "Night"): 1, ("2", "Night"): 0}, {("1", "Day"): 2, ("2", "Night"): 1}),
    counts.counts_by_department: ({"1": 1, "2": 1}, {"1": 2}),
    counts.counts_by_shift: ({"Day": 1, "Night": 1}, {"Day": 2, "Night": 0}),
    counts.counts_by_date: ({JAN: 2, FEB: 0}, {JAN: 1, FEB: 1}),
    counts.counts_by_unit: ({("1", "1"): 1, ("1", "2"): 1, ("2", "1"): 0}, {("1", "1"): 2, ("2", "1"): 0}),
    counts.counts_by_department_shift: ({("1", "Day"): 1, ("2", "Night"): 1, ("1", "Night"): 0}, {("1", "Day"): 2, ("1", "Night"): 1}),
    counts.factory_trend: ({(JAN, "1"): 2, (FEB, "2"): 0}, {(JAN, "1"): 1, (FEB, "2"): 1, (FEB, "1"): 1}),
    counts.employee_trend: ({(JAN, "Ada"): 1, (JAN, "Ben"): 1, (FEB, "Ben"): 0}, {(JAN, "Ada"): 1, (FEB, "Ada"): 1}),
    counts.counts_by_employee_type: ({("Ada", "No Vest"): 1, ("Ben", "No Vest"): 1}, {("Ada", "Compliant"): 2}),
    counts.counts_by_shift_type: ({("Day", "No Vest"): 1, ("Night", "No Vest"): 1}, {("Day", "Compliant"): 2, ("Night", "Compliant"): 1}),
    counts.counts_by_date_type: ({(JAN, "No Vest"): 2}, {(JAN, "Compliant"): 1, (FEB, "Compliant"): 2}),
    counts.counts_by_camera_type: ({("c1", "No Vest"): 1, ("c2", "No Vest"): 1}, {("c1", "Compliant"): 2, ("c2", "Compliant"): 1}),
    counts.counts_by_department_type: ({("1", "No Vest"): 1, ("2", "No Vest"): 1}, {("1", "Compliant"): 3}),
}


@pytest.fixture(scope="module")
def log(spark):
    rows = [(dt.datetime.combine(day, dt.time(8)), *rest) for day, *rest in ROWS]
    names = "employee_name string, shift string, factory string, department string, camera string, violation_type string"
    return with_check_date(spark.createDataFrame(rows, f"check_ts timestamp_ntz, {names}"))


@pytest.mark.parametrize("operator", EXPECTED, ids=lambda f: f.__name__)
def test_counts(log, operator):
    found: dict = {"violation": {}, "compliance": {}}
    for mode, *key, count in map(tuple, operator(log).collect()):
        found[mode][key[0] if len(key) == 1 else tuple(key)] = count
    assert (found["violation"], found["compliance"]) == EXPECTED[operator]


def test_shares_rates_and_frequencies(log):
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(counts.type_distribution(log)) == [("compliance", "Compliant", 3, 1.0), ("violation", "No Vest", 2, 1.0)]
    assert rows(counts.count_by(log, ["camera", "shift"])) == [("c1", "Day", 3), ("c2", "Night", 3)]
    assert rows(rates.daily_rate(log).where("mode = 'compliance'").drop("rate")) == [("compliance", JAN, 3, 1), ("compliance", FEB, 3, 2)]
    assert rows(rates.shift_productivity(log).where("mode = 'violation'")) == [
        ("violation", "Day", "1", "1", 3, 1, pytest.approx(100 / 3)), ("violation", "Night", "1", "2", 1, 1, 100.0), ("violation", "Night", "2", "1", 2, 1, 50.0),
    ]
    assert rows(filters.date_bounds(log)) == [(JAN, FEB)]
    assert rows(with_month(log).select("month").distinct()) == [("2024-01",), ("2024-02",)]
