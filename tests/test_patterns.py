"""Violation patterns and repeat violations on small made-up logs."""

from __future__ import annotations

import datetime as dt

from vigil.operators.patterns import violation_patterns
from vigil.operators.repeats import repeat_violations

LOG = "employee_name string, shift string, factory string, department string, camera string, violation_type string"


def test_only_values_that_add_something_appear(spark):
    # Ada violates only at night; camera c9 stands in one unit, so the unit adds nothing to it.
    rows = [("Ada", "Night", "1", "1", "c1", None)] * 30 + [("Ada", "Day", "1", "1", "c1", "Compliant")] * 30
    rows += [("Ben", "Night", "1", "1", "c1", "Compliant")] * 40 + [("Cem", "Day", "2", "2", "c9", "No Vest")] * 20
    found = violation_patterns(spark.createDataFrame(rows, LOG)).drop("violation_checks").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("Ada", "Night", None, None, None, 30, 100.0), (None, None, "2", None, None, 20, 100.0), (None, None, None, "2", None, 20, 100.0),
        (None, None, None, None, "c9", 20, 100.0), ("Cem", None, None, None, None, 20, 100.0),
    ], key=str)
    assert violation_patterns(spark.createDataFrame([], LOG)).count() == 0


def test_previous_violations_across_months_and_copies(spark):
    day = lambda m, d: dt.datetime(2024, m, d, 8)
    rows = [(1, "Ada", day(1, 5), "Other"), (2, "Ada", day(1, 9), None), (3, "Ada", day(1, 9), None), (4, "Ada", day(4, 1), "Other"),
            (5, "Ada", day(4, 1), None), (6, "Ada", day(4, 2), "Compliant"), (7, "Ben", day(4, 1), "Other"), (8, None, day(4, 1), "Other"),
            (9, "Ben", None, "Other"), (10, "Ben", dt.datetime(1970, 1, 1), "Other")]
    df = spark.createDataFrame(rows, "check_id bigint, employee_name string, check_ts timestamp_ntz, violation_type string")
    found = {r["check_id"]: (r["previous_ts"], r["previous_same_ts"]) for r in repeat_violations(df).collect()}
    assert found == {
        1: (None, None), 2: (day(1, 5), None), 3: (day(1, 5), None), 4: (day(1, 9), day(1, 5)), 5: (day(1, 9), day(1, 9)), 7: (None, None),
    }
