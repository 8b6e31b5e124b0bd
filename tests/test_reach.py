"""Counts of different employees from sketches, against exact ones."""

from __future__ import annotations

import datetime as dt
import os

from datafolder import data_root
from jobs import job
from vigil.operators.reach import count_between, employee_reach, employee_sketches
from vigil.sources.checklog import read_check_log, with_check_date


def people_by_day(rows):
    """{factory or None for all: {day: employees}}"""
    out: dict = {None: {}}
    for factory, day, name in rows:
        if day is not None and name is not None:
            for key in {factory, None}:
                out.setdefault(key, {}).setdefault(day, set()).add(name)
    return out


def test_counts_are_close_to_exact_ones(spark):
    for folder in ("sf0.01", "odd"):
        data = os.path.join(data_root(), folder)
        log = with_check_date(read_check_log(spark, data)).select("factory", "check_date", "employee_name")
        exact = people_by_day(log.collect())
        found = job("employee_reach")(spark, data).collect()
        assert {(r["factory"], r["check_date"]) for r in found} == {(f, d) for f, days in exact.items() for d in days}
        assert len(found) == sum(map(len, exact.values()))
        errors = []
        for r in found[::7]:
            days = exact[r["factory"]]
            for span in (1, 7, 30, 365):
                seen = set().union(*[days.get(r["check_date"] - dt.timedelta(back), ()) for back in range(span)])
                errors.append(abs(r[f"employees_{span}"] - len(seen)) / len(seen))
        assert max(errors) <= 0.1 and sum(errors) / len(errors) <= 0.03


def test_any_range_follows_from_the_sketches(spark):
    day = lambda d: dt.date(2024, 1, d)
    rows = [("1", day(1), "Ada"), ("1", day(3), "Ada"), ("1", day(3), "Ben"), ("1", day(9), "Cem"), (None, day(3), "Dee"), ("2", day(3), None)]
    sketches = employee_sketches(spark.createDataFrame(rows, "factory string, check_date date, employee_name string"))
    assert {r["factory"]: r["employees"] for r in count_between(sketches, day(1), day(8)).collect()} == {"1": 2, None: 1}
    found = {(r["factory"], r["check_date"].day): tuple(r)[2:] for r in employee_reach(sketches, [1, 3, 7]).collect()}
    assert found == {("1", 1): (1, 1, 1), ("1", 3): (2, 2, 2), ("1", 9): (1, 1, 3), (None, 1): (1, 1, 1), (None, 3): (3, 3, 3), (None, 9): (1, 1, 4)}
