"""Unusual days: planted on a made-up log of one factory."""

from __future__ import annotations

import datetime as dt

from vigil.operators.unusual import unusual_days

FIRST = dt.date(2024, 1, 1)


def log(spark, counts):
    """Made-up checks: {day number: (checks, violations)}."""
    rows = [("1", dt.datetime.combine(FIRST + dt.timedelta(day), dt.time(8)), "Other" if k < v else "Compliant") for day, (n, v) in counts.items() for k in range(n)]
    return spark.createDataFrame(rows, "factory string, check_ts timestamp_ntz, violation_type string")


def found(df):
    return sorted(((r["check_date"] - FIRST).days, r["measure"], r["day_count"], r["normal"]) for r in unusual_days(df).collect())


def test_planted_days(spark):
    weekend = lambda day: day % 7 >= 5  # half as many checks, which is normal for these days
    usual = {day: (20, 4) if weekend(day) else (40, 8) for day in range(100)}
    assert found(log(spark, usual)) == []
    odd = usual | {70: (40, 25), 75: (60, 4), 80: (0, 0), 10: (90, 90)}  # day 10 has too few weeks before it
    assert found(log(spark, odd)) == [(70, "violations", 25, 8.0), (75, "checks", 60, 20.0), (80, "checks", 0, 40.0)]
    # What comes later changes no earlier day.
    assert found(log(spark, {day: n for day, n in odd.items() if day <= 76})) == found(log(spark, odd))[:2]
