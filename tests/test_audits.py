"""Data-quality audits on small logs made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from edge import edge_log
from vigil.operators.counts import camera_unit_mismatch, employee_label_variants, late_arrival_profile

ROWS = [
    (1, "2024-01-01", "Ada", "Morning", "1", "1", "F1-D1-CAM01", "Compliant"),
    (2, "2024-01-01", " Ada ", "Morning", "1", "2", "F1-D1-CAM02", "Compliant"),
    (3, "2024-01-02", "ADA", "Night", "2", "1", "F3-GATE-CAM01", "No Vest"),
    (4, "2024-01-02", "Ben", "Night", "1", "1", "F1-GATE-CAM01", "No Vest"),
    (5, "2024-01-03", "Ben", "Night", "01", "1", "F1-D1-CAM01", None),
    (6, "2024-01-03", None, "Night", "1", "1", "side door", None),
]


def test_camera_unit_mismatch(spark):
    got = {(r["camera"], r["factory"], r["department"]): r["checks"] for r in camera_unit_mismatch(edge_log(spark, ROWS)).collect()}
    assert got == {("F1-D1-CAM02", "1", "2"): 1, ("F3-GATE-CAM01", "2", "1"): 1}


def test_employee_label_variants(spark):
    got = {r["employee_name"]: (r["normalized_name"], r["variants"]) for r in employee_label_variants(edge_log(spark, ROWS)).collect()}
    assert got == {"Ada": ("ada", 3), " Ada ": ("ada", 3), "ADA": ("ada", 3)}


def test_late_arrival_profile(spark):
    log = edge_log(spark, ROWS).withColumn(
        "loaded_at", F.when(F.col("check_id") == 5, F.col("check_ts") + F.expr("INTERVAL 3 DAYS")).otherwise(F.col("loaded_at"))
    )
    got = {r["delay_days"]: (r["checks"], r["share"]) for r in late_arrival_profile(log).collect()}
    assert got == {0: (5, 5 / 6), 3: (1, 1 / 6)}


def test_repeated_check_audit(spark):
    from vigil.operators.counts import repeated_check_audit

    # Row 1 lands three times and row 6 (with nulls) twice; the rest once.
    # Each row lands on its own check day, so the two repeats fall on two days.
    log = edge_log(spark, ROWS + [ROWS[0], ROWS[0], ROWS[5]])
    got = {str(r["landing_date"]): (r["repeated_groups"], r["extra_copies"]) for r in repeated_check_audit(log).collect()}
    assert got == {"2024-01-01": (1, 2), "2024-01-03": (1, 1)}


def test_whole_rows_are_counted_only_where_their_copies_meet(spark):
    from vigil.operators.cleaning import clean_checks
    from vigil.operators.counts import repeated_check_audit

    # Nothing is grouped below the shuffle that brings copies together, so no task holds its whole split of the log.
    for job in (repeated_check_audit, clean_checks):
        plan = job(edge_log(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
        main = plan.split("BroadcastExchange")[0]
        assert main.rindex(" Exchange hashpartitioning(check_id") > main.rindex("HashAggregate(keys=[check_id"), plan


def test_camera_rate_pools_the_thirty_days_before(spark):
    import datetime as dt

    day = lambda text: dt.date.fromisoformat(text)
    rows = [("C", day("2024-01-01"), "Other"), ("C", day("2024-01-01"), "Compliant"), ("C", day("2024-01-31"), None), ("C", day("2024-03-02"), "Compliant")]
    from vigil.operators.rates import camera_daily_rate

    df = spark.createDataFrame(rows, "camera string, check_date date, violation_type string")
    got = [tuple(r)[2:] for r in camera_daily_rate(df).orderBy("check_date").collect()]
    assert got == [(2, 1, 50.0, 0, None), (1, 1, 100.0, 2, 50.0), (1, 0, 0.0, 0, None)]


def test_hours_outside_a_night_shift(spark):
    import datetime as dt

    from vigil.operators.counts import shift_hour_mismatch

    at = [dt.datetime(2024, 1, 1, h) for h in (5, 6, 21, 22)]
    df = spark.createDataFrame([(t, s) for t in at for s in ("Night", "night")], "check_ts timestamp_ntz, shift string")
    schedule = spark.createDataFrame([("Night", 22, 6)], "shift string, start_hour int, end_hour int")
    assert sorted(map(tuple, shift_hour_mismatch(df, schedule).collect())) == [("Night", 6, 1), ("Night", 21, 1)]
