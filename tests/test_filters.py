"""Dashboard filter semantics: inclusive dates, exact lists, nulls, empties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from edge import EDGE_ROWS, edge_log
from vigil.operators.filters import Filters, apply_filters, filter_options, first_rows, last_rows, select_outcome


def ids(df):
    return sorted(r["check_id"] for r in df.select("check_id").collect())


def test_empty_lists_keep_every_dated_row(spark):
    assert ids(apply_filters(edge_log(spark), Filters())) == list(range(1, 26))


def test_end_date_keeps_any_time_of_that_day(spark):
    late = edge_log(spark, hour=23).withColumn("check_ts", F.col("check_ts") + F.expr("INTERVAL 59 MINUTES 59 SECONDS"))
    kept = apply_filters(late, Filters(start=dt.date(2024, 2, 29), end=dt.date(2024, 2, 29)))
    assert ids(kept) == [22, 23, 24, 25]


def test_inverted_range_keeps_nothing(spark):
    assert apply_filters(edge_log(spark), Filters(start=dt.date(2024, 1, 1), end=dt.date(2023, 1, 1))).count() == 0


def test_lists_match_exactly_and_null_element_matches_null(spark):
    log = edge_log(spark)
    assert ids(apply_filters(log, Filters(shifts=("morning",)))) == []
    assert ids(apply_filters(log, Filters(shifts=(None,)))) == [11]
    assert ids(apply_filters(log, Filters(factories=("3", None)))) == [8, 16, 24, 25]


def test_type_filter_shrinks_the_denominator(spark):
    from vigil.operators.rates import risk_summary

    kept = apply_filters(edge_log(spark), Filters(violation_types=("No Helmet",)))
    got = {r["category"]: r["rate"] for r in risk_summary(kept).collect()}
    assert got["Violation"] == 100.0


def test_dirty_outcome_labels_are_violations(spark):
    rows = [(1, "2024-01-01", "A", "Morning", "1", "1", "C", "compliant"),
            (2, "2024-01-01", "A", "Morning", "1", "1", "C", "Compliant "),
            (3, "2024-01-01", "A", "Morning", "1", "1", "C", "Compliant"),
            (4, "2024-01-01", "A", "Morning", "1", "1", "C", None)]
    modes = {r["check_id"]: r["mode"] for r in select_outcome(edge_log(spark, rows)).collect()}
    assert modes == {1: "violation", 2: "violation", 3: "compliance", 4: "violation"}


def test_filter_options_offer_null(spark):
    opts = {(r["dimension"], r["value"]) for r in filter_options(edge_log(spark)).collect()}
    assert ("employee_name", None) in opts and ("camera", None) in opts and ("shift", "Night") in opts


def test_preview_is_top_and_bottom_by_id(spark):
    log = edge_log(spark)
    assert ids(first_rows(log)) == [1, 2, 3, 4, 5]
    assert [r["check_id"] for r in last_rows(log).collect()] == [21, 22, 23, 24, 25]


def test_repeated_rows_count_twice(spark):
    from vigil.operators.counts import counts_by_type

    twice = edge_log(spark, EDGE_ROWS + EDGE_ROWS[:2])
    got = {r["violation_type"]: r["count"] for r in counts_by_type(twice).where("mode = 'violation'").collect()}
    assert got["No Helmet"] == 4


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from vigil.operators.rates import monthly_rate

    log = edge_log(spark, hour=23)
    flt = Filters(start=dt.date(2023, 12, 1), end=dt.date(2023, 12, 31))
    before = (ids(apply_filters(log, flt)), sorted(map(tuple, monthly_rate(log).collect())))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = (ids(apply_filters(log, flt)), sorted(map(tuple, monthly_rate(log).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after and before[0] == list(range(9, 17))
