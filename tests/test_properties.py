"""Properties over random check logs: rates sum, counts add up, partitioning
does not matter."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edge import edge_log
from vigil.operators import counts, forecast, rates
from vigil.sources.checklog import dated, with_check_date

# Random rows, made up for the tests, including nulls and dirty labels.
ROW = st.tuples(
    st.integers(1, 10_000),
    st.dates(dt.date(2023, 1, 1), dt.date(2024, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["Ada", "Ben", " Ada", None]),
    st.sampled_from(["Morning", "Evening", "Night", "morning", None]),
    st.sampled_from(["1", "2", None]),
    st.sampled_from(["1", "2", "3"]),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["Compliant", "No Helmet", "Other", "compliant", "Compliant ", None]),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_two_rates_sum_to_100(spark, rows):
    got = {r["category"]: r["rate"] for r in rates.risk_summary(edge_log(spark, rows)).collect()}
    assert abs(got["Compliance"] + got["Violation"] - 100.0) < 1e-9


@SETTINGS
@given(st.lists(ROW, min_size=0, max_size=40))
def test_breakdown_counts_add_up_to_rows_with_keys(spark, rows):
    log = with_check_date(dated(edge_log(spark, rows)))
    total = sum(r["count"] for r in counts.counts_by_type(log).collect())
    assert total == sum(1 for r in rows if r[7] is not None)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_repartitioning_changes_nothing(spark, rows):
    log = with_check_date(dated(edge_log(spark, rows)))
    a = sorted(map(tuple, forecast.next_month_prediction(log, ["factory"]).collect()))
    b = sorted(map(tuple, forecast.next_month_prediction(log.repartition(5), ["factory"]).collect()))
    assert a == b


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_predictions_stay_in_range_and_growth_telescopes(spark, rows):
    log = with_check_date(dated(edge_log(spark, rows)))
    for r in forecast.next_month_prediction(log, ["department"]).collect():
        assert 0.0 <= r["prediction"] <= 100.0
    g = rates.monthly_growth(log).where(F.col("mode") == "violation").orderBy("month").collect()
    assert abs(sum(r["growth"] for r in g) - (g[-1]["rate"] - g[0]["rate"])) < 1e-9
