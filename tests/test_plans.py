"""Physical plans: pushdown, pruning, one shuffle per aggregate, no Python
evaluation outside the forecast fit and no pairwise join over the log."""

from __future__ import annotations

import pytest

from jobs import job


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def operators(df) -> list[str]:
    """Operator names of the plan tree, one per node."""
    tree = plan(df).split("\n\n")[0]
    names = []
    for line in tree.splitlines():
        text = line.lstrip(" :+-*").strip()
        if text and text[0].isalpha():
            names.append(text.rsplit(" (", 1)[0])
    return names


def test_counts_push_filters_and_prune_columns(spark, sf001):
    df = job("counts_by_factory")(spark, sf001)
    p = plan(df)
    assert "PushedFilters: [IsNotNull(check_ts), IsNotNull(factory)]" in p
    assert "source_file" not in p and "loaded_at" not in p
    assert operators(df).count("Exchange") == 1
    assert "Python" not in p


def test_date_range_reaches_the_scan(spark, sf001):
    p = plan(job("filter_checks")(spark, sf001))
    assert "GreaterThanOrEqual(check_ts,2023-01-01T00:00)" in p and "LessThan(check_ts,2024-01-01T00:00)" in p
    assert "In(shift, [Morning,Night])" in p


@pytest.mark.parametrize(
    "name",
    ["unit_rate", "monthly_rate", "risk_summary", "department_shift_heatmap", "unit_monthly_growth", "type_distribution"],
)
def test_rate_jobs_stay_in_the_jvm(spark, sf001, name):
    assert "Python" not in plan(job(name)(spark, sf001))


def test_forecast_uses_one_vectorised_udf_after_two_small_shuffles(spark, sf001):
    df = job("employee_next_month_predictions")(spark, sf001)
    p = plan(df)
    ops = operators(df)
    assert ops.count("ArrowEvalPython") == 1 and ops.count("Exchange") == 2
    assert "ReadSchema: struct<check_ts:timestamp_ntz,employee_name:string,violation_type:string>" in p


def test_saved_views_join_checks_by_hash_not_by_pairs(spark, sf001):
    ops = operators(job("kpi_by_saved_filter")(spark, sf001))
    assert any(o.startswith("BroadcastHashJoin LeftOuter") for o in ops)
    # The only nested-loop join pairs the per-day counts with the views that
    # restrict nothing but dates; the log itself is scanned once.
    assert sum(o.startswith("BroadcastNestedLoopJoin") for o in ops) <= 1
    scans = [line for line in plan(job("kpi_by_saved_filter")(spark, sf001)).splitlines() if "ppe_checks.parquet" in line]
    assert len(scans) == 1


def test_saved_views_count_the_log_before_they_move_it(spark, sf001):
    """Below the first exchange over the log there is an aggregate, so no check is shuffled by itself."""
    from vigil.operators.views import view_monthly_measures
    from vigil.sources.checklog import read_table

    df = view_monthly_measures(read_table(spark, sf001, "ppe_checks"), read_table(spark, sf001, "saved_filters"))
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(k for k, line in enumerate(lines) if "FileScan" in line and "check_ts" in line)
    above = [line for line in reversed(lines[:scan]) if "Exchange" in line or "Aggregate" in line]
    assert "HashAggregate" in above[0] and "partial_count" in above[0]
