"""Page tables from measure cubes equal the same tables from check rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import normalise
from edge import EDGE_ROWS, edge_log
from vigil.operators import counts, filters, forecast, rates
from vigil.operators.filters import Filters
from vigil.plans.publish import page_tables
from vigil.sources.checklog import dated, with_check_date


def from_rows(log, flt):
    kept = with_check_date(filters.apply_filters(log, flt))
    whole_dated = with_check_date(dated(log))
    return {
        "overview/kpi_summary": forecast.kpi_summary(kept),
        "overview/shift_totals": counts.shift_totals(kept),
        "employee/counts_by_employee": counts.counts_by_employee(kept),
        "employee/counts_by_employee_type": counts.counts_by_employee_type(kept),
        "time_series/counts_by_date": counts.counts_by_date(kept),
        "camera/counts_by_camera": counts.counts_by_camera(kept),
        "combined/counts_by_department_shift": counts.counts_by_department_shift(log),
        "combined/employee_trend": counts.employee_trend(whole_dated),
        "critical_zone/critical_zones": rates.critical_zones(log),
        "targets/overall_target": rates.overall_target(log),
        "predictive/forecast_series": forecast.forecast_series(kept),
        "risk_radar/department_outcome_mix": rates.department_outcome_mix(kept),
        "risk_radar/low_performing_departments": rates.low_performing_departments(kept),
        "association/department_shift_heatmap": rates.department_shift_heatmap(kept),
        "association/type_distribution": counts.type_distribution(kept),
    }


@pytest.mark.parametrize(
    "flt",
    [Filters(), Filters(start=dt.date(2023, 12, 1), shifts=("Morning", "Evening")), Filters(employees=("Ada", None))],
)
def test_cube_tables_equal_row_tables(spark, flt):
    # Repeat some rows and blank one time stamp, so nulls and repeats flow through the cubes.
    log = edge_log(spark, EDGE_ROWS + EDGE_ROWS[:3])
    log = log.withColumn("check_ts", F.when(F.col("check_id") == 2, F.lit(None)).otherwise(F.col("check_ts")))
    expected_tables = from_rows(log, flt)
    cube_tables = page_tables(log, flt, names=set(expected_tables))
    for name, expected in expected_tables.items():
        got = cube_tables[name]
        assert got.columns == expected.columns, name
        assert normalise(map(tuple, got.collect())) == normalise(map(tuple, expected.collect())), name


def test_published_tables_read_back(spark, tmp_path):
    from vigil.plans.publish import publish_pages

    log = edge_log(spark)
    flt = Filters(shifts=("Morning",))
    written = dict(publish_pages(log, flt, str(tmp_path / "pages"), parallel=4))
    assert len(written) == 41
    zones = spark.read.parquet(written["critical_zone/critical_zones"])
    assert normalise(map(tuple, zones.collect())) == normalise(map(tuple, rates.critical_zones(log).collect()))
    kpi = spark.read.parquet(written["overview/kpi_summary"]).where("mode = 'violation'").first()
    kept = with_check_date(filters.apply_filters(log, flt))
    assert kpi["total_checks"] == kept.count()


# Page table -> registered job with the same result when no filter is set.
SAME_AS_JOB = {
    "overview/kpi_summary": "kpi_summary",
    "overview/counts_by_factory_shift": "counts_by_factory_shift",
    "overview/factory_totals": "factory_totals",
    "overview/shift_totals": "shift_totals",
    "employee/counts_by_employee": "counts_by_employee",
    "employee/counts_by_employee_type": "counts_by_employee_type",
    "unit/counts_by_department": "counts_by_department",
    "time_series/counts_by_date_type": "counts_by_date_type",
    "camera/counts_by_camera": "counts_by_camera",
    "combined/counts_by_department_shift": "counts_by_department_shift",
    "combined/factory_trend": "factory_trend",
    "combined/employee_trend": "employee_trend",
    "critical_zone/critical_zones": "critical_zones",
    "targets/unit_targets": "unit_targets",
    "targets/overall_target": "overall_target",
    "time_tracking/daily_rate": "daily_rate",
    "predictive/forecast_series": "forecast_series",
    "growth/growth_vs_baseline": "growth_vs_baseline",
    "risk_radar/department_outcome_mix": "department_outcome_mix",
    "association/department_shift_heatmap": "department_shift_heatmap",
}


def test_cube_pages_equal_the_jobs_on_real_tables(spark, sf001):
    from jobs import job
    from vigil.sources.checklog import read_check_log

    tables = page_tables(read_check_log(spark, sf001), Filters(), names=set(SAME_AS_JOB))
    for page, name in SAME_AS_JOB.items():
        got = normalise(map(tuple, tables[page].collect()))
        assert got == normalise(map(tuple, job(name)(spark, sf001).collect())), page
