"""Jobs that write tables: the conformed log, the unit scorecard and the
published dashboard pages.

Tables go under the session's shared checkpoint folder
(:func:`vigil.session.job_folder`) and each job returns the table it wrote,
read back, so downstream work starts from stored data rather than lineage.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.zones import mode_zone
from vigil.operators import cleaning, counts, filters, forecast, rates, reach
from vigil.operators.cube import EMPLOYEE_LABELS, UNIT_LABELS, check_cube
from vigil.operators.views import view_filters
from vigil.schema import COMPLIANCE, UNIT_TARGETS, VIOLATION
from vigil.session import job_folder
from vigil.sources.checklog import (
    dated,
    read_check_log,
    read_table,
    table_path,
    with_check_date,
    write_conformed_log,
)
from vigil.sources.uploads import accepted_rows, decode_uploads

CONFORMED_COLUMNS = (
    "check_id", "check_date", "employee_name", "shift", "factory",
    "department", "camera", "violation_type", "source_file", "loaded_at",
)


def conform_check_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed log and write it typed, partitioned by check month."""
    path = os.path.join(job_folder(spark, "conformed_log", data_dir), "table")
    write_conformed_log(read_check_log(spark, data_dir), path)
    return spark.read.parquet(path).select(*CONFORMED_COLUMNS)


def scorecard(df: DataFrame, targets=UNIT_TARGETS) -> DataFrame:
    """``{mode, factory, department, total_checks, relevant_checks, rate, zone,
    target_rate, gap, prediction}``: one line per unit.

    Counts, rate and forecast all come from the unit's monthly series, so the
    card costs one scan and two small shuffles.
    """
    by = ["factory", "department"]
    p = forecast.with_prediction(forecast.monthly_series(df, by))
    rate = F.col("relevant_checks").cast("double") / F.col("total_checks") * F.lit(100.0)
    target = F.when(F.col("mode") == VIOLATION, F.lit(float(targets[VIOLATION]))).otherwise(
        F.lit(float(targets[COMPLIANCE]))
    )
    card = p.select("mode", *by, "total_checks", "relevant_checks", rate.alias("rate"), "prediction")
    return card.select(
        "mode", *by, "total_checks", "relevant_checks", "rate",
        mode_zone(F.col("mode"), F.col("rate")).alias("zone"),
        target.alias("target_rate"),
        (F.col("rate") - target).alias("gap"),
        "prediction",
    )


def unit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unit scorecard as a table replaced on each run; return it."""
    path = os.path.join(job_folder(spark, "unit_scorecard", data_dir), "table")
    scorecard(with_check_date(dated(read_check_log(spark, data_dir)))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_check_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log without copies and with one spelling per label, and the checks without a usable time apart; return the former."""
    folder, log = job_folder(spark, "clean_log", data_dir), read_check_log(spark, data_dir)
    cleaning.without_usable_time(log).write.mode("overwrite").parquet(os.path.join(folder, "without_time"))
    rows, changes = cleaning.tidy_checks(log), os.path.join(folder, "spellings")
    cleaning.spellings(rows).write.mode("overwrite").parquet(changes)
    cleaning.respell(rows, spark.read.parquet(changes)).write.mode("overwrite").parquet(os.path.join(folder, "table"))
    return spark.read.parquet(os.path.join(folder, "table"))


def merge_uploads_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log and all accepted uploads as one log that counts each check once; return it."""
    path = os.path.join(job_folder(spark, "merged_log", data_dir), "table")
    uploads = accepted_rows(decode_uploads(read_table(spark, data_dir, "upload_files")))
    cleaning.merge_sources(read_check_log(spark, data_dir), uploads).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def employee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each day's employees per factory; return the counts of the last day, week, month and year."""
    path = os.path.join(job_folder(spark, "employee_sketches", data_dir), "table")
    reach.employee_sketches(with_check_date(read_check_log(spark, data_dir))).write.mode("overwrite").parquet(path)
    return reach.employee_reach(spark.read.parquet(path))


def page_tables(
    log: DataFrame, flt: filters.Filters, cubes: dict[str, DataFrame] | None = None, names=None
) -> dict[str, DataFrame]:
    """Every dashboard page's result tables for one filter set, both modes.

    Tables of the filtered rows honour the filter set; the preview, the
    combined trends, the zones and the overall target use the whole log, as
    the dashboard does.  Aggregates are taken from the measure cubes of
    :func:`page_cubes` (computed lazily when ``cubes`` is not given); only the
    previews read check rows.  ``names`` builds only those tables.
    """
    builders = _table_builders(log, flt, cubes)
    return {name: build() for name, build in builders.items() if names is None or name in names}


def _table_builders(log: DataFrame, flt: filters.Filters, cubes: dict[str, DataFrame] | None) -> dict:
    """Table name to a function building that table, so one page can be
    built without defining the others."""
    c = cubes or page_cubes(log, flt)
    kept, whole = c["kept_units"], c["whole_units"]
    whole_dated = whole.where(F.col("check_date").isNotNull())
    kept_emp, whole_emp = c["kept_employees"], c["whole_employees"]
    return {
        "overview/kpi_summary": lambda: forecast.kpi_summary(kept),
        "overview/counts_by_factory_shift": lambda: counts.counts_by_factory_shift(kept),
        "overview/factory_totals": lambda: counts.factory_totals(kept),
        "overview/shift_totals": lambda: counts.shift_totals(kept),
        "overview/first_rows": lambda: filters.first_rows(log),
        "overview/last_rows": lambda: filters.last_rows(log),
        "employee/counts_by_employee": lambda: counts.counts_by_employee(kept_emp),
        "employee/counts_by_employee_type": lambda: counts.counts_by_employee_type(kept_emp),
        "unit/counts_by_factory": lambda: counts.counts_by_factory(kept),
        "unit/counts_by_department": lambda: counts.counts_by_department(kept),
        "unit/counts_by_type": lambda: counts.counts_by_type(kept),
        "shift/counts_by_shift": lambda: counts.counts_by_shift(kept),
        "shift/counts_by_shift_type": lambda: counts.counts_by_shift_type(kept),
        "time_series/counts_by_date": lambda: counts.counts_by_date(kept),
        "time_series/counts_by_date_type": lambda: counts.counts_by_date_type(kept),
        "camera/counts_by_camera": lambda: counts.counts_by_camera(kept),
        "camera/counts_by_camera_type": lambda: counts.counts_by_camera_type(kept),
        "combined/counts_by_unit": lambda: counts.counts_by_unit(kept),
        "combined/counts_by_department_shift": lambda: counts.counts_by_department_shift(whole),
        "combined/factory_trend": lambda: counts.factory_trend(whole_dated),
        "combined/employee_trend": lambda: counts.employee_trend(whole_emp.where(F.col("check_date").isNotNull())),
        "critical_zone/unit_rate": lambda: rates.unit_rate(whole),
        "critical_zone/critical_zones": lambda: rates.critical_zones(whole),
        "targets/unit_targets": lambda: rates.unit_targets(kept),
        "targets/overall_target": lambda: rates.overall_target(whole),
        "targets/counts_by_type": lambda: counts.counts_by_type(whole_dated),
        "time_tracking/daily_rate": lambda: rates.daily_rate(kept),
        "shift_productivity/shift_productivity": lambda: rates.shift_productivity(kept),
        "predictive/monthly_rate": lambda: rates.monthly_rate(kept),
        "predictive/next_month_prediction": lambda: forecast.next_month_prediction(kept),
        "predictive/forecast_series": lambda: forecast.forecast_series(kept),
        "predictive/forecast_delta": lambda: forecast.forecast_delta(kept),
        "predictive/forecast_table": lambda: forecast.forecast_table(kept),
        "growth/monthly_growth": lambda: rates.monthly_growth(kept),
        "growth/growth_vs_baseline": lambda: rates.growth_vs_baseline(kept),
        "risk_radar/risk_summary": lambda: rates.risk_summary(kept),
        "risk_radar/department_outcome_mix": lambda: rates.department_outcome_mix(kept),
        "risk_radar/low_performing_departments": lambda: rates.low_performing_departments(kept),
        "association/counts_by_department_type": lambda: counts.counts_by_department_type(kept),
        "association/department_shift_heatmap": lambda: rates.department_shift_heatmap(kept),
        "association/type_distribution": lambda: counts.type_distribution(kept),
    }


# Filtered cubes and the whole-log cubes they can be narrowed from.
KEPT_CUBES = (("kept_units", "whole_units", UNIT_LABELS), ("kept_employees", "whole_employees", EMPLOYEE_LABELS))


def cube_covers(flt: filters.Filters, labels) -> bool:
    """Whether every list of the filter set restricts one of the cube's labels."""
    return all(col in labels for col, values in flt.lists().items() if values)


def narrow_cube(cube: DataFrame, flt: filters.Filters, labels) -> DataFrame | None:
    """The part of a whole-log cube a filter set keeps, or None when the
    filter set restricts a column the cube does not carry."""
    if not cube_covers(flt, labels):
        return None
    lists = {col: values for col, values in flt.lists().items() if values}
    day = F.col("check_date")
    out = cube.where(day.isNotNull())
    if flt.start is not None and flt.end is not None and flt.start > flt.end:
        return out.where(F.lit(False))
    if flt.start is not None:
        out = out.where(day >= F.lit(flt.start))
    if flt.end is not None:
        out = out.where(day <= F.lit(flt.end))
    for col, values in lists.items():
        out = out.where(filters.in_list(F.col(col), values))
    return out


def page_cubes(log: DataFrame, flt: filters.Filters, folder: str | None = None) -> dict[str, DataFrame]:
    """The four measure cubes behind the page tables: units and employees, of
    the filtered rows and of the whole log (null dates included).

    The whole-log cubes take one scan each; a filtered cube is narrowed from
    its whole-log cube when every list of the filter set is one of the cube's
    labels, and scanned from the filtered rows otherwise.  With ``folder`` the
    scanned cubes are written there (concurrently) and read back.
    """
    scanned = {"whole_units": check_cube(log, UNIT_LABELS), "whole_employees": check_cube(log, EMPLOYEE_LABELS)}
    for kept, _, labels in KEPT_CUBES:
        if not cube_covers(flt, labels):
            scanned[kept] = check_cube(filters.apply_filters(log, flt), labels)
    cubes = write_cubes(log.sparkSession, scanned, folder) if folder else scanned
    for kept, whole, labels in KEPT_CUBES:
        if kept not in cubes:
            cubes[kept] = narrow_cube(cubes[whole], flt, labels)
    return cubes


def write_cubes(spark: SparkSession, cubes: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each cube under ``folder/_cubes`` (concurrently) and return them
    read back, so the page tables start from the stored cubes, not the log."""

    def write(item):
        name, cube = item
        path = os.path.join(folder, "_cubes", name)
        cube.write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=len(cubes)) as pool:
        paths = dict(pool.map(write, cubes.items()))
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def publish_pages(log: DataFrame, flt: filters.Filters, folder: str, parallel: int = 8) -> list[tuple[str, str]]:
    """Write each page table to ``folder/<page>/<table>``; return (name, path) pairs.

    The log is scanned into four measure cubes, written first; the tables
    are then independent small jobs over the cubes, up to ``parallel`` of them
    submitted at once from a thread pool so the scheduler can overlap them.
    """
    cubes = page_cubes(log, flt, folder)
    builders = _table_builders(log, flt, cubes)

    def write(item):
        name, build = item
        path = os.path.join(folder, name)
        build().write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(write, builders.items()))


def publish_dashboard_tables(spark: SparkSession, data_dir: str, filter_id: int | None = None) -> DataFrame:
    """Publish every page table of one saved view; return ``{table, path, rows}``.

    Without ``filter_id`` the view with the smallest id is published.  The
    result lists each written table with its row count, read back from
    storage.
    """
    views = read_table(spark, data_dir, "saved_filters")
    if filter_id is None:
        filter_id = views.agg(F.min("filter_id")).first()[0]
    flt, _mode = view_filters(views, filter_id)
    folder = os.path.join(job_folder(spark, "dashboard_tables", table_path(data_dir, "ppe_checks")), str(filter_id))
    written = publish_pages(read_check_log(spark, data_dir), flt, folder)
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        for name, path in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Tables of each dashboard page, by page name.
PAGES = (
    "overview", "employee", "unit", "shift", "time_series", "camera", "combined", "critical_zone",
    "targets", "time_tracking", "shift_productivity", "predictive", "growth", "risk_radar", "association",
)


def report(log: DataFrame, page: str, flt: filters.Filters | None = None) -> dict[str, DataFrame]:
    """The result tables of one dashboard page, both modes, keyed by table name."""
    if page not in PAGES:
        raise ValueError(f"unknown page {page!r}; expected one of {PAGES}")
    builders = _table_builders(log, flt or filters.Filters(), None)
    prefix = page + "/"
    return {name[len(prefix):]: build() for name, build in builders.items() if name.startswith(prefix)}
