"""Dashboard jobs over the check log: one function per result table.

Each job takes a Spark session and the folder that holds the tables
(``ppe_checks.parquet`` and friends) and returns a lazy DataFrame; nothing
runs until the caller acts on it.  Jobs on the filtered log use the default
date range, which drops checks without a time stamp; jobs marked *whole log*
use every landed row, as the dashboard's combined, zone and target pages do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import association, changepoints, counts, drivers, filters, forecast, labels, patterns, rates, reconcile, repeats, risk, unusual
from vigil.operators.filters import Filters
from vigil.sources.checklog import dated, read_check_log, read_table, with_check_date, with_month


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_check_log(spark, data_dir)


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_check_date(dated(_log(spark, data_dir)))


# -- overview page -----------------------------------------------------------

def counts_by_factory_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations or compliant checks per factory and shift."""
    return counts.counts_by_factory_shift(_dated(spark, data_dir))


def factory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-factory totals with the gauge scale."""
    return counts.factory_totals(_dated(spark, data_dir))


def shift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning and Evening totals with the gauge scale."""
    return counts.shift_totals(_dated(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five checks of the whole log in id order."""
    return filters.first_rows(_log(spark, data_dir))


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last five checks of the whole log in id order."""
    return filters.last_rows(_log(spark, data_dir))


# -- breakdown pages ---------------------------------------------------------

def counts_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations or compliant checks per employee."""
    return counts.counts_by_employee(_dated(spark, data_dir))


def counts_by_employee_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's relevant checks by outcome label."""
    return counts.counts_by_employee_type(_dated(spark, data_dir))


def counts_by_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed violations or identified compliant checks per factory."""
    return counts.counts_by_factory(_dated(spark, data_dir))


def counts_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed violations or identified compliant checks per department."""
    return counts.counts_by_department(_dated(spark, data_dir))


def counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant checks per outcome label."""
    return counts.counts_by_type(_dated(spark, data_dir))


def counts_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed violations or identified compliant checks per shift."""
    return counts.counts_by_shift(_dated(spark, data_dir))


def counts_by_shift_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shift's relevant checks by outcome label."""
    return counts.counts_by_shift_type(_dated(spark, data_dir))


def counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily typed violations or identified compliant checks."""
    return counts.counts_by_date(_dated(spark, data_dir))


def counts_by_date_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's relevant checks by outcome label."""
    return counts.counts_by_date_type(_dated(spark, data_dir))


def counts_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations or identified compliant checks per camera."""
    return counts.counts_by_camera(_dated(spark, data_dir))


def counts_by_camera_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each camera's relevant checks by outcome label."""
    return counts.counts_by_camera_type(_dated(spark, data_dir))


def counts_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed violations or identified compliant checks per unit."""
    return counts.counts_by_unit(_dated(spark, data_dir))


def counts_by_department_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed violations or compliant checks per department and shift, whole log."""
    return counts.counts_by_department_shift(_log(spark, data_dir))


def factory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily typed violations or compliant checks per factory."""
    return counts.factory_trend(_dated(spark, data_dir))


def employee_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily typed violations or compliant checks per employee."""
    return counts.employee_trend(_dated(spark, data_dir))


def counts_by_department_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant checks per department and outcome label."""
    return counts.counts_by_department_type(_dated(spark, data_dir))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each outcome label within its mode."""
    return counts.type_distribution(_dated(spark, data_dir))


def count_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of (camera, shift) pairs over the whole log."""
    return counts.count_by(_log(spark, data_dir), ["camera", "shift"])


# -- filters and whole-log summaries ----------------------------------------

def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest check date of the whole log."""
    return filters.date_bounds(_log(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the six filter dimensions."""
    return filters.filter_options(_log(spark, data_dir))


# The sample filter set of the filtered-rows job: calendar year 2023, the
# Morning and Night shifts, factories 1 and 3.
SAMPLE_FILTERS = Filters(
    start=dt.date(2023, 1, 1),
    end=dt.date(2023, 12, 31),
    shifts=("Morning", "Night"),
    factories=("1", "3"),
)


def filter_checks(spark: SparkSession, data_dir: str, flt: Filters = SAMPLE_FILTERS) -> DataFrame:
    """The rows one filter set keeps, every column unchanged."""
    return filters.apply_filters(_log(spark, data_dir), flt)


def select_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row tagged with the mode it is relevant to."""
    return filters.select_outcome(_log(spark, data_dir))


def checks_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check with its date and ``'YYYY-MM'`` month."""
    return with_month(_log(spark, data_dir)).select("check_id", "check_date", "month")


def check_log_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the landed log."""
    return filters.null_profile(_log(spark, data_dir))


def outcome_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outcome label with its count and whether it is known."""
    return counts.outcome_label_audit(_log(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks per whole-day landing delay, over the whole log."""
    return counts.late_arrival_profile(_log(spark, data_dir))


def employee_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee labels that differ only by spaces or case, over the whole log."""
    return counts.employee_label_variants(_log(spark, data_dir))


def repeated_check_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats of check rows per landing file and day, whole log."""
    return counts.repeated_check_audit(_log(spark, data_dir))


def camera_unit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks whose camera label names another unit than the row's, whole log."""
    return counts.camera_unit_mismatch(_log(spark, data_dir))


# -- rates, zones and targets -----------------------------------------------

def monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation or compliance rate per calendar month, the series behind the forecast."""
    return rates.monthly_rate(_dated(spark, data_dir))


def daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation or compliance rate per day."""
    return rates.daily_rate(_dated(spark, data_dir))


def shift_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation or compliance rate per shift, factory and department."""
    return rates.shift_productivity(_dated(spark, data_dir))


def unit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation or compliance rate per unit over the whole log."""
    return rates.unit_rate(_log(spark, data_dir))


def critical_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk zone of every unit over the whole log; a rate of 0 takes the first zone."""
    return rates.critical_zones(_log(spark, data_dir))


def critical_zones_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk zones with the as-written binning: a rate of exactly 0 has no zone."""
    return rates.critical_zones(_log(spark, data_dir), as_written=True)


def unit_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's rate beside the unit target."""
    return rates.unit_targets(_dated(spark, data_dir))


def overall_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log's rate beside the overall target."""
    return rates.overall_target(_log(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both overall rates with the at-risk flag."""
    return rates.risk_summary(_dated(spark, data_dir))


def department_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each outcome label per department, long form."""
    return rates.department_outcome_mix(_dated(spark, data_dir))


def low_performing_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments below 80 percent compliance or above 80 percent violations."""
    return rates.low_performing_departments(_dated(spark, data_dir))


def low_performing_departments_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low performers with the dashboard's unscaled violation rate."""
    return rates.low_performing_departments(_dated(spark, data_dir), as_written=True)


def department_shift_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department x shift matrix, long form with zeros."""
    return rates.department_shift_heatmap(_dated(spark, data_dir))


def unit_monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation or compliance rate per unit and month."""
    return rates.unit_monthly_rate(_dated(spark, data_dir))


def unit_monthly_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk zone per unit and month, to follow units between zones."""
    return rates.unit_monthly_zones(_dated(spark, data_dir))


def unit_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each unit's rate."""
    return rates.unit_monthly_growth(_dated(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of the rate."""
    return rates.monthly_growth(_dated(spark, data_dir))


def growth_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rate against the fixed 5 percent baseline."""
    return rates.growth_vs_baseline(_dated(spark, data_dir))


# -- forecasts --------------------------------------------------------------

def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline rate, forecast and counts per mode."""
    return forecast.kpi_summary(_dated(spark, data_dir))


def next_month_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's rate per mode: flat, linear or damped-trend by the series."""
    return forecast.next_month_prediction(_dated(spark, data_dir))


def next_month_prediction_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's own forecast: the current rate, last month's label."""
    return forecast.next_month_prediction_as_written(_dated(spark, data_dir))


def forecast_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the monthly rates are flat, and the current rate as forecast if so."""
    return forecast.forecast_flat(_dated(spark, data_dir))


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line through the monthly rates per mode."""
    return forecast.forecast_linear(_dated(spark, data_dir))


def forecast_damped_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped-trend grid fit per mode: parameters, error and one-step forecast."""
    return forecast.forecast_damped_trend(_dated(spark, data_dir))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history with the forecast appended."""
    return forecast.forecast_series(_dated(spark, data_dir))


def forecast_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast against current rate, up or down."""
    return forecast.forecast_delta(_dated(spark, data_dir))


def unit_next_month_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast per unit, all units at once."""
    return forecast.next_month_prediction(_dated(spark, data_dir), ["factory", "department"])


def employee_next_month_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast per employee, all employees at once."""
    return forecast.next_month_prediction(_dated(spark, data_dir), ["employee_name"])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's past months as the forecast would have seen them, beside what came true."""
    return forecast.forecast_backtest(_dated(spark, data_dir), ["factory", "department"])


# -- what violations depend on -------------------------------------------------

#: Checks before this day teach the risk of the checks from then on.
RISK_SINCE = dt.date(2024, 1, 1)


def outcome_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly violations and their kind depend on place, shift and employee."""
    return association.outcome_association(_dated(spark, data_dir))


def check_violation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a violation for every check since 2024, learned from the checks before."""
    return risk.violation_risk(_dated(spark, data_dir), RISK_SINCE)


# -- audits over time ----------------------------------------------------------

def camera_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation rate per camera and day beside its rate of the 30 days before."""
    return rates.camera_daily_rate(_dated(spark, data_dir))


def shift_hour_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks whose hour lies outside the hours of their shift."""
    return counts.shift_hour_mismatch(_log(spark, data_dir), read_table(spark, data_dir, "shift_schedule"))


# -- where and when violations gather ------------------------------------------

def rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a unit's violation rate kept its level, split where it shifted."""
    return changepoints.rate_change_points(_dated(spark, data_dir))


def violation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of employee, shift, place and camera at which most checks end in a violation."""
    return patterns.violation_patterns(_dated(spark, data_dir))


def repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation beside the same employee's previous one."""
    return repeats.repeat_violations(_log(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a factory logged far more or fewer checks or violations than usual."""
    return unusual.unusual_days(_log(spark, data_dir))


def consistent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month forecasts of units, factories and the whole that agree with each other."""
    return reconcile.consistent_forecasts(_dated(spark, data_dir))


def misspelt_employee_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of employee labels that differ by one or two typing errors."""
    return labels.misspelt_labels(_log(spark, data_dir))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each unit's own rate and its share of checks added to each month's change of the overall rate."""
    return drivers.growth_drivers(_log(spark, data_dir))
