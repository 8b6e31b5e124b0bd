"""Saved dashboard views evaluated together in one pass over the check log.

A saved view is a filter set (date range and six value lists) and a mode.
Testing every check against every view would cost rows x views.  Instead,
each view is indexed by one *driver* dimension - the most selective of its
lists that restricts anything - and each check is matched only with the
views whose driver list holds the check's value there:

1. the log is scanned once and checks of one day with equal labels are counted
   together; each such group is expanded into its six (dimension, value) pairs;
2. a hash join on (dimension, value), null-safe so that a listed null matches
   a null value, against the view index yields candidate (view, check) pairs,
   only views that can keep the check;
3. the full view filter (date range and all six lists) is applied to the
   candidates only;
4. views without any list restrict only dates: they are served from
   per-day counts (one row per day) taken by the same aggregate, joined on
   the date range.

Both parts produce monthly measures per view, from which the headline
figures and the forecasts follow.  The view index, and the views without
lists, are broadcast when their size, counted on the driver, is within
:data:`MAX_BROADCAST_ENTRIES`; otherwise Spark joins them by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.calendar import check_date, month_start
from vigil.functions.measures import is_compliant, pct_or_zero
from vigil.operators.forecast import series_from_monthly, with_prediction
from vigil.schema import DIMENSIONS

# The list column of a saved view that restricts each dimension.
VIEW_LISTS = {
    "employee_name": "employees",
    "shift": "shifts",
    "factory": "factories",
    "department": "departments",
    "camera": "cameras",
    "violation_type": "violation_types",
}

# Pseudo-dimension of the one extra row per check that feeds the per-day counts.
DAY_MARKER = "__day__"

# Largest view index (one entry per listed driver value) that is broadcast.
# An entry carries its view's lists, a few hundred bytes, so this bounds the
# broadcast at about 50 MB.
MAX_BROADCAST_ENTRIES = 100_000

# Order in which a view's restricted lists are tried as its driver: labels
# with many distinct values (employees, cameras) match few checks each, a
# shift matches about a third of the log.
DRIVER_ORDER = ("employee_name", "camera", "factory", "department", "violation_type", "shift")


def prepare_views(views: DataFrame, keep_lists: bool = False) -> DataFrame:
    """Normalise the view table: lower-case mode and per-list helper columns,
    plus the raw list columns with ``keep_lists``."""
    cols = [
        F.col("filter_id").alias("v_filter_id"),
        F.lower(F.col("mode")).alias("v_mode"),
        F.col("start_date").alias("v_start"),
        F.col("end_date").alias("v_end"),
    ]
    for dim in DIMENSIONS:
        lst = F.col(VIEW_LISTS[dim])
        cols += [
            (lst.isNull() | (F.size(lst) == 0)).alias(f"v_{dim}_open"),
            F.filter(lst, lambda x: x.isNotNull()).alias(f"v_{dim}_values"),
            F.coalesce(F.exists(lst, lambda x: x.isNull()), F.lit(False)).alias(f"v_{dim}_null"),
        ]
    if keep_lists:
        cols += [F.col(c) for c in VIEW_LISTS.values()]
    return views.select(*cols)


def date_condition() -> Column:
    """The check's ``check_date`` lies in the view's range (null bounds open)."""
    d = F.col("check_date")
    return (F.col("v_start").isNull() | (d >= F.col("v_start"))) & (F.col("v_end").isNull() | (d <= F.col("v_end")))


def view_condition() -> Column:
    """The full view filter on a (view, check) pair."""
    cond = date_condition()
    for dim in DIMENSIONS:
        c = F.col(dim)
        allowed = (
            F.col(f"v_{dim}_open")
            | F.coalesce(F.array_contains(F.col(f"v_{dim}_values"), c), F.lit(False))
            | (c.isNull() & F.col(f"v_{dim}_null"))
        )
        cond = cond & allowed
    return cond


def _index(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(view index, views without lists) from the saved-view table."""
    with_lists = prepare_views(views, keep_lists=True)
    driver = F.coalesce(*[F.when(~F.col(f"v_{d}_open"), F.lit(d)) for d in DRIVER_ORDER])
    with_lists = with_lists.withColumn("v_driver", driver)
    values = F.coalesce(*[F.when(F.col("v_driver") == F.lit(d), F.col(VIEW_LISTS[d])) for d in DIMENSIONS])
    index = (
        with_lists.where(F.col("v_driver").isNotNull())
        .select("*", F.explode(F.array_distinct(values)).alias("v_value"))
        .drop(*VIEW_LISTS.values())
    )
    open_views = with_lists.where(F.col("v_driver").isNull()).drop(*VIEW_LISTS.values(), "v_driver")
    return index, open_views


def view_monthly_measures(checks: DataFrame, views: DataFrame) -> DataFrame:
    """``{v_filter_id, v_mode, month, n, c}``: measures of each view's kept
    checks per calendar month (``month`` is the month's first day).

    One scan: every group of equal checks yields its six (dimension, value) pairs plus a day
    marker; the pairs meet the view index in a left hash join, and a single
    aggregate counts both the kept (view, month) pairs and the checks per day.
    The per-day counts serve the views without lists.  The plan is a single
    flow from the scan, so the log is read once.
    """
    index, open_views = _index(views)
    if index.count() <= MAX_BROADCAST_ENTRIES:
        index = F.broadcast(index)
    small_open = open_views.count() <= MAX_BROADCAST_ENTRIES
    # Checks of one day with the same labels are kept by the same views, so they are matched once.
    dated = checks.where(F.col("check_ts").isNotNull()).groupBy(*DIMENSIONS, check_date().alias("check_date"))
    alike = dated.agg(F.count(F.lit(1)).alias("checks"))

    keys = [F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS]
    day = F.struct(F.lit(DAY_MARKER).alias("dim"), F.lit(None).cast("string").alias("value"))
    expanded = alike.select("*", F.inline(F.array(*keys, day)))
    on = (F.col("dim") == F.col("v_driver")) & F.col("value").eqNullSafe(F.col("v_value"))
    joined = expanded.join(index, on, "left")
    is_day = F.col("dim") == F.lit(DAY_MARKER)
    kept = joined.where(is_day | (F.col("v_filter_id").isNotNull() & view_condition()))
    agg = kept.groupBy(
        "v_filter_id",
        "v_mode",
        month_start(F.col("check_date")).alias("month"),
        F.when(is_day, F.col("check_date")).alias("day"),
    ).agg(
        F.sum("checks").alias("n"),
        F.sum(F.when(is_compliant(), F.col("checks")).otherwise(0)).alias("c"),
        F.max(is_day).alias("is_day"),
    )
    # Day rows also serve the views without lists: a left join attaches every
    # such view whose date range holds the day (days x those views, a small
    # join on aggregated rows); view rows pass through unmatched.
    ov = open_views.select(
        F.col("v_filter_id").alias("o_filter_id"),
        F.col("v_mode").alias("o_mode"),
        F.col("v_start").alias("o_start"),
        F.col("v_end").alias("o_end"),
    )
    d = F.col("day")
    in_range = (F.col("o_start").isNull() | (d >= F.col("o_start"))) & (F.col("o_end").isNull() | (d <= F.col("o_end")))
    merged = agg.join(F.broadcast(ov) if small_open else ov, F.col("is_day") & in_range, "left")
    per_view = merged.select(
        F.when(F.col("is_day"), F.col("o_filter_id")).otherwise(F.col("v_filter_id")).alias("v_filter_id"),
        F.when(F.col("is_day"), F.col("o_mode")).otherwise(F.col("v_mode")).alias("v_mode"),
        "month",
        "n",
        "c",
    ).where(F.col("v_filter_id").isNotNull())
    return per_view.groupBy("v_filter_id", "v_mode", "month").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def kpi_by_view(checks: DataFrame, views: DataFrame) -> DataFrame:
    """``{filter_id, total_checks, relevant_checks, current_rate}`` per saved view.

    Views that keep no row are present with zeros.
    """
    m = view_monthly_measures(checks, views)
    relevant = F.when(F.col("v_mode") == "violation", F.col("n") - F.col("c")).otherwise(F.col("c"))
    agg = m.groupBy(F.col("v_filter_id").alias("filter_id")).agg(
        F.sum("n").alias("total_checks"), F.sum(relevant).alias("relevant_checks")
    )
    out = views.select("filter_id").join(agg, "filter_id", "left")
    total = F.coalesce(F.col("total_checks"), F.lit(0)).cast("bigint")
    rel = F.coalesce(F.col("relevant_checks"), F.lit(0)).cast("bigint")
    return out.select("filter_id", total.alias("total_checks"), rel.alias("relevant_checks"),
                      pct_or_zero(rel, total).alias("current_rate"))


def forecast_by_view(checks: DataFrame, views: DataFrame) -> DataFrame:
    """``{filter_id, months, method, prediction}``: next-month forecast per view.

    Each view's kept rows form one monthly series in the view's own mode,
    fitted exactly as the whole-log forecast.  Views without rows, or without
    relevant rows, get method ``'none'`` and prediction 0.
    """
    m = view_monthly_measures(checks, views)
    s = series_from_monthly(m, ["v_filter_id", "v_mode"]).where(F.col("mode") == F.col("v_mode"))
    fc = with_prediction(s).select(F.col("v_filter_id").alias("filter_id"), "n_months", "method", "prediction")
    out = views.select("filter_id").join(fc, "filter_id", "left")
    return out.select(
        "filter_id",
        F.coalesce(F.col("n_months"), F.lit(0)).cast("bigint").alias("months"),
        F.coalesce(F.col("method"), F.lit("none")).alias("method"),
        F.coalesce(F.col("prediction"), F.lit(0.0)).alias("prediction"),
    )


def view_filters(views: DataFrame, filter_id: int):
    """The :class:`~vigil.operators.filters.Filters` and mode of one saved view.

    Collects the single chosen row of the view table to the driver.
    """
    from vigil.operators.filters import Filters

    rows = views.where(F.col("filter_id") == F.lit(filter_id)).limit(1).collect()
    if not rows:
        raise ValueError(f"no saved view with filter_id {filter_id}")
    r = rows[0]
    lists = [tuple(r[VIEW_LISTS[d]] or ()) for d in DIMENSIONS]
    return Filters(r["start_date"], r["end_date"], *lists), r["mode"].lower()
