"""Next-month rate forecasts, for the whole log or for many series at once.

A series is the monthly rate of one group (the whole log, a unit, an
employee, a saved view): per calendar month with rows, relevant checks over
all checks times 100, in month order.  Months without rows are skipped, not
filled, because the methods see positions only.

The plan has two shuffles, both on pre-aggregated rows: the monthly measures
are partially aggregated on the map side (so an employee or factory holding a
large share of the log costs no more than any other), then each series is
assembled as one short, month-sorted array - at most one element per
calendar month of the log's time span.  Method choice, the linear fit and the
clamp are Spark expressions; only the damped-trend grid fit runs in a
vectorised pandas UDF.

Method order: no relevant row gives ``'none'`` (prediction 0); all monthly
rates equal (one month included) gives ``'flat'`` (the current rate); two
months give ``'linear'`` (``2*y2 - y1``); otherwise ``'damped_trend'``.  The
prediction is clamped to [0, 100].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.calendar import check_date, month_start, month_text, next_month_text
from vigil.functions.measures import measures_of, pct, pct_or_zero, per_mode, percent_text
from vigil.functions.smoothing import damped_trend_fit, linear_fit
from vigil.operators.counts import drop_null_keys
from vigil.schema import MODES, VIOLATION


def monthly_measures(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{*by, month, n, c}`` with ``month`` the first day of the month."""
    month = month_start(F.col("check_date") if "check_date" in df.columns else check_date())
    return drop_null_keys(df, by).groupBy(*by, month.alias("month")).agg(*measures_of(df, "n", "c"))


def monthly_series(df: DataFrame, by: Sequence[str] = (), modes: Sequence[str] = MODES) -> DataFrame:
    """One row per (mode, series): totals and the month-ordered rate array.

    Columns: ``mode, *by, total_checks, relevant_checks, months`` (an
    ``array<date>`` of the months with rows) and ``ys`` (their rates).
    ``df`` holds the rows to forecast from, normally those with a check time.
    Without ``by`` the result has one row per mode even for an empty input,
    with zero totals and empty arrays.
    """
    return series_from_monthly(monthly_measures(df, by), by, modes)


def series_from_monthly(m: DataFrame, by: Sequence[str] = (), modes: Sequence[str] = MODES) -> DataFrame:
    """:func:`monthly_series` from monthly measures ``{*by, month, n, c}``."""
    return series_from_points(
        m.groupBy(*by).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            F.coalesce(F.sum("c"), F.lit(0)).alias("c"),
            F.array_sort(F.collect_list(F.struct("month", "n", "c"))).alias("points"),
        ),
        by,
        modes,
    )


def series_from_points(s: DataFrame, by: Sequence[str] = (), modes: Sequence[str] = MODES) -> DataFrame:
    """:func:`monthly_series` from ``{*by, n, c, points}``: totals and the month-ordered measures."""
    n, c, pts = F.col("n"), F.col("c"), F.col("points")
    months = F.transform(pts, lambda p: p["month"])
    v_ys = F.transform(pts, lambda p: (p["n"] - p["c"]).cast("double") / p["n"] * F.lit(100.0))
    c_ys = F.transform(pts, lambda p: p["c"].cast("double") / p["n"] * F.lit(100.0))
    return per_mode(
        s,
        by,
        {"total_checks": n, "relevant_checks": n - c, "months": months, "ys": v_ys},
        {"total_checks": n, "relevant_checks": c, "months": months, "ys": c_ys},
        modes,
    )


def current_rate(series: DataFrame) -> Column:
    """Relevant checks over all checks times 100; 0 without checks."""
    return pct_or_zero(F.col("relevant_checks"), F.col("total_checks"))


def with_prediction(series: DataFrame) -> DataFrame:
    """Add ``method``, the clamped ``prediction``, ``n_months`` and ``next_month``."""
    ys = F.col("ys")
    n = F.size(ys)
    flat = F.array_min(ys) == F.array_max(ys)
    method = (
        F.when(F.col("relevant_checks") == 0, F.lit("none"))
        .when(flat, F.lit("flat"))
        .when(n == 2, F.lit("linear"))
        .otherwise(F.lit("damped_trend"))
    )
    fit = damped_trend_fit(F.when(n >= 3, ys))
    raw = (
        F.when(F.col("method") == "none", F.lit(0.0))
        .when(F.col("method") == "flat", current_rate(series))
        .when(F.col("method") == "linear", F.lit(2.0) * F.element_at(ys, 2) - F.element_at(ys, 1))
        .otherwise(F.col("fit.prediction"))
    )
    return (
        series.withColumn("method", method)
        .withColumn("fit", fit)
        .withColumn("prediction", F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))
        .withColumn("n_months", n.cast("bigint"))
        .withColumn("next_month", next_month_text(F.try_element_at(F.col("months"), F.lit(-1))))
    )


def next_month_prediction(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, months, method, prediction, month}`` per series.

    ``month`` is the ``'YYYY-MM'`` after the series' last month.
    """
    p = with_prediction(monthly_series(df, by))
    return p.select(
        "mode", *by, F.col("n_months").alias("months"), "method", "prediction", F.col("next_month").alias("month")
    )


def forecast_backtest(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, month, months, method, prediction, actual_rate, last_rate}``.

    What :func:`next_month_prediction` would have said about each month of a series from
    its earlier months alone, beside the rate that came true and the rate of the latest
    earlier month.  A series' first month has nothing to predict it from and is left out.
    The log is read once; each month then gets its own short copy of the months before it.
    """
    history = monthly_measures(df, by).groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("month", "n", "c"))).alias("history"))
    months_before = F.explode(F.sequence(F.lit(1), F.size("history") - 1)).alias("before")
    cuts = history.where(F.size("history") > 1).select(*by, "history", months_before)
    cuts = cuts.select(*by, F.slice("history", 1, F.col("before")).alias("points"), F.get("history", F.col("before")).alias("actual"))
    total = lambda name: F.aggregate("points", F.lit(0).cast("bigint"), lambda a, p: a + p[name]).alias(name)
    p = with_prediction(series_from_points(cuts.select(*by, "actual", total("n"), total("c"), "points"), [*by, "actual"]))
    n, c = F.col("actual.n"), F.col("actual.c")
    return p.select(
        "mode", *by, month_text(F.col("actual.month")).alias("month"), F.col("n_months").alias("months"), "method", "prediction",
        pct(F.when(F.col("mode") == VIOLATION, n - c).otherwise(c), n).alias("actual_rate"), F.element_at("ys", -1).alias("last_rate"),
    )


def next_month_prediction_as_written(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, prediction, month}`` by the as-written dashboard formula.

    That formula takes its monthly rates over rows already split by outcome,
    so every month is 100 or 0 and the flat rule always fires: the prediction
    is the current rate, labelled with the last observed month rather than
    the next.
    """
    s = monthly_series(df, by).where(F.size("ys") >= 1)
    return s.select(
        "mode",
        *by,
        current_rate(s).alias("prediction"),
        month_text(F.try_element_at(F.col("months"), F.lit(-1))).alias("month"),
    )


def forecast_flat(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, is_flat, current_rate, prediction}``; prediction only when flat."""
    s = monthly_series(df, by).where(F.size("ys") >= 1)
    is_flat = F.array_min("ys") == F.array_max("ys")
    return s.select(
        "mode",
        *by,
        is_flat.alias("is_flat"),
        current_rate(s).alias("current_rate"),
        F.when(is_flat, current_rate(s)).alias("prediction"),
    )


def forecast_linear(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, months, slope, intercept, prediction}`` for series of 2+ months.

    The least-squares line of the rates on x = 0..n-1, read at x = n; not
    clamped.
    """
    s = monthly_series(df, by).where(F.size("ys") >= 2)
    slope, intercept = linear_fit(F.col("ys"))
    n = F.size("ys")
    return s.select(
        "mode", *by, n.cast("bigint").alias("months"), slope.alias("slope"), intercept.alias("intercept")
    ).withColumn("prediction", F.col("intercept") + F.col("slope") * F.col("months"))


def forecast_damped_trend(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, months, alpha, beta, phi, sse, prediction}`` for 3+ months.

    The best grid fit and its one-step forecast, not clamped.
    """
    s = monthly_series(df, by).where(F.size("ys") >= 3)
    fitted = s.select("mode", *by, F.size("ys").cast("bigint").alias("months"), damped_trend_fit(F.col("ys")).alias("fit"))
    return fitted.select("mode", *by, "months", "fit.alpha", "fit.beta", "fit.phi", "fit.sse", "fit.prediction")


def forecast_series(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, month, rate, is_forecast}``: monthly history plus the forecast.

    The history and the appended point come from the same series row, so no
    second scan or union is needed.
    """
    p = with_prediction(monthly_series(df, by).where(F.size("ys") >= 1))
    history = F.zip_with(
        "months",
        "ys",
        lambda m, y: F.struct(month_text(m).alias("month"), y.alias("rate"), F.lit(False).alias("is_forecast")),
    )
    point = F.array(
        F.struct(F.col("next_month").alias("month"), F.col("prediction").alias("rate"), F.lit(True).alias("is_forecast"))
    )
    return p.select("mode", *by, F.inline(F.concat(history, point)))


def forecast_delta(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, current_rate, prediction, difference, direction}``.

    ``direction`` is ``'up'`` when the prediction exceeds the current rate
    and ``'down'`` otherwise, zero included.
    """
    p = with_prediction(monthly_series(df, by))
    diff = F.col("prediction") - F.col("current_rate")
    return (
        p.select("mode", *by, current_rate(p).alias("current_rate"), "prediction")
        .withColumn("difference", diff)
        .withColumn("direction", F.when(F.col("difference") > 0, F.lit("up")).otherwise(F.lit("down")))
    )


def kpi_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, current_rate, next_month_prediction, total_checks, relevant_checks}``.

    The headline figures; the totals are sums of the monthly measures, so the
    rate and the forecast share one scan.
    """
    p = with_prediction(monthly_series(df, by))
    return p.select(
        "mode",
        *by,
        current_rate(p).alias("current_rate"),
        F.col("prediction").alias("next_month_prediction"),
        "total_checks",
        "relevant_checks",
    )


def forecast_table(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, period, rate, rate_text}``: the current rate and the
    predicted rate as two rows per series, for the comparison table."""
    d = forecast_delta(df, by)
    rows = F.array(
        F.struct(F.lit("Current").alias("period"), F.col("current_rate").alias("rate")),
        F.struct(F.lit("Predicted").alias("period"), F.col("prediction").alias("rate")),
    )
    out = d.select("mode", *by, F.inline(rows))
    return out.withColumn("rate_text", percent_text(F.col("rate")))
