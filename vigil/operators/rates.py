"""Rates, risk zones, targets, risk flags and department matrices.

Rates are taken before the outcome split: a group with no relevant row is
present with rate 0.  ``rate = relevant / total * 100`` in that order.  Each
operator is one hash aggregate of the additive measures followed by a
projection; both modes come from the same aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.calendar import check_date, month_start, month_text
from vigil.functions.measures import measures_of, pct, pct_or_zero, per_mode, rate_columns, row_count
from vigil.functions.zones import mode_zone
from vigil.operators.counts import drop_null_keys
from vigil.schema import COMPLIANCE, MODES, OVERALL_TARGETS, RISK_THRESHOLD, UNIT_TARGETS, VIOLATION


def rate_by(df: DataFrame, keys: Sequence[str], modes: Sequence[str] = MODES) -> DataFrame:
    """``{mode, *keys, total_checks, relevant_checks, rate}`` per group.

    Relevant checks are the non-compliant ones (null outcomes included) for
    ``'violation'`` and the compliant ones for ``'compliance'``.
    """
    g = drop_null_keys(df, keys).groupBy(*keys).agg(*measures_of(df, "n", "c"))
    viol, comp = rate_columns(F.col("n"), F.col("c"))
    return per_mode(g, keys, viol, comp, modes)


def _month(df: DataFrame) -> DataFrame:
    d = F.col("check_date") if "check_date" in df.columns else check_date()
    return df.withColumn("month_first", month_start(d))


def monthly_rate(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, month, total_checks, relevant_checks, rate}`` per calendar month.

    Grouping is on the month's first day (a date), formatted as
    ``'YYYY-MM'`` only after the aggregate.
    """
    r = rate_by(_month(df), [*by, "month_first"])
    return r.select("mode", *by, month_text(F.col("month_first")).alias("month"),
                    "total_checks", "relevant_checks", "rate")


def daily_rate(df: DataFrame) -> DataFrame:
    """Rate per check day; ``df`` needs ``check_date``."""
    return rate_by(df, ["check_date"])


def shift_productivity(df: DataFrame) -> DataFrame:
    """Rate per shift, factory and department."""
    return rate_by(df, ["shift", "factory", "department"])


def unit_rate(df: DataFrame) -> DataFrame:
    """Rate per unit (factory and department)."""
    return rate_by(df, ["factory", "department"])


def critical_zones(df: DataFrame, as_written: bool = False) -> DataFrame:
    """``{mode, factory, department, rate, zone}``: each unit's risk zone.

    Violation bins: up to 30 green, up to 50 yellow, above red; compliance
    bins: up to 50 red, up to 80 yellow, above green.  A rate of exactly 0
    takes the first zone, or none with ``as_written=True``.  Zones are
    decided on the unrounded rate.
    """
    r = unit_rate(df)
    return r.select("mode", "factory", "department", "rate",
                    mode_zone(F.col("mode"), F.col("rate"), as_written).alias("zone"))


def unit_monthly_rate(df: DataFrame) -> DataFrame:
    """Rate per unit and calendar month."""
    return monthly_rate(df, ["factory", "department"])


def unit_monthly_zones(df: DataFrame) -> DataFrame:
    """``{mode, factory, department, month, rate, zone}``: zone of each unit-month."""
    r = unit_monthly_rate(df)
    return r.select("mode", "factory", "department", "month", "rate",
                    mode_zone(F.col("mode"), F.col("rate")).alias("zone"))


def unit_targets(df: DataFrame, targets=UNIT_TARGETS, as_written: bool = False) -> DataFrame:
    """``{mode, factory, department, relevant_checks, total_checks, target_rate, actual_rate}``.

    The unit's rate over all its checks beside the unit target (30 percent
    violations, 70 percent compliance by default).  With ``as_written=True``
    the rate divides by the checks with an outcome only, as the dashboard's
    formula does, so a unit with null outcomes can exceed 100 (and a unit
    without any outcome gets a null rate).
    """
    if as_written:
        g = drop_null_keys(df, ["factory", "department"]).groupBy("factory", "department").agg(
            *measures_of(df, "n", "nt", "c")
        )
        n, nt, c = F.col("n"), F.col("nt"), F.col("c")
        r = per_mode(
            g, ["factory", "department"],
            {"relevant_checks": n - c, "total_checks": nt, "rate": pct(n - c, nt)},
            {"relevant_checks": c, "total_checks": nt, "rate": pct(c, nt)},
        )
    else:
        r = unit_rate(df)
    target = F.when(F.col("mode") == VIOLATION, F.lit(float(targets[VIOLATION]))).otherwise(
        F.lit(float(targets[COMPLIANCE]))
    )
    return r.select("mode", "factory", "department", "relevant_checks", "total_checks",
                    target.alias("target_rate"), F.col("rate").alias("actual_rate"))


def overall_target(df: DataFrame, targets=OVERALL_TARGETS) -> DataFrame:
    """``{mode, relevant_checks, total_checks, current_rate, target_rate}``.

    Violations are counted only with a named outcome, over all checks; a mode
    without relevant checks has no row (nothing to compare).
    """
    g = df.agg(*measures_of(df, "n", "nt", "c"))
    n, nt, c = F.col("n"), F.col("nt"), F.col("c")
    out = per_mode(
        g,
        [],
        {"relevant_checks": nt - c, "total_checks": n, "target_rate": F.lit(float(targets[VIOLATION]))},
        {"relevant_checks": c, "total_checks": n, "target_rate": F.lit(float(targets[COMPLIANCE]))},
    )
    return out.where(F.col("relevant_checks") > 0).select(
        "mode", "relevant_checks", "total_checks",
        pct(F.col("relevant_checks"), F.col("total_checks")).alias("current_rate"), "target_rate",
    )


def risk_summary(df: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """``{category, rate, at_risk}``: both overall rates with an at-risk flag.

    Compliance is at risk below the threshold, violation at or above it.
    Both rates are 0 on an empty input.
    """
    g = df.agg(*measures_of(df, "n", "c"))
    n, c = F.col("n"), F.col("c")
    comp = pct_or_zero(c, n)
    viol = pct_or_zero(n - c, n)
    rows = F.array(
        F.struct(F.lit("Compliance").alias("category"), comp.alias("rate"), (comp < F.lit(threshold)).alias("at_risk")),
        F.struct(F.lit("Violation").alias("category"), viol.alias("rate"), (viol >= F.lit(threshold)).alias("at_risk")),
    )
    return g.select(F.inline(rows))


def department_outcome_mix(df: DataFrame) -> DataFrame:
    """``{department, violation_type, share}`` over every department x label pair.

    Shares are of the department's rows with an outcome; a pair that never
    occurs has share 0.  The label set is gathered by a global aggregate into
    a single row (one entry per distinct label) and attached to each
    department's row; the department rows carry a map of their own counts.
    """
    base = drop_null_keys(df, ["department", "violation_type"])
    pairs = base.groupBy("department", "violation_type").agg(row_count(df).alias("k"))
    per_dept = pairs.groupBy("department").agg(
        F.map_from_entries(F.collect_list(F.struct("violation_type", "k"))).alias("counts"),
        F.sum("k").alias("total"),
    )
    labels = pairs.agg(F.array_sort(F.collect_set("violation_type")).alias("labels"))
    # ``labels`` is a global aggregate: exactly one row, so broadcasting it is safe.
    joined = per_dept.crossJoin(F.broadcast(labels))
    return joined.select("department", F.explode("labels").alias("violation_type"), "counts", "total").select(
        "department",
        "violation_type",
        (F.coalesce(F.try_element_at("counts", F.col("violation_type")), F.lit(0)).cast("double") / F.col("total")).alias("share"),
    )


def low_performing_departments(
    df: DataFrame, min_compliance: float = 80.0, max_violation: float = 80.0, as_written: bool = False
) -> DataFrame:
    """``{department, compliance_rate, violation_rate}`` for departments at risk.

    Over rows with an outcome, compliance is compliant rows over all rows
    times 100 and violation is its complement.  A department is listed when
    compliance is below ``min_compliance`` or violation above
    ``max_violation``.  ``as_written=True`` takes the violation rate as
    ``100 - fraction`` without the factor 100, which lists every department.
    """
    base = drop_null_keys(df, ["department", "violation_type"])
    g = base.groupBy("department").agg(*measures_of(df, "n", "c"))
    frac = F.col("c").cast("double") / F.col("n")
    comp = frac * F.lit(100.0)
    viol = (F.lit(100.0) - frac) if as_written else (F.lit(100.0) - comp)
    out = g.select("department", comp.alias("compliance_rate"), viol.alias("violation_rate"))
    return out.where((F.col("compliance_rate") < min_compliance) | (F.col("violation_rate") > max_violation))


def department_shift_heatmap(df: DataFrame) -> DataFrame:
    """``{mode, department, shift, total}`` over each mode's department x shift grid.

    A row is counted for violations when its outcome is named and not
    compliant, and for compliance when it is compliant.  Each mode's grid
    spans the departments and shifts of its counted rows; missing cells are 0.
    The grid axes are one row per mode, joined on the mode.
    """
    base = drop_null_keys(df, ["department", "shift"])
    g = base.groupBy("department", "shift").agg(*measures_of(df, "nt", "c"))
    cells = per_mode(g, ["department", "shift"], {"total": F.col("nt") - F.col("c")}, {"total": F.col("c")})
    cells = cells.where(F.col("total") > 0)
    rows = cells.groupBy("mode", "department").agg(
        F.map_from_entries(F.collect_list(F.struct("shift", "total"))).alias("cells")
    )
    axes = cells.groupBy("mode").agg(F.array_sort(F.collect_set("shift")).alias("shifts"))
    # At most one row per mode.
    grid = rows.join(F.broadcast(axes), "mode")
    return grid.select("mode", "department", F.explode("shifts").alias("shift"), "cells").select(
        "mode", "department", "shift", F.coalesce(F.try_element_at("cells", F.col("shift")), F.lit(0)).cast("bigint").alias("total")
    )


def monthly_growth(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``{mode, *by, month, rate, growth}``: change from the previous month present.

    Growth is in percentage points, 0 for a series' first month; gaps are
    skipped, not filled.  The window runs over the monthly aggregate,
    partitioned by mode and series.
    """
    r = rate_by(_month(df), [*by, "month_first"])
    w = Window.partitionBy("mode", *by).orderBy("month_first")
    growth = F.coalesce(F.col("rate") - F.lag("rate").over(w), F.lit(0.0))
    return r.select("mode", *by, month_text(F.col("month_first")).alias("month"), "rate", growth.alias("growth"))


def unit_monthly_growth(df: DataFrame) -> DataFrame:
    """Month-over-month change of each unit's rate."""
    return monthly_growth(df, ["factory", "department"])


def growth_vs_baseline(df: DataFrame, previous_rate: float = 5.0) -> DataFrame:
    """``{mode, period, rate, growth, total_growth, rising}`` against a fixed baseline.

    Two rows per mode: ``'Previous'`` at the baseline with growth 0 and
    ``'Current'`` at the current rate with its gain over the baseline.  No
    rows for an empty input.
    """
    g = df.agg(*measures_of(df, "n", "c"))
    n, c = F.col("n"), F.col("c")
    base = F.lit(float(previous_rate))
    rows = []
    for mode, part in ((VIOLATION, n - c), (COMPLIANCE, c)):
        cur = pct(part, n)
        total = cur - base
        for period, rate, growth in (("Previous", base, F.lit(0.0)), ("Current", cur, cur - base)):
            rows.append(
                F.struct(
                    F.lit(mode).alias("mode"),
                    F.lit(period).alias("period"),
                    rate.alias("rate"),
                    growth.alias("growth"),
                    total.alias("total_growth"),
                    (total > 0).alias("rising"),
                )
            )
    return g.where(n > 0).select(F.inline(F.array(*rows)))


def landed_measures(df: DataFrame) -> DataFrame:
    """``{month, landed_month, n, c}``: dated checks per month and month of landing, batch or stream."""
    month, landed = month_text(F.col("check_ts")), month_text(F.col("loaded_at"))
    return df.where(F.col("check_ts").isNotNull()).groupBy(month.alias("month"), landed.alias("landed_month")).agg(*measures_of(df, "n", "c"))


def monthly_rate_restatements(landed: DataFrame) -> DataFrame:
    """``{mode, month, landed_month, new_checks, total_checks, relevant_checks, rate}``.

    Each month's rate as it was known at the end of every month in which some of its checks
    landed, from :func:`landed_measures`; the last one is the month's rate of today.
    """
    so_far = Window.partitionBy("month").orderBy("landed_month").rowsBetween(Window.unboundedPreceding, 0)
    known = landed.select("month", "landed_month", "n", F.sum("n").over(so_far).alias("total"), F.sum("c").over(so_far).alias("compliant"))
    viol, comp = rate_columns(F.col("total"), F.col("compliant"))
    new = {"new_checks": F.col("n")}
    return per_mode(known, ["month", "landed_month"], new | viol, new | comp)


#: Days before a day whose checks make up its camera's trailing rate.
TRAILING_DAYS = 30


def camera_daily_rate(df: DataFrame) -> DataFrame:
    """``{camera, check_date, total_checks, violation_checks, rate, trailing_checks, trailing_rate}``.

    Every check that is not compliant counts as a violation.  The trailing rate pools
    the camera's checks of the 30 calendar days before, without the day itself; it is
    null where there are none.  Checks are counted per camera and day first, so a busy
    camera brings one row per day into the window.
    """
    violation = F.coalesce(F.col("violation_type") != "Compliant", F.lit(True))
    daily = drop_null_keys(df, ["camera", "check_date"]).groupBy("camera", "check_date").agg(
        F.count(F.lit(1)).alias("total_checks"), F.count_if(violation).alias("violation_checks")
    )
    day = F.datediff("check_date", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("camera").orderBy(day).rangeBetween(-TRAILING_DAYS, -1)
    daily = daily.withColumn("trailing_checks", F.coalesce(F.sum("total_checks").over(before), F.lit(0)))
    daily = daily.withColumn("trailing_violations", F.sum("violation_checks").over(before))
    return daily.select(
        "camera", "check_date", "total_checks", "violation_checks",
        (F.col("violation_checks") / F.col("total_checks") * 100).alias("rate"), "trailing_checks",
        (F.col("trailing_violations") / F.nullif("trailing_checks", F.lit(0)) * 100).alias("trailing_rate"),
    )
