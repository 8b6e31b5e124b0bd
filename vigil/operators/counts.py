"""Counts of violations and compliant checks, broken down by dimension.

Counts are taken after the outcome split, so a group without any relevant
row is absent from that mode, while a group whose relevant rows all lack the
counted column is present with total 0.  Every operator drops rows with a
null grouping key first, as the dashboard's grouping does.

Each operator is one hash aggregate (partial on the map side, final after the
shuffle on the keys) that computes both modes at once; skewed keys such as a
busy gate camera are reduced to one row per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.measures import measures_of, outcome_mode, per_mode, row_count
from vigil.schema import MODES, NAMED_OUTCOMES
from vigil.session import spread


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose grouping keys are all non-null."""
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def relevant_totals(
    df: DataFrame,
    keys: Sequence[str],
    violations: str = "typed",
    compliant: str = "all",
    modes: Sequence[str] = MODES,
) -> DataFrame:
    """``{mode, *keys, total}``: one row per group that has a relevant row.

    ``violations`` picks the violation measure: ``'typed'`` counts rows with
    a non-null outcome other than ``'Compliant'`` and ``'all'`` also counts
    null outcomes.  ``compliant`` picks ``'all'`` compliant rows or only
    ``'identified'`` ones, which have an employee name.
    """
    g = drop_null_keys(df, keys).groupBy(*keys).agg(*measures_of(df))
    n, nt, c, ce = F.col("n"), F.col("nt"), F.col("c"), F.col("ce")
    v_total = {"typed": nt - c, "all": n - c}[violations]
    c_total = {"all": c, "identified": ce}[compliant]
    out = per_mode(
        g,
        keys,
        {"relevant": n - c, "total": v_total},
        {"relevant": c, "total": c_total},
        modes,
    )
    return out.where(F.col("relevant") > 0).select("mode", *keys, "total")


def outcome_breakdown(df: DataFrame, keys: Sequence[str], modes: Sequence[str] = MODES) -> DataFrame:
    """``{mode, *keys, violation_type, count}``: relevant rows per key and label.

    Rows with a null key or outcome are left out; labels are grouped exactly
    as written, and each label belongs to one mode.
    """
    cols = [*keys, "violation_type"]
    g = drop_null_keys(df, cols).groupBy(*cols).agg(row_count(df).alias("count"))
    out = g.select(outcome_mode().alias("mode"), *cols, "count")
    if tuple(modes) != MODES:
        out = out.where(F.col("mode").isin(list(modes)))
    return out


def counts_by_factory_shift(df: DataFrame) -> DataFrame:
    """Violations with a named type, or compliant checks, per factory and shift."""
    return relevant_totals(df, ["factory", "shift"], "typed", "all")


def factory_totals(df: DataFrame) -> DataFrame:
    """Per-factory totals with the largest factory total as the gauge scale.

    Rows without a shift are lost, as the gauges re-sum a factory-by-shift
    table.  The scale is a window over the per-mode result, a handful of rows.
    """
    t = relevant_totals(df.where(F.col("shift").isNotNull()), ["factory"], "typed", "all")
    return t.withColumn("max_total", F.max("total").over(Window.partitionBy("mode")))


def shift_totals(df: DataFrame, shifts: Sequence[str] = ("Morning", "Evening")) -> DataFrame:
    """Totals for the named shifts (0 when absent) and the largest shift total.

    The scale is the maximum over every shift label present, not just the
    named ones.  Rows without a factory are lost, as in the gauges.
    """
    base = drop_null_keys(df, ["factory", "shift"])
    g = base.groupBy("shift").agg(*measures_of(df, "nt", "c"))
    g = g.select("shift", (F.col("nt") - F.col("c")).alias("v"), F.col("c"))
    aggs = []
    for i, s in enumerate(shifts):
        for m in ("v", "c"):
            aggs.append(F.coalesce(F.sum(F.when(F.col("shift") == F.lit(s), F.col(m))), F.lit(0)).alias(f"{m}{i}"))
    aggs += [F.coalesce(F.max("v"), F.lit(0)).alias("vmax"), F.coalesce(F.max("c"), F.lit(0)).alias("cmax")]
    one = g.agg(*aggs)
    rows = []
    for mode, m in (("violation", "v"), ("compliance", "c")):
        for i, s in enumerate(shifts):
            rows.append(
                F.struct(
                    F.lit(mode).alias("mode"),
                    F.lit(s).alias("shift"),
                    F.col(f"{m}{i}").cast("bigint").alias("total"),
                    F.col(f"{m}max").cast("bigint").alias("max_total"),
                )
            )
    return one.select(F.inline(F.array(*rows)))


def counts_by_employee(df: DataFrame) -> DataFrame:
    """``{mode, employee_name, count}``: every non-compliant check, or compliant
    check, per employee; rank by ``count`` descending for display."""
    t = relevant_totals(df, ["employee_name"], "all", "all")
    return t.withColumnRenamed("total", "count")


def counts_by_employee_type(df: DataFrame) -> DataFrame:
    """Each employee's relevant checks by outcome label."""
    return outcome_breakdown(df, ["employee_name"])


def counts_by_factory(df: DataFrame) -> DataFrame:
    """Typed violations, or compliant checks of identified employees, per factory."""
    return relevant_totals(df, ["factory"], "typed", "identified")


def counts_by_department(df: DataFrame) -> DataFrame:
    """As :func:`counts_by_factory`, per department label pooled across factories."""
    return relevant_totals(df, ["department"], "typed", "identified")


def counts_by_type(df: DataFrame) -> DataFrame:
    """``{mode, violation_type, count}``: relevant checks per outcome label."""
    return outcome_breakdown(df, [])


def counts_by_shift(df: DataFrame) -> DataFrame:
    """Typed violations, or compliant checks of identified employees, per shift."""
    return relevant_totals(df, ["shift"], "typed", "identified")


def counts_by_shift_type(df: DataFrame) -> DataFrame:
    """Each shift's relevant checks by outcome label."""
    return outcome_breakdown(df, ["shift"])


def counts_by_date(df: DataFrame) -> DataFrame:
    """Daily typed violations, or compliant checks of identified employees.

    Days without a relevant row are absent, not zero.  ``df`` needs a
    ``check_date`` column.
    """
    return relevant_totals(df, ["check_date"], "typed", "identified")


def counts_by_date_type(df: DataFrame) -> DataFrame:
    """Each day's relevant checks by outcome label."""
    return outcome_breakdown(df, ["check_date"])


def counts_by_camera(df: DataFrame) -> DataFrame:
    """All non-compliant checks (null outcomes too), or compliant checks of
    identified employees, per camera."""
    return relevant_totals(df, ["camera"], "all", "identified")


def counts_by_camera_type(df: DataFrame) -> DataFrame:
    """Each camera's relevant checks by outcome label."""
    return outcome_breakdown(df, ["camera"])


def counts_by_unit(df: DataFrame) -> DataFrame:
    """Typed violations, or compliant checks of identified employees, per unit."""
    return relevant_totals(df, ["factory", "department"], "typed", "identified")


def counts_by_department_shift(df: DataFrame) -> DataFrame:
    """Typed violations, or compliant checks, per department and shift."""
    return relevant_totals(df, ["department", "shift"], "typed", "all")


def factory_trend(df: DataFrame) -> DataFrame:
    """Daily typed violations, or compliant checks, per factory."""
    return relevant_totals(df, ["check_date", "factory"], "typed", "all")


def employee_trend(df: DataFrame) -> DataFrame:
    """Daily typed violations, or compliant checks, per employee."""
    return relevant_totals(df, ["check_date", "employee_name"], "typed", "all")


def counts_by_department_type(df: DataFrame) -> DataFrame:
    """Relevant checks per department and outcome label (the association table)."""
    return outcome_breakdown(df, ["department"])


def type_distribution(df: DataFrame) -> DataFrame:
    """``{mode, violation_type, count, share}``: each label's share of its mode.

    The share divides by a per-mode window sum over the label counts, a
    result with one row per label.
    """
    t = counts_by_type(df)
    whole = F.sum("count").over(Window.partitionBy("mode"))
    return t.withColumn("share", F.col("count").cast("double") / whole)


def frequency_order(df: DataFrame, count: str = "count", keys: Sequence[str] = ()) -> DataFrame:
    """Largest count first, ties by key: the display order of frequency tables."""
    return df.orderBy(F.col(count).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def key_order(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending key order, numeric labels (``'2'`` before ``'10'``) by value."""
    cols = []
    for k in keys:
        cols += [F.col(k).try_cast("bigint").asc_nulls_last(), F.col(k).asc_nulls_last()]
    return df.orderBy(*cols)


def count_by(df: DataFrame, keys: Sequence[str], counted: str | None = None) -> DataFrame:
    """Generic frequency table ``{*keys, count}`` over rows with non-null keys.

    With ``counted`` only rows where that column is non-null are counted, so
    a group can show 0.
    """
    measure = F.count(F.col(counted)) if counted else row_count(df)
    return drop_null_keys(df, keys).groupBy(*keys).agg(measure.alias("count"))


def outcome_label_audit(df: DataFrame) -> DataFrame:
    """Every outcome label with its count and whether it is a known label.

    Null is a label here, one row, so that missing outcomes show up; every
    other job treats it as a violation.
    """
    g = df.groupBy("violation_type").agg(F.count(F.lit(1)).alias("checks"))
    return g.select(
        "violation_type",
        "checks",
        F.col("violation_type").eqNullSafe(F.lit(NAMED_OUTCOMES[0])).alias("is_compliant"),
        F.coalesce(F.col("violation_type").isin(list(NAMED_OUTCOMES)), F.lit(False)).alias("is_named"),
    )


def late_arrival_profile(df: DataFrame) -> DataFrame:
    """``{delay_days, checks, share}``: how many whole days after its check date
    each check landed.

    ``delay_days`` is the number of calendar days from the check date to the
    landing date (``loaded_at``), null when either is missing; ``share`` is
    the fraction of all checks.  It shows how late rows arrive, which decides
    whether a lateness bound may be set on the refresh streams.
    """
    delay = F.datediff(F.to_date("loaded_at"), F.to_date("check_ts"))
    g = df.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("checks"))
    return g.withColumn("share", F.col("checks").cast("double") / F.sum("checks").over(Window.partitionBy()))


def employee_label_variants(df: DataFrame) -> DataFrame:
    """``{normalized_name, employee_name, checks, variants}``: employee labels
    that differ only by spaces or case.

    A label's normal form trims it, collapses inner runs of spaces and folds
    case.  Only normal forms with more than one raw label are listed, one row
    per raw label with its check count.  Labels are counted first (partially
    aggregated), so the grouping by normal form sees one row per label.
    """
    labels = drop_null_keys(df, ["employee_name"]).groupBy("employee_name").agg(F.count(F.lit(1)).alias("checks"))
    norm = F.lower(F.trim(F.regexp_replace("employee_name", r"\s+", " ")))
    labels = labels.withColumn("normalized_name", norm)
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized_name"))
    return labels.withColumn("variants", variants).where(F.col("variants") > 1).select(
        "normalized_name", "employee_name", "checks", "variants"
    )


# Camera labels name their unit: F<factory>-D<department>-CAM<n>, or
# F<factory>-GATE-CAM<n> for a factory gate.
CAMERA_LABEL = r"^F(\d+)-(?:D(\d+)|GATE)-CAM\d+$"


def camera_unit_mismatch(df: DataFrame) -> DataFrame:
    """``{camera, factory, department, camera_factory, camera_department, checks}``.

    Checks whose camera label names another factory, or another department
    (gate cameras name only a factory), than the row's own unit, counted per
    camera and unit.  Numbers compare as integers, so ``F01`` names factory
    ``1``.  Rows with a null camera, factory or department, or a camera label
    of another form, are left out.
    """
    base = drop_null_keys(df, ["camera", "factory", "department"])
    cam_factory = F.regexp_extract("camera", CAMERA_LABEL, 1)
    cam_dept = F.nullif(F.regexp_extract("camera", CAMERA_LABEL, 2), F.lit(""))
    # Labels are matched once per group, not once per check.
    g = base.groupBy("camera", "factory", "department").agg(F.count(F.lit(1)).alias("checks"))
    g = g.where(F.col("camera").rlike(CAMERA_LABEL)).select("camera", "factory", "department", cam_factory.alias("camera_factory"),
                 cam_dept.alias("camera_department"), "checks")
    def as_int(c):
        return F.col(c).try_cast("bigint")

    other_factory = ~as_int("camera_factory").eqNullSafe(as_int("factory"))
    other_dept = F.col("camera_department").isNotNull() & ~as_int("camera_department").eqNullSafe(as_int("department"))
    return g.where(other_factory | other_dept)


def repeated_check_audit(df: DataFrame) -> DataFrame:
    """``{source_file, landing_date, repeated_groups, extra_copies}``: exact
    repeats per landing file and day.

    Rows are repeats when every column is equal (nulls equal).  For each
    source file and landing date (the date of ``loaded_at``) with repeats,
    ``repeated_groups`` counts distinct rows that occur more than once and
    ``extra_copies`` the rows beyond the first of each.  Repeats still count
    as separate checks in every other job; this shows where they enter.

    Nearly all rows differ, so counting before the shuffle would shrink nothing and
    hold a whole split of the log in each task.  Rows are dealt out first instead.
    """
    copies = spread(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return copies.groupBy("source_file", F.to_date("loaded_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("repeated_groups"), F.sum(F.col("copies") - 1).alias("extra_copies")
    )


def shift_hour_mismatch(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """``{shift, hour, checks}``: checks whose hour lies outside the hours of their shift.

    A shift runs from its start hour up to its end hour, past midnight if that is smaller,
    and all day if both are equal; of several schedule rows any may cover the hour.  Labels
    without a schedule row are left out.  Checks are counted per label and hour before they
    meet the schedule.
    """
    hourly = drop_null_keys(df, ["check_ts", "shift"]).groupBy("shift", F.hour("check_ts").alias("hour")).agg(F.count(F.lit(1)).alias("checks"))
    start, end, hour = F.col("start_hour"), F.col("end_hour"), F.col("hour")
    inside = F.when(start < end, (hour >= start) & (hour < end)).otherwise((hour >= start) | (hour < end))
    covered = hourly.join(schedule.select("shift", "start_hour", "end_hour"), "shift").groupBy("shift", "hour", "checks")
    return covered.agg(F.bool_or(inside).alias("inside")).where(~F.col("inside")).select("shift", "hour", "checks")
