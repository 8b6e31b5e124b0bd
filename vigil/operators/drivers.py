"""Why the overall violation rate changed from month to month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.calendar import check_date, month_start, month_text
from vigil.functions.measures import measures_of


def growth_drivers(df: DataFrame, by: Sequence[str] = ("factory", "department")) -> DataFrame:
    """``{month, *by, rate_effect, mix_effect}``: what each unit added to the change since the month before.

    ``rate_effect`` is the part due to the unit's own rate, ``mix_effect`` the part due to its share of all checks: more
    checks at a unit that is worse than the rest raise the overall rate though no unit got worse.  Over a month's
    units both add up to the change of the overall rate in percentage points.  A null label is a label like any other.
    Checks without a time are left out, and so is the first month.
    """
    dated = df.where(F.col("check_ts").isNotNull()).groupBy(*by, month_start(check_date()).alias("month"))
    units = dated.agg(*measures_of(df, "n", "c")).select(*by, "month", "n", (F.col("n") - F.col("c")).alias("v"))

    # One row per month: its totals, those of the month before, and which month comes next.
    in_order = Window.orderBy("month")
    months = units.groupBy("month").agg(F.sum("n").alias("all1"), F.sum("v").alias("bad1"))
    months = months.select("*", F.lag("all1").over(in_order).alias("all0"), F.lag("bad1").over(in_order).alias("bad0"), F.lead("month").over(in_order).alias("next"))

    # A unit's month is the later one of its own comparison and the earlier one of the next.
    own = F.struct(F.col("month"), F.lit(0).alias("n0"), F.lit(0).alias("v0"), F.col("n").alias("n1"), F.col("v").alias("v1"))
    after = F.struct(F.col("next").alias("month"), F.col("n").alias("n0"), F.col("v").alias("v0"), F.lit(0).alias("n1"), F.lit(0).alias("v1"))
    sides = units.join(months.select("month", "next"), "month").select(*by, F.inline(F.array(own, after)))
    pairs = sides.groupBy("month", *by).agg(*[F.sum(c).alias(c) for c in ("n0", "v0", "n1", "v1")])
    pairs = pairs.join(months.where("all0 is not null"), "month")

    rate = lambda v, n: F.try_divide(F.col(v) * 100.0, F.col(n))
    r0, r1 = F.coalesce(rate("v0", "n0"), rate("v1", "n1")), F.coalesce(rate("v1", "n1"), rate("v0", "n0"))
    s0, s1 = F.col("n0") / F.col("all0"), F.col("n1") / F.col("all1")
    overall = (rate("bad0", "all0") + rate("bad1", "all1")) / 2
    return pairs.select(
        month_text(F.col("month")).alias("month"), *by,
        ((s0 + s1) / 2 * (r1 - r0)).alias("rate_effect"), ((s1 - s0) * ((r0 + r1) / 2 - overall)).alias("mix_effect"),
    )
