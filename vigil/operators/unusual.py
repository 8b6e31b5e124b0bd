"""Days on which far more or fewer checks were logged than is normal for their weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.measures import is_compliant
from vigil.operators.silence import with_usable_time

#: Weeks that say what is normal (an odd number, so that one of them is the median), and how many spreads are too far.
WEEKS, TOO_FAR = 9, 4
#: Turns a median distance into a standard deviation where counts are spread normally.
TO_DEVIATION = 1.4826


def _median(values: Column | str) -> Column:
    """The middle one of WEEKS values; null where there are fewer than half of them."""
    return F.get(F.array_sort(values), F.lit(WEEKS // 2))


def unusual_days(df: DataFrame) -> DataFrame:
    """``{factory, check_date, measure, day_count, normal, spread}`` for measures ``'checks'`` and ``'violations'``.

    ``normal`` is the median of the same weekday in the WEEKS weeks before, which single odd days do not
    move, and ``spread`` how far these counts are from it, at least what chance alone explains.  Days without checks
    count as 0 from a factory's first day to the log's last.  Days with fewer weeks before them are not
    judged, and later days never change a day's row.  Checks without a factory or a usable time are left out.
    """
    rows = with_usable_time(df).where(F.col("factory").isNotNull())
    daily = rows.groupBy("factory", F.to_date("check_ts").alias("check_date")).agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(~is_compliant()).alias("violations")
    )
    # One row per factory, and then one per factory and day: small, however many checks there are.
    spans = daily.groupBy("factory").agg(F.min("check_date").alias("first"), F.max("check_date").alias("last"))
    spans = spans.select("factory", "first", F.max("last").over(Window.partitionBy()).alias("last"))
    calendar = spans.select("factory", F.explode(F.sequence("first", "last")).alias("check_date"))
    filled = calendar.join(daily, ["factory", "check_date"], "left").fillna(0, ["checks", "violations"])
    counts = filled.select("factory", "check_date", F.stack(F.lit(2), F.lit("checks"), "checks", F.lit("violations"), "violations").alias("measure", "day_count"))

    weekday = Window.partitionBy("factory", "measure", F.weekday("check_date")).orderBy("check_date")
    judged = counts.withColumn("before", F.collect_list("day_count").over(weekday.rowsBetween(-WEEKS, -1))).where(F.size("before") == WEEKS)
    judged = judged.withColumn("normal", _median(F.col("before")).cast("double"))
    distance = _median(F.transform("before", lambda n: F.abs(n - F.col("normal"))))
    by_chance = F.sqrt(F.when(F.col("normal") == 0, 1.0).otherwise(F.col("normal")))
    judged = judged.withColumn("spread", F.greatest(TO_DEVIATION * distance, by_chance)).drop("before")
    return judged.where(F.abs(F.col("day_count") - F.col("normal")) > TOO_FAR * F.col("spread"))
