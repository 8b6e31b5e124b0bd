"""Cameras that were quiet for much longer than is usual for them.

A camera's usual pace is its mean gap: the time from its first to its last check over the number of
gaps between them.  What has to be remembered of the log is therefore when each camera was
heard, and :func:`camera_times` keeps that as one sorted list per camera and day.  A stream can keep
these lists current, since a late check only adds to the list of its own day, and no list is
longer than one day's checks of one camera.  :func:`silences` finds the long gaps in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.calendar import from_micros, micros

#: A silence is longer than this many mean gaps.
MEAN_GAPS = 10
MICROS_PER_HOUR = 3_600_000_000.0


def with_usable_time(df: DataFrame) -> DataFrame:
    """Checks whose time is known; a clock that was reset says 1970-01-01 00:00."""
    return df.where(F.col("check_ts") != F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def camera_times(df: DataFrame) -> DataFrame:
    """``{camera, check_date, times}``: the distinct check times of each camera and day, in microseconds, sorted.

    ``df`` may be a batch or a stream.  Checks without a camera or a usable time are left out.
    """
    rows = with_usable_time(df).where(F.col("camera").isNotNull())
    return rows.groupBy("camera", F.to_date("check_ts").alias("check_date")).agg(F.array_sort(F.collect_set(micros(F.col("check_ts")))).alias("times"))


def silences(times: DataFrame, mean_gaps: int = MEAN_GAPS) -> DataFrame:
    """``{camera, quiet_from, quiet_until, quiet_hours, mean_gap_hours}`` from :func:`camera_times`.

    One row for each time after which a camera was quiet for more than ``mean_gaps`` of its mean gaps.
    A silence that still lasts has no ``quiet_until`` and is measured up to the latest check of
    any camera.  Cameras heard only once have no pace and give no row.
    """
    first, last = F.element_at("times", 1), F.element_at("times", -1)
    cameras = times.groupBy("camera").agg(F.sum(F.size("times")).alias("n"), F.min(first).alias("begin"), F.max(last).alias("end"))
    latest = cameras.agg(F.max("end").alias("latest")).scalar()
    spans = cameras.where("n > 1").select("camera", (F.col("end") - F.col("begin")).alias("span"), (F.col("n") - 1).alias("gaps"))
    # Whole microseconds exceed a fraction exactly if they exceed its whole part.
    spans = spans.withColumn("usual", F.expr(f"{mean_gaps} * span div gaps"))

    # One row per camera and day, so even the busiest camera has few rows here.
    next_day = F.lead(first).over(Window.partitionBy("camera").orderBy("check_date"))
    days = times.withColumn("next_day", next_day).join(spans, "camera").withColumn("latest", latest)
    gap = lambda begin, end: F.struct(begin.alias("begin"), end.alias("end"), (F.coalesce(end, F.col("latest")) - begin).alias("quiet"))
    following = F.concat(F.slice("times", F.lit(2), F.size("times")), F.array("next_day"))
    long_gaps = F.filter(F.zip_with("times", following, gap), lambda g: g["quiet"] > F.col("usual"))
    return days.select("camera", "span", "gaps", F.inline(long_gaps)).select(
        "camera", from_micros(F.col("begin")).alias("quiet_from"), from_micros(F.col("end")).alias("quiet_until"),
        (F.col("quiet") / MICROS_PER_HOUR).alias("quiet_hours"), (F.col("span") / F.col("gaps") / MICROS_PER_HOUR).alias("mean_gap_hours"),
    )
