"""How many different employees were checked within a span of days.

Distinct counts cannot be added up over days.  So each day and factory keeps a sketch of its employees, a
few kilobytes at most, and sketches can be merged: any range of days is counted from them
without reading the log again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Logarithm of a sketch's size; the standard error of a count is about 1.04 / sqrt(2 ** SKETCH_SIZE), 1.2 percent.
SKETCH_SIZE = 13
SPANS = (1, 7, 30, 365)


def employee_sketches(df: DataFrame) -> DataFrame:
    """``{factory, check_date, employees}``: a mergeable sketch of the employees of each day and factory.

    ``df`` needs ``check_date``.  Checks without a date or an employee are left out; those without a factory have
    sketches of their own, with a null factory.
    """
    rows = df.where(F.col("check_date").isNotNull() & F.col("employee_name").isNotNull())
    return rows.groupBy("factory", "check_date").agg(F.hll_sketch_agg("employee_name", F.lit(SKETCH_SIZE)).alias("employees"))


def count_between(sketches: DataFrame, first, last) -> DataFrame:
    """``{factory, employees}``: different employees per factory from day ``first`` to ``last``, both included."""
    kept = sketches.where(F.col("check_date").between(F.lit(first), F.lit(last)))
    return kept.groupBy("factory").agg(F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("employees"))


def _trailing(days: int) -> Column:
    """Employees of the ``days`` days that end with each row's own.

    Days are cut into blocks of that length.  The span of a day is then the rest of one block, from the span's
    first day on, and the next block up to the day.  Both are running unions, so each day costs
    two merges however long the span is.
    """
    block = F.floor(F.col("day") / days)
    in_block = Window.partitionBy("series", block)
    union = lambda order: F.hll_union_agg("employees").over(in_block.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.struct(block.alias("block"), union(F.col("day")).alias("upto"), union(F.col("day").desc()).alias("since"))


def employee_reach(sketches: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """``{factory, check_date, employees_<days>, ...}`` from :func:`employee_sketches`, for each of ``spans``.

    One row per factory and day with checks, and one per day with a null factory for all checks together.  Each column
    counts the different employees of so many calendar days, the row's own being the last.
    """
    day = F.unix_date("check_date").alias("day")
    known = sketches.where(F.col("factory").isNotNull()).select(F.struct("factory").alias("series"), day, "employees")
    together = sketches.groupBy("check_date").agg(F.hll_union_agg("employees").alias("employees"))
    none = F.struct(F.lit(None).cast("string").alias("factory"))
    rows = known.unionByName(together.select(none.alias("series"), day, "employees"))
    for span in spans:
        rows = rows.withColumn(f"span_{span}", _trailing(span))
    counts = []
    for span in spans:
        own = F.col(f"span_{span}")
        first = F.first(own).over(Window.partitionBy("series").orderBy("day").rangeBetween(1 - span, 0))
        both = F.when(first["block"] == own["block"], own["upto"]).otherwise(F.hll_union(first["since"], own["upto"]))
        counts.append(F.hll_sketch_estimate(both).alias(f"employees_{span}"))
    return rows.select("series.factory", F.date_from_unix_date("day").alias("check_date"), *counts)
