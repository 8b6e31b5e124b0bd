"""Combinations of circumstances under which most checks end in a violation.

A pattern fixes values in some of the dimensions, such as one shift at one camera.  Patterns are
counted like frequent item sets: a value that is rare by itself cannot be part of a frequent
pattern, so rare values are blanked first.  What is left has at most 1 / support values per dimension
and at most that many patterns per choice of dimensions, however large the log is.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.measures import is_compliant
from vigil.operators.counts import drop_null_keys
from vigil.session import spread

PLACES = ("employee_name", "shift", "factory", "department", "camera")
#: Least part of all checks that a pattern has, and the rate in percent that it exceeds.
SUPPORT, RATE = 0.001, 50


def _higher(v: str, n: str, than_v: Column, than_n: Column) -> Column:
    """Whether v / n is above another such rate, without rounding."""
    exact = lambda x: x.cast("decimal(19,0)")
    return exact(F.col(v)) * exact(than_n) > exact(than_v) * exact(F.col(n))


def violation_patterns(df: DataFrame, dimensions: Sequence[str] = PLACES, support: float = SUPPORT, rate: int = RATE) -> DataFrame:
    """``{*dimensions, total_checks, violation_checks, rate}``; dimensions that a pattern leaves free are null.

    One row per pattern that holds at least ``support`` of all checks, has a rate above ``rate`` percent
    and above that of every pattern made from it by freeing one dimension, so that each of its values
    adds something.  Checks with a null in one of the dimensions are left out.
    """
    cells = drop_null_keys(df, dimensions).groupBy(*dimensions).agg(F.count(F.lit(1)).alias("n"), F.count_if(~is_compliant()).alias("v"))
    total, violations = cells.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    frequent = F.col("n") >= support * total

    # At most 1 / support values per dimension pass, so these sides are small whatever the log's size.
    counted = cells
    for d in dimensions:
        common = counted.groupBy(d).agg(F.sum("n").alias("n")).where(frequent).select(F.col(d).alias("common"))
        cells = cells.join(F.broadcast(common), F.col(d) == F.col("common"), "left").withColumn(d, F.col("common")).drop("common")
    cells = cells.groupBy(*dimensions).agg(F.sum("n").alias("n"), F.sum("v").alias("v"))

    # Each cell counts for every choice among its values that are left: few rows, but much work for each.
    chosen = [set(c) for size in range(1, len(dimensions) + 1) for c in combinations(dimensions, size)]
    free = {f.name: F.lit(None).cast(f.dataType) for f in df.schema if f.name in dimensions}
    pattern = lambda c: F.when(F.concat(*[F.col(d).cast("string") for d in c]).isNotNull(), F.struct(*[(F.col(d) if d in c else free[d]).alias(d) for d in dimensions]))
    patterns = spread(cells).select(F.explode(F.array_compact(F.array(*map(pattern, chosen)))).alias("pattern"), "n", "v")
    patterns = patterns.groupBy("pattern").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).where(frequent)

    # A wider pattern has at least as many checks, so it is among the frequent ones too.
    fixed = F.array_compact(F.array(*[F.when(F.col(f"pattern.{d}").isNotNull(), F.col("pattern").withField(d, free[d])) for d in dimensions]))
    candidates = patterns.where(F.col("v") * 100 > F.col("n") * rate).select("pattern", "n", "v", F.explode(fixed).alias("wider"))
    wider = patterns.select(F.col("pattern").alias("wider"), F.col("n").alias("wider_n"), F.col("v").alias("wider_v"))
    compared = candidates.join(wider, "wider", "left").withColumn(
        "above", _higher("v", "n", F.coalesce("wider_v", F.lit(violations)), F.coalesce("wider_n", F.lit(total)))
    )
    found = compared.groupBy("pattern", "n", "v").agg(F.every("above").alias("above")).where("above")
    return found.select("pattern.*", F.col("n").alias("total_checks"), F.col("v").alias("violation_checks"), (F.col("v") / F.col("n") * 100).alias("rate"))
