"""Employee labels that differ only by a typing error.

Two labels that are at most two edits apart become equal when at most two characters are taken out of
each.  So every label is listed under what is left of its beginning after up to two deletions, labels
that share an entry are candidates, and only those are compared.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Least characters of the shorter label for one edit and for two.
LEAST_LENGTH = {1: 5, 2: 10}
#: Characters at the beginning of a label that are listed; what follows is compared with the candidates.
LISTED = 32


def edits(a: str, b: str, most: int = 2) -> int:
    """Least number of edits that turn ``a`` into ``b``, or ``most`` + 1 if it takes more.

    An edit inserts, removes or replaces a character or swaps two neighbours, which are not edited again.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    far = most + 1
    before, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        low, high = max(1, i - most), min(len(b), i + most)  # cells further from the diagonal cost too much
        earlier, before, row = before, row, [far] * (len(b) + 1)
        row[0] = i
        for j in range(low, high + 1):
            y = b[j - 1]
            row[j] = min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                row[j] = min(row[j], earlier[j - 2] + 1)
        if min(row) > most:
            return far
    return min(row[-1], far)


def _without_one(text: Column) -> Column:
    """``text`` without each of its characters in turn."""
    at = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _entries(label: Column) -> Column:
    """What is left of the label's beginning after no, one or two deletions, as hashes."""
    start = F.left(label, F.lit(LISTED))
    once = _without_one(start)
    twice = F.when(F.length(label) >= LEAST_LENGTH[2], F.flatten(F.transform(once, _without_one))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.transform(F.concat(F.array(start), once, twice), lambda s: F.xxhash64(s)))


def misspelt_labels(df: DataFrame, column: str = "employee_name") -> DataFrame:
    """``{label, other_label, edits, checks, other_checks}``: every pair of labels one or two edits apart.

    Labels are compared in lower case, without outer spaces and with single spaces inside.  The shorter one has at
    least LEAST_LENGTH characters for so many edits.  ``label`` is the one with more checks, of equally frequent ones
    the smaller.  Null and empty labels are left out.
    """
    plain = F.trim(F.regexp_replace(F.lower(column), " +", " "))
    labels = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).groupBy(plain.alias("label")).agg(F.sum("n").alias("n")).where("label <> ''")
    listed = labels.select("label", F.explode(_entries(F.col("label"))).alias("entry"))
    other = listed.withColumnRenamed("label", "other")
    near = F.levenshtein("label", "other", 4) >= 0  # a swap counts as two edits here
    pairs = listed.join(other, "entry").where((F.col("label") < F.col("other")) & near).select("label", "other").distinct()

    @F.pandas_udf("int")
    def count_edits(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edits(x, y) for x, y in zip(a, b)], dtype="int32")

    shorter = F.least(F.length("label"), F.length("other"))
    enough = F.when(F.col("edits") == 1, shorter >= LEAST_LENGTH[1]).when(F.col("edits") == 2, shorter >= LEAST_LENGTH[2]).otherwise(False)
    pairs = pairs.withColumn("edits", count_edits("label", "other")).where(enough)
    pairs = pairs.join(labels, "label").join(labels.select(F.col("label").alias("other"), F.col("n").alias("other_n")), "other")
    turned = F.col("other_n") > F.col("n")
    pick = lambda a, b, name: F.when(turned, F.col(b)).otherwise(F.col(a)).alias(name)
    return pairs.select(
        pick("label", "other", "label"), pick("other", "label", "other_label"), "edits", pick("n", "other_n", "checks"), pick("other_n", "n", "other_checks")
    )
