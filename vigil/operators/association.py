"""How strongly the outcome of checks depends on each dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.measures import is_compliant

#: Dimensions that outcomes may depend on.
FACTORS = ("factory", "department", "shift", "camera", "employee_name")


def outcome_association(df: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """``{dimension, outcome, checks, chi_square, degrees, cramers_v}``.

    For outcome ``'violation'`` all checks fall into two classes, compliant or not; for
    ``'kind'`` the violations with a label fall into one class per label.  Checks without a
    value in the dimension are left out.  ``chi_square`` compares the count of every value and
    class with the count expected if they were independent; ``cramers_v`` puts it on a scale
    from 0 to 1 and is null where there is only one value or class.

    Checks are counted per value and label first, so the log is read and shuffled once.
    """
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in factors])
    labels = df.select("violation_type", F.inline(values)).where("value is not null")
    labels = labels.groupBy("dimension", "value", "violation_type").agg(F.count(F.lit(1)).alias("n"))

    of_class = lambda outcome, name: F.struct(F.lit(outcome).alias("outcome"), name.alias("class"))
    kind = F.when(F.col("violation_type").isNotNull() & ~is_compliant(), of_class("kind", F.col("violation_type")))
    classes = F.array_compact(F.array(of_class("violation", is_compliant().cast("string")), kind))
    cells = labels.select("dimension", "value", "n", F.inline(classes))
    cells = cells.groupBy("dimension", "outcome", "value", "class").agg(F.sum("n").alias("n"))

    per_class = cells.groupBy("dimension", "outcome", "class").agg(F.sum("n").alias("n_class"))
    totals = per_class.groupBy("dimension", "outcome").agg(F.sum("n_class").alias("checks"), F.count(F.lit(1)).alias("classes"))
    per_class = per_class.join(totals, ["dimension", "outcome"])

    value = ["dimension", "outcome", "value"]
    cells = cells.withColumn("n_value", F.sum("n").over(Window.partitionBy(*value))).join(per_class, ["dimension", "outcome", "class"])
    expected = F.col("n_value") * (F.col("n_class") / F.col("checks"))
    per_value = cells.groupBy(*value, "n_value", "checks", "classes").agg(
        F.sum((F.col("n") - expected) ** 2 / expected).alias("met"), F.sum("n_class").alias("seen")
    )
    # A class that a value never meets adds its whole expected count.
    never_met = F.col("n_value") * ((F.col("checks") - F.col("seen")) / F.col("checks"))
    sums = per_value.groupBy("dimension", "outcome", "checks", "classes").agg(
        F.sum(F.col("met") + never_met).alias("chi_square"), F.count(F.lit(1)).alias("values")
    )
    smaller = F.least("values", "classes") - 1
    return sums.select(
        "dimension", "outcome", "checks", F.when(smaller == 0, 0.0).otherwise(F.col("chi_square")).alias("chi_square"),
        ((F.col("values") - 1) * (F.col("classes") - 1)).alias("degrees"),
        F.when(smaller > 0, F.least(F.lit(1.0), F.sqrt(F.try_divide("chi_square", F.col("checks") * smaller)))).alias("cramers_v"),
    )
