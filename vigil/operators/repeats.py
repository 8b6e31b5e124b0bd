"""Each violation beside the same employee's previous one.

Ordering all violations of an employee in one task would make a busy employee a hot spot.  So only
the violations of one employee and month are ordered together.  If there is no earlier one in the
month, it is the latest one of the employee's last month with any, of which there are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.calendar import month_start
from vigil.functions.measures import is_compliant
from vigil.operators.silence import with_usable_time


def _with_previous(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Add ``name``: the latest ``check_ts`` strictly before a row's own among rows with equal ``keys``, null equal to null."""
    months = df.groupBy(*keys, "month").agg(F.max("check_ts").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("month")).alias("before")
    months = months.select(*[F.col(k).alias(f"{k}_") for k in (*keys, "month")], before).where("before is not null")
    same: list[Column] = [df[k].eqNullSafe(months[f"{k}_"]) for k in (*keys, "month")]
    # Rows of the same time are peers and share one earlier time.
    within = F.expr(f"max(check_ts) over (partition by {', '.join(keys)}, month order by check_ts range between unbounded preceding and interval '0.000001' second preceding)")
    return df.withColumn("within", within).join(months, same, "left").select(*df.columns, F.coalesce("within", "before").alias(name))


def repeat_violations(df: DataFrame) -> DataFrame:
    """``{check_id, employee_name, check_ts, violation_type, previous_ts, previous_same_ts}`` for every violation.

    ``previous_ts`` is the employee's latest earlier violation of any kind, ``previous_same_ts`` the latest with
    the same label.  Violations at the same time, copies of a row included, share the same earlier
    one.  Checks without an employee or a usable time are left out.
    """
    rows = with_usable_time(df).where(F.col("employee_name").isNotNull() & ~is_compliant())
    rows = rows.select("check_id", "employee_name", "check_ts", "violation_type", month_start(F.to_date("check_ts")).alias("month"))
    found = _with_previous(_with_previous(rows, "previous_ts", ["employee_name"]), "previous_same_ts", ["employee_name", "violation_type"])
    return found.drop("month")
