"""Measure cubes: the check log pre-aggregated to the grain the dashboard needs.

A cube holds the four additive measures (``n``, ``nt``, ``c``, ``ce``) per
check date and a set of label columns.  Every count, rate, zone, matrix and
forecast over those labels can be computed from the cube instead of the
rows, because the operators sum a cube's measures where they would count
rows.  Without the employee, the cube's size is bounded by days x shifts x
units x cameras x outcome labels, however many checks the log holds, so a
page of dashboard tables costs one scan of the log and many small jobs over
the cube.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.calendar import check_date
from vigil.functions.measures import measure_aggs

# Labels of the unit cube, which serves every table not keyed by employee.
UNIT_LABELS = ("shift", "factory", "department", "camera", "violation_type")

# Labels of the employee cube, which serves the employee tables.
EMPLOYEE_LABELS = ("employee_name", "violation_type")


def check_cube(df: DataFrame, labels: Sequence[str] = UNIT_LABELS) -> DataFrame:
    """``{check_date, *labels, n, nt, c, ce}`` from check rows.

    Null labels and a null date are groups of their own, so the operators'
    own null rules still apply to the cube.  ``ce`` needs the employee, so it
    is counted from the rows whatever the labels.
    """
    d = F.col("check_date") if "check_date" in df.columns else check_date()
    return df.groupBy(d.alias("check_date"), *labels).agg(*measure_aggs())
