"""Dashboard filters, the outcome split and small whole-log summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.calendar import check_date
from vigil.functions.measures import outcome_mode
from vigil.schema import DIMENSIONS, LOG_COLUMNS


@dataclass(frozen=True)
class Filters:
    """One dashboard filter set.

    ``start`` and ``end`` bound the check date, both inclusive; ``None``
    leaves that side open.  Each list restricts its column to the listed
    values, compared exactly; an empty list restricts nothing, and a ``None``
    element matches rows where the column is null.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    employees: tuple = ()
    shifts: tuple = ()
    factories: tuple = ()
    departments: tuple = ()
    cameras: tuple = ()
    violation_types: tuple = ()

    def lists(self) -> dict[str, tuple]:
        """Column name to allowed values, for the six dimensions."""
        values = (self.employees, self.shifts, self.factories, self.departments, self.cameras, self.violation_types)
        return dict(zip(DIMENSIONS, (tuple(v or ()) for v in values)))


def in_list(col: Column, values: Sequence) -> Column:
    """Exact membership; a ``None`` in ``values`` also admits null."""
    present = [v for v in values if v is not None]
    cond = col.isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | col.isNull()
    return cond


def filter_date_range(df: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Checks whose calendar date lies in ``[start, end]``; null times dropped.

    The bounds become time-stamp literals on ``check_ts`` itself (``>=``
    start midnight, ``<`` the midnight after ``end``), so the filter reaches
    the Parquet scan as pushed predicates.  ``start > end`` keeps no row.
    """
    ts = F.col("check_ts")
    out = df.where(ts.isNotNull())
    if start is not None and end is not None and start > end:
        return out.where(F.lit(False))
    if start is not None:
        out = out.where(ts >= midnight(start))
    if end is not None:
        out = out.where(ts < midnight(end + dt.timedelta(days=1)))
    return out


def midnight(day: dt.date) -> Column:
    """Time-stamp literal (without zone) of the start of ``day``; built from
    text, so neither the session's nor the host's time zone shifts it."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def filter_dimensions(df: DataFrame, filters: Filters) -> DataFrame:
    """AND of the non-empty value lists."""
    for col, values in filters.lists().items():
        if values:
            df = df.where(in_list(F.col(col), values))
    return df


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """The rows a dashboard filter set keeps, all columns unchanged."""
    return filter_dimensions(filter_date_range(df, filters.start, filters.end), filters)


def select_outcome(df: DataFrame) -> DataFrame:
    """Every row once, tagged with the mode it is relevant to."""
    return df.select(outcome_mode().alias("mode"), *df.columns)


def date_bounds(df: DataFrame) -> DataFrame:
    """``{min_date, max_date}``: one row; nulls skipped."""
    d = check_date()
    return df.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def filter_options(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``{dimension, value}``: the distinct values of each filter dimension.

    One scan unpivots the dimensions and one distinct aggregate (partial on
    the map side) dedups them; null is a value of its own.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    return df.select(F.inline(pairs)).distinct()


def first_rows(df: DataFrame, n: int = 5, order_by: str = "check_id") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, not a full sort)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def last_rows(df: DataFrame, n: int = 5, order_by: str = "check_id") -> DataFrame:
    """The last ``n`` rows in ``order_by`` order, presented ascending."""
    return df.orderBy(F.col(order_by).desc()).limit(n).orderBy(F.col(order_by).asc())


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``{column_name, row_count, null_count}``: missing values per column.

    One global aggregate counts the nulls of every column in a single scan.
    Empty strings are values, not nulls.
    """
    cols = list(columns or [c for c in LOG_COLUMNS if c in df.columns])
    g = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("row_count"), F.col(c).alias("null_count")) for c in cols]
    )
    return g.select(F.inline(rows))
