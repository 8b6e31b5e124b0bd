"""Date expressions: the check date and the month grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def check_date(ts: str = "check_ts") -> Column:
    """Calendar date of a check time stamp; time of day dropped."""
    return F.to_date(F.col(ts))


def month_start(date: Column) -> Column:
    """First day of the date's calendar month, as a date (the grouping key)."""
    return F.trunc(date, "month")


def month_text(date: Column) -> Column:
    """Year and month of a date as ``'YYYY-MM'``."""
    return F.date_format(date, "yyyy-MM")


def next_month_text(month_first_day: Column) -> Column:
    """``'YYYY-MM'`` of the calendar month after the given month."""
    return month_text(F.add_months(month_first_day, 1))


def micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a time stamp without time zone."""
    since = (ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
    return (since.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def from_micros(value: Column) -> Column:
    """The time stamp that :func:`micros` turns into ``value``."""
    seconds = (value.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
