"""Risk-zone classification of a rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.schema import COMPLIANCE_ZONES, VIOLATION, VIOLATION_ZONES


def zone(rate: Column, bins: Sequence[tuple[float, str]], as_written: bool = False) -> Column:
    """Label of the right-closed bin that holds ``rate``.

    Bins are ``(upper edge, label)`` pairs in rising order, each bin open on
    the left.  By default a rate of exactly 0 falls into the first bin; with
    ``as_written=True`` it gets no zone, as the dashboard's binning leaves the
    lowest edge out.  A rate above the last edge gets no zone either.
    """
    expr = None
    for upper, label in bins:
        cond = rate <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if as_written:
        return F.when(rate > F.lit(0.0), expr)
    return F.when(rate >= F.lit(0.0), expr)


def mode_zone(mode: Column, rate: Column, as_written: bool = False) -> Column:
    """Zone of ``rate`` using the bins of the row's mode."""
    return F.when(mode == F.lit(VIOLATION), zone(rate, VIOLATION_ZONES, as_written)).otherwise(
        zone(rate, COMPLIANCE_ZONES, as_written)
    )
