"""Days on which a rate shifted to a new level.

A unit's days are split into periods in the way that describes the outcomes best: every period
pays for how badly one rate fits all its checks, and a fixed price for being a period at all.
The best split is found exactly, from the last day backwards, for all units at once: a unit is one
short series of daily counts, however many checks feed it.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.measures import measures_of
from vigil.operators.counts import drop_null_keys
from vigil.session import spread

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Totals closer than this part of each other count as equal.
EQUAL = 1e-11


def _misfit(v: np.ndarray, n: np.ndarray) -> np.ndarray:
    """-2 times the log-likelihood of ``v`` violations in ``n`` checks at their own rate."""
    fits = lambda part: part * np.log(np.maximum(part, 1) / n)
    return -2 * (fits(v) + fits(n - v))


def best_periods(checks: np.ndarray, violations: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) day number of each period of the cheapest split of a series of days.

    A period costs its misfit and 3 times the logarithm of the number of days.  Of equally cheap
    splits the one with fewer periods counts, then the one whose first change is earliest, and so on.
    """
    days = len(checks)
    price = 3 * np.log(days)
    n, v = (np.concatenate([[0], np.cumsum(x)]).astype(np.float64) for x in (checks, violations))
    best, periods, end = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.zeros(days + 1, dtype=int)
    ends = np.array([days])  # where the first period of a series that begins on this day may end
    for day in range(days - 1, -1, -1):
        fit = _misfit(v[ends] - v[day], n[ends] - n[day]) + best[ends]
        least = fit.min()
        near = ends[fit <= least + EQUAL * max(1.0, least)]
        choice = near[np.lexsort((near, periods[near]))[0]]
        best[day], periods[day], end[day] = price + fit[ends == choice][0], periods[choice] + 1, choice
        # Joining two periods never improves the fit, so an end that is worse than a change right here stays worse.
        ends = np.append(ends[fit <= best[day] * (1 + EQUAL)], day)
    out, day = [], 0
    while day < days:
        out.append((day, end[day] - 1))
        day = end[day]
    return out


def rate_change_points(df: DataFrame, by: Sequence[str] = ("factory", "department")) -> DataFrame:
    """``{*by, first_day, last_day, total_checks, violation_checks, rate}``: the periods of each series.

    ``df`` needs ``check_date``.  Checks without a date or a key are left out; days without checks do
    not count as days.  A rate that never shifted gives one period.
    """
    daily = drop_null_keys(df, [*by, "check_date"]).groupBy(*by, "check_date").agg(*measures_of(df, "n", "c"))

    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("check_date", ignore_index=True)
        n, v = series["n"].to_numpy(), (series["n"] - series["c"]).to_numpy()
        rows = [
            (*series.loc[0, list(by)], series["check_date"][a], series["check_date"][b], n[a : b + 1].sum(), v[a : b + 1].sum())
            for a, b in best_periods(n, v)
        ]
        return pd.DataFrame(rows, columns=[*by, "first_day", "last_day", "total_checks", "violation_checks"])

    keys = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in by)
    # Few rows with much work each: spread them, or Spark takes them for one small task.
    periods = spread(daily, *by).groupBy(*by).applyInPandas(split, f"{keys}, first_day date, last_day date, total_checks bigint, violation_checks bigint")
    return periods.withColumn("rate", F.col("violation_checks") / F.col("total_checks") * 100)
