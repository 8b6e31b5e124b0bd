"""Forecasts of units, factories and the whole company that agree with each other.

Each level is forecast from its own checks, so a factory's forecast is not the mean of its units'
ones.  Here all of them move as little as possible until every level is the mean of its units, weighted by
their checks: the squares of the moves, weighted the same way, have the least sum, and no rate leaves
0 to 100 percent.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.forecast import monthly_measures, series_from_monthly, with_prediction

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNIT = ("factory", "department")
#: Halvings of a range of 800 percentage points, which leave less than a double can tell.
HALVINGS = 64


def _root(rises, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where each of the rising functions ``rises`` passes 0 between ``low`` and ``high``."""
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = rises(middle) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def agree(factory: np.ndarray, checks: np.ndarray, units: np.ndarray, factories: np.ndarray, whole: float) -> np.ndarray:
    """The units' new values; ``factory`` numbers each unit's factory, the last three are predictions.

    At the optimum a unit moves by as much as its factory and the whole are still off, up to the bounds: all units
    of a factory move by one step.  That step grows with the step of the whole, so both are found by halving.
    """
    share = checks / np.bincount(factory, checks)[factory]
    moved = lambda steps: np.clip(units + steps[factory], 0, 100)
    means = lambda steps: np.bincount(factory, share * moved(steps))

    def steps(off: np.ndarray) -> np.ndarray:
        """Step of each factory if the whole is ``off`` by so much."""
        wide = np.full(len(factories), 400.0)
        return _root(lambda s: s + means(s) - factories - off, -wide, wide)

    off = _root(lambda t: t + np.average(moved(steps(t)), weights=checks) - whole, np.array([-200.0]), np.array([200.0]))
    return moved(steps(off))


def consistent_forecasts(df: DataFrame) -> DataFrame:
    """``{mode, factory, department, total_checks, prediction, consistent_prediction}``.

    One row per mode and unit, factory (``department`` null) and for the whole (both null).  ``prediction`` is the
    next-month forecast of the node's own checks.  Checks without a date, factory or department are left out.
    """
    months = monthly_measures(df, UNIT).where("month is not null")
    department, factory = F.col("department"), F.col("factory")
    none = F.lit(None).cast("string")
    nodes = F.array(*[F.struct(f.alias("factory"), d.alias("department")) for f, d in ((factory, department), (factory, none), (none, none))])
    months = months.select(F.explode(nodes).alias("node"), "month", "n", "c").groupBy("node.factory", "node.department", "month")
    series = series_from_monthly(months.agg(F.sum("n").alias("n"), F.sum("c").alias("c")), UNIT)
    predicted = with_prediction(series).select("mode", *UNIT, "total_checks", "prediction")

    def settle(nodes: pd.DataFrame) -> pd.DataFrame:
        unit, whole = nodes["department"].notna().to_numpy(), nodes["factory"].isna().to_numpy()
        names = nodes.loc[~unit & ~whole].set_index("factory")["prediction"]
        at = names.index.get_indexer(nodes.loc[unit, "factory"])
        checks = nodes.loc[unit, "total_checks"].to_numpy(dtype=float)
        values = agree(at, checks, nodes.loc[unit, "prediction"].to_numpy(), names.to_numpy(), float(nodes.loc[whole, "prediction"].iloc[0]))
        out = np.empty(len(nodes))
        out[unit] = values
        out[~unit & ~whole] = np.bincount(at, checks * values) / np.bincount(at, checks)
        out[whole] = np.average(values, weights=checks)
        return nodes.assign(consistent_prediction=out)

    # A group has one row per unit and factory of the company, however many checks they log.
    schema = "mode string, factory string, department string, total_checks bigint, prediction double, consistent_prediction double"
    return predicted.groupBy("mode").applyInPandas(settle, schema)
