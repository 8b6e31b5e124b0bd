"""Damped-trend exponential smoothing fitted on a fixed parameter grid.

The model is Holt's additive trend with a damping factor (Gardner and
McKenzie, 1985), without seasonality:

    f_t = l_(t-1) + phi * b_(t-1)        e_t = y_t - f_t
    l_t = f_t + alpha * e_t              b_t = phi * b_(t-1) + alpha * beta * e_t
    forecast = l_n + phi * b_n

``l_0`` and ``b_0`` are the intercept (at t = 0) and slope of the
least-squares line through the first ``min(n, 10)`` points, with t counted
from 1.  The fit tries every grid point and keeps the least
``(round(sse, 6), alpha, beta, phi)``, which is deterministic and
reproducible, unlike an iterative optimiser.

The Spark entry point is :func:`damped_trend_fit`, a vectorised pandas UDF
over an ``array<double>`` column holding one monthly series per row.  Series
are short (one value per calendar month), so the arrays are bounded by the
time span of the log, not by its size; each Arrow batch is fitted for all its
rows and all grid points at once with NumPy.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors need not have this package installed: the fit functions travel
# with the task, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parameter grid: alpha 0.1..0.9 and beta 0.0..alpha in steps of 0.1, and
# these damping factors.
PHIS = (0.8, 0.85, 0.9, 0.95, 0.98)


def parameter_grid() -> np.ndarray:
    """The grid as a ``(270, 3)`` array of (alpha, beta, phi), in tie order."""
    rows = [
        (a / 10, b / 10, phi)
        for a in range(1, 10)
        for b in range(0, a + 1)
        for phi in PHIS
    ]
    return np.array(rows, dtype=np.float64)


GRID = parameter_grid()

FIT_SCHEMA = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("phi", T.DoubleType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def fit_same_length(ys: np.ndarray, grid: np.ndarray = GRID) -> np.ndarray:
    """Fit every row of a ``(k, n)`` array of series, ``n >= 1``.

    Returns a ``(k, 5)`` array of (alpha, beta, phi, sse, prediction).
    """
    k, n = ys.shape
    m = min(n, 10)
    t = np.arange(1, m + 1, dtype=np.float64)
    head = ys[:, :m]
    t_mean = t.mean()
    y_mean = head.mean(axis=1)
    dt = t - t_mean
    slope = ((head - y_mean[:, None]) * dt).sum(axis=1) / (dt * dt).sum() if m > 1 else np.zeros(k)
    intercept = y_mean - slope * t_mean

    alpha, beta, phi = grid[:, 0], grid[:, 1], grid[:, 2]
    level = np.repeat(intercept[:, None], len(grid), axis=1)
    trend = np.repeat(slope[:, None], len(grid), axis=1)
    sse = np.zeros_like(level)
    ab = alpha * beta
    for i in range(n):
        f = level + phi * trend
        e = ys[:, i : i + 1] - f
        sse = sse + e * e
        level = f + alpha * e
        trend = phi * trend + ab * e
    forecast = level + phi * trend
    best = np.argmin(np.round(sse, 6), axis=1)
    rows = np.arange(k)
    return np.column_stack(
        [alpha[best], beta[best], phi[best], sse[rows, best], forecast[rows, best]]
    )


def fit_series(series: list) -> np.ndarray:
    """Fit a list of 1-D series of any lengths; rows shorter than 3 give NaN."""
    out = np.full((len(series), 5), np.nan)
    by_len: dict[int, list[int]] = {}
    for i, s in enumerate(series):
        if s is not None and len(s) >= 3:
            by_len.setdefault(len(s), []).append(i)
    for n, idx in by_len.items():
        ys = np.array([np.asarray(series[i], dtype=np.float64) for i in idx])
        out[idx] = fit_same_length(ys)
    return out


@F.pandas_udf(FIT_SCHEMA)
def _damped_trend_udf(ys: pd.Series) -> pd.DataFrame:
    fitted = fit_series(list(ys))
    # NaN marks a series too short to fit; Arrow turns it into null.
    return pd.DataFrame(fitted, columns=[f.name for f in FIT_SCHEMA.fields])


def damped_trend_fit(ys: Column) -> Column:
    """Struct ``{alpha, beta, phi, sse, prediction}`` of the best grid fit.

    ``ys`` is an ``array<double>`` of monthly rates in month order.  Series
    with fewer than three values give a struct of nulls.
    """
    return _damped_trend_udf(ys)


def linear_fit(ys: Column) -> tuple[Column, Column]:
    """(slope, intercept) of the least-squares line of ``ys`` on x = 0..n-1.

    Computed with Spark's array functions on the short series; null for
    fewer than two values.
    """
    n = F.size(ys).cast("double")
    x_mean = (n - F.lit(1.0)) / F.lit(2.0)
    y_mean = F.try_divide(F.aggregate(ys, F.lit(0.0), lambda acc, y: acc + y), n)
    xs = F.sequence(F.lit(0), F.size(ys) - F.lit(1))
    sxy = F.aggregate(
        F.zip_with(xs, ys, lambda x, y: (x.cast("double") - x_mean) * (y - y_mean)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    sxx = F.aggregate(
        F.transform(xs, lambda x: (x.cast("double") - x_mean) * (x.cast("double") - x_mean)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    slope = F.when(F.size(ys) >= 2, F.try_divide(sxy, sxx))
    intercept = F.when(F.size(ys) >= 2, y_mean - slope * x_mean)
    return slope, intercept
