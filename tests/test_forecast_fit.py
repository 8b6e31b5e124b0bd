"""The vectorised grid fit equals a plain loop over the grid, point by point."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.functions.smoothing import PHIS, fit_series, parameter_grid


def brute_force(ys):
    n = len(ys)
    m = min(n, 10)
    t = list(range(1, m + 1))
    tm = sum(t) / m
    ym = sum(ys[:m]) / m
    slope = sum((ti - tm) * (yi - ym) for ti, yi in zip(t, ys[:m])) / sum((ti - tm) ** 2 for ti in t)
    intercept = ym - slope * tm
    best = None
    for a in range(1, 10):
        for b in range(0, a + 1):
            for phi in PHIS:
                alpha, beta = a / 10, b / 10
                level, trend, sse = intercept, slope, 0.0
                for y in ys:
                    f = level + phi * trend
                    e = y - f
                    sse += e * e
                    level = f + alpha * e
                    trend = phi * trend + alpha * beta * e
                key = (round(sse, 6), alpha, beta, phi)
                if best is None or key < best[0]:
                    best = (key, sse, level + phi * trend)
    (_, alpha, beta, phi), sse, pred = best
    return alpha, beta, phi, sse, pred


def test_grid_has_270_points_in_tie_order():
    g = parameter_grid()
    assert g.shape == (270, 3)
    assert [tuple(r) for r in g] == sorted(tuple(r) for r in g)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.floats(0, 100, allow_nan=False), min_size=3, max_size=40), min_size=1, max_size=6))
def test_vectorised_fit_equals_loop(series):
    got = fit_series(series)
    for s, row in zip(series, got):
        a, b, phi, sse, pred = brute_force(s)
        assert (row[0], row[1], row[2]) == (a, b, phi)
        assert row[3] == pytest.approx(sse, rel=1e-9, abs=1e-9)
        assert row[4] == pytest.approx(pred, rel=1e-9, abs=1e-9)


def test_short_series_give_no_fit():
    out = fit_series([[1.0, 2.0], None, [5.0]])
    assert np.isnan(out).all()
