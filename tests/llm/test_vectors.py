"""Whitening and grouping of vectors against plain NumPy, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from vigil.llm import vectorgroups
from vigil.llm.vectorgroups import group_vectors
from vigil.llm.whitening import whiten

GRID = "vec_id long, x array<long>, n string"


@pytest.mark.parametrize("by_rows", [False, True])
def test_whitening_equals_a_plain_version(spark, by_rows):
    r = np.random.default_rng(3)
    x = r.integers(-40, 40, (60, 5)) * np.array([1, 2, 3, 4, 5]) + 10**6
    x = np.vstack([x, x[:20], np.repeat(x[:1], 30, axis=0)])
    rows = [(i, v.tolist(), "other") for i, v in enumerate(x)]
    rows += [(900, None, None), (901, [1, 2, None, 4, 5], None), (902, [], None)]
    found = {(o["vec_id"], o["component"]): o for o in whiten(spark.createDataFrame(rows, GRID), 3, by_rows).collect()}
    assert len(found) == 3 * len(x)

    fit = x if by_rows else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for c in range(3):
        e, axis = values[-1 - c], axes[:, -1 - c]
        plain = (x - sums / n) @ axis / np.sqrt(e)
        got = np.array([found[i, c + 1]["whitened"] for i in range(len(x))])
        assert np.allclose(got, plain, atol=1e-9) or np.allclose(got, -plain, atol=1e-9)
        assert found[0, c + 1]["explained"] == pytest.approx(e / values.sum())
    for i in range(len(x)):
        assert found[i, 1]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
    assert found[0, 1]["n"] == n and found[0, 1]["identity_error"] < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    for rows in ([], [(1, None, None)], [(1, [4, 5], None), (2, [4, 5], None)]):
        assert whiten(spark.createDataFrame(rows, GRID)).count() == 0


def plain_groups(rows, least):
    """n_links and component of each id by comparing all pairs."""
    def direction(v):
        ok = v is not None and all(c is not None and np.isfinite(c) for c in v) and any(v)
        return np.array(v) / np.sqrt(np.dot(v, v)) if ok else None

    units = [(i, label, direction(v)) for i, label, v in rows]
    near = {i: {i} for i, _, _ in rows}
    for i, a, u in units:
        for j, b, v in units:
            if i != j and a is not None and a == b and u is not None and v is not None and u @ v >= least:
                near[i].add(j)
    low = {i: min(js) for i, js in near.items()}
    while True:
        lower = {i: min(low[j] for j in near[i]) for i in near}
        if lower == low:
            return {i: (len(near[i]) - 1, low[i]) for i in near}
        low = lower


@pytest.mark.parametrize("block", [4096, 40])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectorgroups, "BLOCK", block)  # small blocks give many cells, and several blocks in each
    r = np.random.default_rng(5)
    centres = r.normal(size=(12, 6))
    rows = [(i, i % 3, (centres[i % 12] + r.normal(size=6) * 0.12).tolist()) for i in range(400)]
    rows += [(1000 + i, 1, rows[1][2]) for i in range(30)]  # exact copies
    rows += [(2000, 1, None), (2001, 1, [0.0] * 6), (2002, 1, [float("nan")] * 6), (2003, None, rows[1][2]), (2004, 2, rows[1][2])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "'x' as node", "1 as n")
    found = {o["vec_id"]: (o["n_links"], o["component_id"]) for o in group_vectors(vectors).collect()}
    assert found == plain_groups(rows, 0.98)


def test_repeated_ids_and_empty_tables(spark):
    kind = "vec_id long, label int, embedding array<double>"
    assert group_vectors(spark.createDataFrame([], kind)).count() == 0
    rows = [(1, 1, [1.0, 0.0]), (1, 1, [0.0, 1.0]), (2, 1, [0.0, 2.0]), (None, 1, [0.0, 2.0]), (3, 1, [0.1, 3.0])]
    found = sorted(tuple(o) for o in group_vectors(spark.createDataFrame(rows, kind)).collect())
    assert found == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
