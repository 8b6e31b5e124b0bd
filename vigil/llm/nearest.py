"""Approximate nearest neighbours by multi-probe p-stable hashing.

Vectors of length 1 are projected on random Gaussian directions and the projections cut
into cells; the cells of one table's directions make a bucket.  A query's neighbour at
cosine c has projections that are normal around c times the query's, with variance
1 - c**2, so the chance that it lies in a given bucket is known.  The query visits buckets
in the order of that chance, the perturbed ones next to its own included, until the chances
add up to the success it wants.  What the tables find is ranked by exact distance.

Vectors and queries meet in blocks of bounded size:  small buckets share a block, and a bucket
that holds a large share of all rows is split over several.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.common import saved

TABLES = 2
#: Chance that a neighbour is found, over all tables.
SUCCESS = 0.97
#: Borders between the cells of a projection.
BORDERS = np.array([-0.45, 0.45])
#: Rows from which the typical cosine of a neighbour is estimated.
SAMPLE = 4000
#: Vectors and queries that meet at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 8192


@dataclass(frozen=True)
class Index:
    """Random directions per table, shape (tables, size, dimensions), and the expected cosine."""

    directions: np.ndarray
    cosine: float

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table."""
        cells = np.searchsorted(BORDERS, np.einsum("tmd,nd->tnm", self.directions, unit))
        return cells @ (len(BORDERS) + 1) ** np.arange(self.directions.shape[1])[::-1]

    def chances(self, unit: np.ndarray) -> np.ndarray:
        """Chance of each bucket of each table to hold a neighbour, shape (tables, queries, buckets)."""
        middle = self.cosine * np.einsum("tmd,nd->tnm", self.directions, unit)
        spread = sqrt(max(1 - self.cosine**2, 1e-4))
        below = np.vectorize(lambda x: (1 + erf(x / sqrt(2))) / 2)((BORDERS - middle[..., None]) / spread)
        cell = np.diff(below, axis=-1, prepend=0.0, append=1.0)
        out = cell[..., 0, :]
        for m in range(1, cell.shape[2]):
            out = (out[..., :, None] * cell[..., m, None, :]).reshape(*out.shape[:2], -1)
        return out


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the vectors that have a direction."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0)).select("vec_id", x.alias("embedding"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def build_index(vectors: DataFrame, n: int, k: int, seed: int = 7) -> Index:
    """Directions for ``n`` vectors; the cosine of a k-th neighbour comes from at most SAMPLE of them."""
    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks())
    unit = _unit(sample)
    near = unit[:200] @ unit.T
    near.sort(axis=1)
    cosine = float(np.median(near[:, -min(k + 1, len(unit))]))
    size = min(8, max(1, ceil(log(max(n, 1) / 1024 + 1, len(BORDERS) + 1)) + 1))
    return Index(np.random.default_rng(seed).normal(size=(TABLES, size, unit.shape[1])), min(max(cosine, 0.0), 0.999))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found with the largest cosine, best first.

    Equal scores are ordered by vec_id.  A query's own id is no candidate; if fewer than ``k``
    others exist, all are returned.  Vectors that are null, zero or hold null or non-finite
    components take no part.  Rows that repeat an id count once, with their best score.  All vectors
    have the same number of components.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    n = vectors.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], schema)
    index = build_index(vectors, n, k)
    n_buckets = (len(BORDERS) + 1) ** index.directions.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                for t, bucket in enumerate(index.buckets(_unit(_matrix(batch["embedding"])))):
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), t)), pa.array(bucket)], ["vec_id", "embedding", "table", "bucket"])

    placed = vectors.mapInArrow(place, "vec_id long, embedding array<double>, table long, bucket long")
    placed = saved(placed, "vector-buckets")
    held = np.zeros((TABLES, n_buckets), dtype=np.int64)  # distinct ids, so that repeated rows do not count as found
    for row in placed.groupBy("table", "bucket").agg(F.count_distinct("vec_id").alias("n")).collect():
        held[row["table"], row["bucket"]] = row["n"]
    enough = 1 - (1 - SUCCESS) ** (1 / TABLES)

    # Neighbouring buckets share a shelf of about BLOCK_VECTORS vectors; a larger one has several parts.
    shelf = (np.cumsum(held, axis=1) - held) // BLOCK_VECTORS
    parts = [-(-np.bincount(s, weights=h).astype(np.int64) // BLOCK_VECTORS) for s, h in zip(shelf, held)]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every shelf it visits, with its buckets there."""
        for batch in batches:
            for piece in (batch.slice(at, 512) for at in range(0, len(batch), 512)):
                for t, chance in enumerate(index.chances(_unit(_matrix(piece["embedding"])))):
                    order = np.argsort(-chance, axis=1, kind="stable")
                    sure = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
                    found = np.cumsum(held[t][order], axis=1)
                    # A bucket is visited unless those before it suffice, in chance and in number.
                    go_on = np.ones_like(sure, dtype=bool)
                    go_on[:, 1:] = (sure[:, :-1] < enough) | (found[:, :-1] <= k)
                    visited = np.zeros_like(go_on)
                    np.put_along_axis(visited, order, go_on, axis=1)
                    row, bucket = np.nonzero(visited & (held[t] > 0))
                    at = shelf[t][bucket]
                    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0))
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(c.take(pa.array(row[first])) for c in piece.columns), pa.array(np.full(len(first), t)), pa.array(at[first]),
                            pa.array(parts[t][at[first]]), pa.ListArray.from_arrays(pa.array(np.append(first, len(row)).astype(np.int32)), pa.array(bucket)),
                        ],
                        ["vec_id", "embedding", "table", "shelf", "parts", "buckets"],
                    )

    shelves = pa.table({
        "table": np.repeat(np.arange(TABLES), n_buckets), "bucket": np.tile(np.arange(n_buckets), TABLES),
        "shelf": shelf.ravel(), "parts": np.concatenate([p[s] for p, s in zip(parts, shelf)]),
    })
    shelves = F.broadcast(spark.createDataFrame(shelves))  # one row per bucket, at most 3**8 per table
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    # Both sides of the cogroup need keys of the same type, or equal keys land in different partitions.
    salt = lambda parts: F.pmod(F.xxhash64("vec_id"), parts).cast("long")
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), (parts - 1).cast("long")))
    probes = queries.mapInArrow(probe, "vec_id long, embedding array<double>, table long, shelf long, parts long, buckets array<long>").select(
        "vec_id", "embedding", "buckets", "table", "shelf", salt(F.lit(query_blocks)).alias("q"), each(F.col("parts")).alias("v"),
    )
    stored = placed.join(shelves, ["table", "bucket"]).select(
        "vec_id", "embedding", "bucket", "table", "shelf", each(F.lit(query_blocks)).alias("q"), salt(F.col("parts")).alias("v"),
    )

    def rank(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        """The best of one block for each of its queries, among the buckets that the query visits."""
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(q) and len(v):
            v = v.sort_values("vec_id")
            ids, bucket, b = v["vec_id"].to_numpy(), v["bucket"].to_numpy(), np.stack(v["embedding"].to_numpy())
            first, unit, lengths = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)), _unit(b), np.sqrt((b * b).sum(axis=1))
            bucket, low = bucket - bucket.min(), bucket.min()
            for query, x, buckets in zip(q["vec_id"], q["embedding"], q["buckets"]):
                visited = np.zeros(max(bucket.max(), buckets.max() - low) + 1, dtype=bool)
                visited[buckets[buckets >= low] - low] = True
                near = np.where(visited[bucket] & (ids != query), unit @ _unit(x[None])[0], -np.inf)
                by_id = np.maximum.reduceat(near, first)  # an id that repeats counts once
                least = np.partition(by_id, -k)[-k] if len(by_id) > k else -np.inf
                at = np.flatnonzero((near >= least - 1e-9) & (near > -np.inf))
                # Summed row by row, so that equal vectors get equal scores.
                score = (b[at] * x).sum(axis=1) / (lengths[at] * np.sqrt((x * x).sum()))
                best = np.lexsort((ids[at], -score))
                best = best[np.sort(np.unique(ids[at][best], return_index=True)[1])[:k]]
                out.append((np.full(len(best), query), ids[at][best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    keys = ["table", "shelf", "q", "v"]
    found = probes.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(rank, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
