"""Whiten vectors: project them on their main components, each scaled to variance 1.

Vectors come in fixed point, as arrays of whole numbers, so that equal vectors meet and sums
are exact.  Each distinct vector is kept once, with the number of its rows.  Its weight in the fit is
that number or 1.  The covariance is the sum of small matrix products, one from each task, of vectors
that are centred before they are multiplied: values far from 0 cost no precision.  Each distinct
vector is whitened once and then joined with its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import saved

#: Components whose variance is below this part of the largest one are rounding noise.
NOISE = 1e-10

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _products(df: DataFrame, column: str, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Weighted sum over the rows of v v', where v is the centred ``column`` followed by a 1.

    Each task adds up its own rows; what reaches the driver depends on the vectors' length alone.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                v = centred(_matrix(batch[column]))
                v = np.hstack([v, np.ones((len(v), 1))])
                part = (v * batch["weight"].to_numpy()[:, None]).T @ v
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, total)], ["i", "j", "value"])

    parts = df.select(column, "weight").mapInArrow(multiply, "i long, j long, value double")
    sums = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    size = int(sums["i"].to_numpy().max()) + 1
    out = np.zeros((size, size))
    out[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["value"].to_numpy()
    return out


def main_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances, largest first, and unit vectors (as columns) of up to ``most`` components.

    The largest entry of each vector is positive.
    """
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > NOISE * max(values.max(), 0.0)]
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])


def whiten(vectors: DataFrame, components: int = 16, by_rows: bool = False) -> DataFrame:
    """Each row of ``vectors`` (vec_id, x: array of long) once for each component.

    ``component`` counts from 1 by falling variance, ``whitened`` is the centred vector's part along
    it over its standard deviation, ``explained`` the component's share of all variance.  ``n`` is the
    total weight of the fit, ``deviation`` the exact sum of the squares of n * x - (sum of all x), or null
    if it exceeds a long, and ``identity_error`` how far the whitened vectors' covariance is from the
    identity matrix at most.  A distinct vector weighs 1, or with ``by_rows`` as much as it has rows.

    Null and empty vectors and those with a null entry are left out.  All others must have the same
    length.  Repeated rows and ids are rows like all others.  Components without variance are left
    out, so a table with less than two distinct vectors gives no rows.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("x").cast("array<long>").alias("x"))
    rows = rows.filter((F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull()))
    distinct = rows.groupBy("x").agg(F.count("*").alias("rows"))
    distinct = saved(distinct.select("x", (F.col("rows") if by_rows else F.lit(1).cast("long")).alias("weight")), "distinct-vectors")

    n = distinct.agg(F.sum("weight")).first()[0]
    if n is None:
        return spark.createDataFrame([], SCHEMA)
    entries = distinct.select("weight", F.posexplode("x").alias("at", "value"))
    sums = entries.groupBy("at").agg(F.sum(F.col("value") * F.col("weight")).alias("value")).toArrow().sort_by("at")["value"].to_numpy()

    covariance = _products(distinct, "x", lambda x: (n * x - sums) / n)[:-1, :-1] / n
    variances, axes = main_components(covariance, components)
    if not len(variances):
        return spark.createDataFrame([], SCHEMA)
    scaled = axes / np.sqrt(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                off = n * _matrix(batch["x"]) - sums
                too_large = (off.astype(np.float64) ** 2).sum(axis=1) > 9.2e18
                out = (off / n) @ scaled
                bounds = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array((off * off).sum(axis=1), mask=too_large), pa.ListArray.from_arrays(pa.array(bounds), pa.array(out.ravel()))],
                    ["x", "weight", "deviation", "whitened"],
                )

    whitened = saved(distinct.mapInArrow(project, "x array<long>, weight long, deviation long, whitened array<double>"), "whitened")
    products = _products(whitened, "whitened", lambda x: x) / n
    mean = products[-1, :-1]
    error = float(np.abs(products[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())
    explained = F.array(*map(F.lit, (variances / np.trace(covariance)).tolist()))
    return rows.join(whitened, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
