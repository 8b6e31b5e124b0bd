"""Group vectors that point in nearly the same direction: an exact range join in cells.

Vectors of length 1 are as far apart as their cosine says, so all links are shorter than one distance.
Up to PIVOTS vectors are pivots, and each vector lives in the cell of its nearest one.  By the
triangle inequality a vector can only be linked across the border of its cell if the border itself
is within that distance; there it also visits the neighbouring cell.  Of two neighbours only one
visits the other.  Then every cell is joined by itself, and no link is missed.

A cell of more than BLOCK vectors is compared in blocks, one task for each two of them.  Exact copies are
one vector with a number of rows, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import saved, small
from vigil.llm.neardup import components, connected

PIVOTS = 64
#: Vectors of a cell that are compared with each other at a time.
BLOCK = 4096


def _has_direction(x: Column) -> Column:
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return finite & F.exists(x, lambda v: v != 0)


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy().reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _in_cells(nodes: DataFrame, reach: float) -> DataFrame:
    """(label, cell, home, node, copies, embedding): each vector in its home cell and those it visits."""
    # Labels with more vectors use more of the pivots, so small ones are not cut up.
    sizes = saved(nodes.groupBy("label").agg(F.least(F.ceil(F.count("*") / BLOCK), F.lit(PIVOTS)).cast("long").alias("pivots")), "label-sizes")
    pivots = _unit(nodes.orderBy(F.xxhash64("node"), "node").limit(PIVOTS).select("embedding").toArrow()["embedding"].combine_chunks())
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cosine = _unit(batch["embedding"]) @ pivots.T
                cell = np.arange(len(pivots))
                cosine[cell >= batch["pivots"].to_numpy()[:, None]] = -np.inf
                home = cosine.argmax(axis=1)[:, None]
                border = np.take_along_axis(cosine, home, axis=1) - cosine  # over apart: distance to the border
                row, at = np.nonzero((cell == home) | ((cell > home) & (border <= reach * apart[home[:, 0]] + 1e-9)))
                own = pa.array(at == home[row, 0])
                taken = batch.select(["label", "node", "copies", "embedding"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(at), own], ["label", "node", "copies", "embedding", "cell", "home"])

    label = nodes.schema["label"].dataType.simpleString()
    return nodes.join(small(sizes), "label").mapInArrow(place, f"label {label}, node long, copies long, embedding array<double>, cell long, home boolean")


def _links(cells: DataFrame, similarity: float) -> DataFrame:
    """(node, low, n): per block, each linked vector, one that it is connected with, and its number of links."""
    sizes = cells.groupBy("label", "cell").agg(
        F.greatest(F.ceil(F.count_if("home") / BLOCK), F.lit(1)).cast("int").alias("inner"), F.ceil(F.count("*") / BLOCK).cast("int").alias("outer")
    )
    # All vectors of a cell look for links among those at home there: the lookers come in
    # ``outer`` parts, the others in ``inner`` ones, and a block is one part of each.
    part = lambda parts, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(parts)).cast("int")
    upto = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    pair = lambda host, guest: F.struct(host.alias("host"), guest.alias("guest"))
    as_guest = F.transform(upto("inner"), lambda host: pair(host, F.col("guest")))
    as_host = F.when(F.col("home"), F.transform(upto("outer"), lambda guest: pair(F.col("host"), guest))).otherwise(F.array().cast("array<struct<host:int,guest:int>>"))
    rows = cells.join(small(saved(sizes, "cell-sizes")), ["label", "cell"]).withColumns({"host": part("inner", 1), "guest": part("outer", 2)})
    rows = rows.withColumn("block", F.explode(F.array_union(as_guest, as_host))).select(
        "label", "cell", "block", "node", "copies", "embedding", "home",
        (F.col("home") & (F.col("block.host") == F.col("host"))).alias("is_host"), (F.col("block.guest") == F.col("guest")).alias("is_guest"),
    )

    def compare(block: pa.Table) -> pa.Table:
        node, copies, home, is_host, is_guest = (block[c].to_numpy() for c in ("node", "copies", "home", "is_host", "is_guest"))
        unit, host, guest = _unit(block["embedding"].combine_chunks()), np.flatnonzero(is_host), np.flatnonzero(is_guest)
        n, low, rows = np.zeros(len(node)), np.arange(len(node)), np.arange(len(node))
        for some in (guest[at : at + 512] for at in range(0, len(guest), 512)):
            i, j = np.nonzero(unit[some] @ unit[host].T >= similarity)
            i, j = some[i], host[j]
            i, j = i[i != j], j[i != j]
            visits = ~home[i]  # vectors at home are hosts elsewhere, so each of two counts the other as a guest
            n += np.bincount(i, copies[j], len(node)) + np.bincount(j[visits], copies[i[visits]], len(node))
            low = connected(len(node), np.append(rows, i), np.append(low, j))
        linked = np.flatnonzero(n)
        return pa.table({"node": node[linked], "low": node[low[linked]], "n": n[linked].astype(np.int64)})

    return rows.groupBy("label", "cell", "block").applyInArrow(compare, "node long, low long, n long")


def group_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector of ``vectors`` (vec_id, label, embedding).

    Two vectors are linked if their labels are equal and their cosine is at least ``similarity``.
    ``n_links`` counts the others a vector is linked with, ``component_id`` is the smallest vec_id
    that can be reached over links, its own included, and ``kept`` marks the vector that has it.

    Vectors that are null, zero, or hold null or non-finite entries, and those without a label, are
    linked with nothing.  All others have the same length.  Of rows that share a vec_id the one with the
    smallest label and entries counts.  Rows without a vec_id are left out.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).filter("vec_id is not null")
    if not rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    nodes = rows.filter(F.col("label").isNotNull() & _has_direction(F.col("embedding"))).groupBy("label", "embedding")
    nodes = saved(nodes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    if nodes.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    cells = saved(_in_cells(nodes, sqrt(max(2 - 2 * similarity, 0))), "vector-cells")
    links = saved(_links(cells, similarity), "vector-links")
    groups = components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    known = nodes.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(groups, "node", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
