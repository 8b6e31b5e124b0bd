"""Group documents whose word shingles are nearly the same.

1. Each text becomes its set of distinct shingles, MinHash samples of it, band keys made of a few
   samples each, and an odd sketch: a bitmap in which every sample flips one bit.  The XOR of
   two odd sketches has few bits set if the samples, and so the sets, are nearly equal.
2. Texts with equal sets are one node from here on.
3. Nodes that share a band key are candidates.  Odd sketches link them into clusters, loosely:
   Jaccard distance obeys the triangle inequality, so it suffices to compare the nodes of a
   bucket with some leaders and to link a little beyond the distance asked for.
4. Within each cluster the full sets decide.  Pairs are taken in the order of their estimated
   similarity and skipped if they are connected already, so a group of near copies costs about
   one comparison of sets for each of its texts, not one for each pair.

Clusters of any size are handled in blocks of about BLOCK texts.  Blocks are dealt anew once.  The
texts that are still outside their cluster's largest group then get blocks of their own, and each of
these meets every other block of the cluster, two at a time, so no link between two groups is missed
and no task holds more than two blocks, however loosely a cluster hangs together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import BROADCAST_ROWS, saved, small
from vigil.llm.words import distinct_shingles, mix, portions

WIDTH = 5
SIMILAR_PERCENT = 80

BANDS, BAND_SIZE = 24, 5
SAMPLES = 160
SKETCH_BITS = 512
#: How far an estimate by odd sketches may be off, about 4 standard deviations.
MARGIN = 0.16
#: Texts of a bucket or cluster that are compared in one task at a time.
BLOCK = 512
#: Bound on the number of nodes whose links are taken to have too many for one task.
BUSY_NODES = 100_000

_RANDOM = np.random.default_rng(11)
_FLIP = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_TURN = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of SAMPLES hash functions."""
    low = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        values = short[at : at + 1024, None] ^ _FLIP
        values *= _TURN
        np.minimum(low, values.min(axis=0), out=low)
    return low


def band_keys(samples: np.ndarray) -> np.ndarray:
    """BANDS keys for each row of samples."""
    parts = samples[:, : BANDS * BAND_SIZE].astype(np.uint64).reshape(len(samples), BANDS, BAND_SIZE)
    key = np.arange(BANDS, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(BAND_SIZE):
        key = mix(key + parts[:, :, k])
    return key.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """For each row of samples the bitmap of bits that were flipped an odd number of times."""
    bits = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    at = bits.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(at.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1).view(np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets, from their odd sketches."""
    differ = np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)
    share = np.minimum(2 * differ / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS * np.log1p(-share) / (4 * SAMPLES)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                sets = list(distinct_shingles(part["text"], width))
                samples = np.stack([minhash(s) for s in sets])
                keys, sketches = band_keys(samples), odd_sketches(samples)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel())),
                        pa.array([s.tobytes() for s in sketches], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary")


def connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` rows that each one can reach over the links a-b."""
    low = np.arange(n)
    while True:
        least, before = np.minimum(low[a], low[b]), low.copy()
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if np.array_equal(low, before):
            return low


def _bucket_links(rows: DataFrame, similar: float) -> DataFrame:
    """Loose links (a, b) among the nodes of each bucket; ``rows`` has key, node and sketch."""
    near = (1 - similar) / 2 + similar  # within this of a leader, a node needs no comparison with others
    linked = 1 - (1 - near) - (1 - similar) - MARGIN  # whatever resembles such a node is at least so close to the leader

    def links(key: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of linked nodes and of the leaders they are linked to."""
        a, b, row = [], [], np.arange(len(key))
        while len(row):
            first = np.flatnonzero(np.append(True, key[row[1:]] != key[row[:-1]]))
            leader = np.repeat(row[first], np.diff(np.append(first, len(row))))
            alike = estimate(sketch[row], sketch[leader])
            joined = (alike >= linked) & (leader != row)
            a.append(row[joined])
            b.append(leader[joined])
            row = row[(alike < near + MARGIN / 2) & (leader != row)]
        return np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; the last bucket of a batch waits for the next batch."""
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            key = table["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            rest = table.slice(cut)
            yield done(table.slice(0, cut))
        if rest is not None:
            yield done(rest)

    def done(table: pa.Table) -> pa.RecordBatch:
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, SKETCH_BITS // 64)
        low = connected(table.num_rows, *links(table["key"].to_numpy(), sketch))
        tied = np.flatnonzero(low != np.arange(len(low)))  # one link for each node, however many it has
        node = table["node"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[low[tied]])], ["a", "b"])

    large = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("low")).filter(F.col("n") > BLOCK)
    large = small(saved(large, "large-buckets"))
    # The nodes of a very large bucket are linked untested; the full sets part them later.
    stars = rows.select("key", "node").join(large, "key").filter("node != low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    others = rows.join(large.select("key"), "key", "left_anti")
    return others.repartition("key").sortWithinPartitions("key", "node").mapInArrow(link, "a long, b long").union(stars)


def _with_low(links: DataFrame, most: int) -> DataFrame:
    """Every (a, b) of ``links`` with ``low``, the smallest ``b`` of its ``a``; there are at most ``most`` links.

    No task gathers the links of a node that has very many: such nodes are few, so their ``low`` is
    broadcast, and so is that of all nodes where there are few links.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    if most <= BROADCAST_ROWS:
        return links.join(F.broadcast(low.drop("n")), "a")
    busy = F.col("n") > most // BUSY_NODES  # true of fewer than BUSY_NODES nodes
    hubs = F.broadcast(low.filter(busy).drop("n"))
    others = links.join(hubs.select("a"), "a", "left_anti").join(low.filter(~busy).drop("n"), "a")
    return links.join(hubs, "a").unionByName(others)


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Large-star and small-star steps: nodes keep pointing their neighbours to the smallest one they
    know, until nothing changes.
    """
    pairs = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, pairs = None, saved(pairs, "links")
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = _with_low(both, 2 * state[0]).withColumn("low", F.least("a", "low"))
        large = known.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        known = _with_low(large, 2 * state[0])
        links = F.array(F.struct("a", F.col("low").alias("b")), F.struct("b", "low").cast("struct<a:long,b:long>"))
        pairs = saved(known.select(F.inline(links)).filter("a != b").distinct(), "links")


def _set_links(rows: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that connect different groups, in each (cluster, block) of ``rows``.

    ``rows`` has node, group, side, sketch and shingles; nodes of one group are connected already.
    Where two sides meet, only nodes of different sides are compared.
    """

    def link(block: pd.DataFrame) -> pd.DataFrame:
        node, group = block["node"].to_numpy(), block["group"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in block["shingles"]]
        sketch = np.frombuffer(b"".join(block["sketch"]), dtype=np.uint64).reshape(len(block), -1)
        sizes = np.array([len(s) for s in sets])
        side = block["side"].to_numpy()
        one_side = side.min() == side.max()
        first, second, alike = [], [], []
        for i in range(len(block) - 1):
            close = estimate(sketch[i], sketch[i + 1 :])
            size = sizes[i + 1 :]
            fits = 100 * np.minimum(size, sizes[i]) >= percent * np.maximum(size, sizes[i])
            at = np.flatnonzero((close >= percent / 100 - MARGIN) & fits & (group[i + 1 :] != group[i]) & (one_side | (side[i + 1 :] != side[i])))
            first.append(np.full(len(at), i))
            second.append(at + i + 1)
            alike.append(close[at])
        out: list[tuple[int, int]] = []
        if first:
            i, j = np.concatenate(first), np.concatenate(second)
            order = np.argsort(-np.concatenate(alike), kind="stable")
            root = {g: g for g in group.tolist()}

            def find(g: int) -> int:
                while root[g] != g:
                    root[g] = g = root[root[g]]
                return g

            for x, y in zip(i[order].tolist(), j[order].tolist()):
                a, b = find(group[x]), find(group[y])
                if a != b:
                    shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if 100 * shared >= percent * (sizes[x] + sizes[y] - shared):
                        root[a] = b
                        out.append((node[x], node[y]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return rows.select("cluster", "block", "node", "group", "side", "sketch", "shingles").groupBy("cluster", "block").applyInPandas(link, "a long, b long")


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the group that ``links`` put each node in."""
    found = components(links).withColumnRenamed("component", "group")
    return members.drop("group").join(found, "node", "left").withColumn("group", F.coalesce("group", "node"))


def _confirmed(members: DataFrame, percent: int) -> DataFrame:
    """Links by full sets that connect each cluster as all its links would; ``members`` has cluster, node, sketch, shingles."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sizes = saved(sizes, "cluster-sizes")
    block = lambda deal: F.pmod(F.xxhash64("node", F.lit(deal)), F.col("blocks")).cast("int")
    members = members.join(small(sizes), "cluster").withColumn("side", F.lit(0))
    links = saved(_set_links(members.withColumn("group", F.col("node")).withColumn("block", block(0)), percent), "set-links")
    large = members.filter("blocks > 1")
    if sizes.filter("blocks > 1").isEmpty():
        return links
    # Deal the blocks anew, which joins the parts of a group that lay in different blocks.
    again = _set_links(_grouped(large, links).withColumn("block", block(1)), percent)
    links = saved(links.union(again), "set-links")
    # Whoever is not in a cluster's largest group now moves to blocks that meet all others.
    grouped = saved(_grouped(large, links), "grouped")
    counts = grouped.groupBy("cluster", "group").count()
    main = counts.groupBy("cluster").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"),
        F.ceil(F.max("count") / BLOCK).cast("int").alias("inner"), F.ceil((F.sum("count") - F.max("count")) / BLOCK).cast("int").alias("outer"),
    )
    grouped = grouped.join(small(main), "cluster").filter("outer > 0")
    inside = F.col("group") == F.col("main")
    deal = F.xxhash64("node", F.lit(2))
    home = F.when(inside, F.pmod(deal, F.col("inner"))).otherwise(F.col("inner") + F.pmod(deal, F.col("outer"))).cast("int")
    others = F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    meetings = grouped.withColumn("side", home).withColumn("other", F.explode(others))
    return links.union(_set_links(meetings.withColumn("block", F.struct(F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))), percent))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked if their sets of distinct ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` percent.  Words are parted by white space, A-Z count as a-z.  A text of
    fewer words is one shingle.  ``component_id`` is the smallest doc_id that can be reached over
    links, and ``kept`` marks the document that has it.

    Null, empty and blank texts have no shingles and are linked with nothing.  Rows that share a
    doc_id count as one document.  A row without a doc_id is kept unless a document with one has
    the same or a linked text.  Other columns are ignored.
    """
    rows = saved(_sketched(docs, width), "sketches")
    nodes = rows.filter("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    nodes = saved(nodes, "nodes")
    loose = _bucket_links(nodes.select(F.explode("bands").alias("key"), "node", "sketch"), percent / 100)
    pairs = components(loose)
    clusters = pairs.union(pairs.select(F.col("component").alias("node"), "component")).distinct()
    clusters = saved(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "clusters")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                found = list(distinct_shingles(part["text"], width))
                sketches = odd_sketches(np.stack([minhash(s) for s in found]))
                yield pa.RecordBatch.from_arrays(
                    [part["cluster"], part["doc_id"], pa.array([s.tobytes() for s in sketches], pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())],
                    ["cluster", "node", "sketch", "shingles"],
                )

    members = docs.select("doc_id", "text").join(small(clusters), "doc_id").select("cluster", "doc_id", "text")
    members = saved(members.mapInArrow(sets, "cluster long, node long, sketch binary, shingles binary"), "cluster-sets")
    final = components(_confirmed(members, percent))

    known = nodes.select("digest", "node").join(final, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return rows.join(known, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.col("component").isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` without the documents that resemble one with a smaller doc_id; of rows that share a doc_id one stays.

    All columns stay.  See ``near_duplicates`` for empty texts and missing ids.
    """
    found = saved(near_duplicates(docs, width, percent), "near-duplicates")
    dropped = found.filter(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    kept = docs.join(small(dropped), "doc_id", "left_anti")
    repeated = found.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    repeated = small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)
