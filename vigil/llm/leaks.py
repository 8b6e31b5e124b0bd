"""Find test items that leaked into training documents.

An item counts as leaked if a document contains at least four fifths of its distinct
five-word shingles, wherever they stand and however long the document is.  Similarity
of whole texts cannot show this, as a short item is a tiny part of a long document, so
the search is for containment: an item is represented by its smallest shingle hashes,
its MinHash sample, and a document becomes a candidate by holding any of them.  Items
are partitioned by size, and each size has a sample that cannot miss: of n shingles at
most floor(n/5) may be absent, so floor(n/5) + 1 samples always hold one that is there.
Items of fewer than five words are one shingle of all their words, and documents are searched for
shingles of that width too.  Candidates are then verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import bound, fold_case, saved, small

WIDTH = 5
CONTAINED = 0.8


def shingle_hashes(text: Column, width: int = WIDTH) -> Column:
    """Hashes of all ``width``-word shingles; words are runs of letters and digits, A-Z as a-z."""
    words = F.filter(F.split(fold_case(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    starts = lambda words: F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    runs = lambda words: F.transform(starts(words), lambda i: F.xxhash64(F.slice(words, i, F.lit(width))))
    return bound(words, lambda words: F.when(F.size(words) >= width, runs(words)).otherwise(F.array().cast("array<bigint>")))


def item_shingles(text: Column) -> Column:
    """(width, shingles): the distinct shingles of an item, of its whole text if that has fewer than WIDTH words."""
    by_width = [F.struct(F.lit(w).alias("width"), F.array_distinct(shingle_hashes(text, w)).alias("shingles")) for w in range(WIDTH, 0, -1)]
    return F.get(F.filter(F.array(*by_width), lambda found: F.size(found["shingles"]) > 0), F.lit(0))


def item_samples(items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(item_id, shingle): the MinHash sample of each item, as large as its size class needs."""
    absent = F.floor(F.size("shingles") * F.lit(1 - contained) + F.lit(1e-9)).cast("int")
    return items.select("item_id", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), absent + 1)).alias("shingle"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_found, containment) for every leaked item of every document.

    Null and empty texts, and those without a letter or digit, have no shingles: such an item is
    never found, and such a document never holds one.  Items whose text repeats are each reported.  A doc_id that repeats is reported once per item, with its best match; a
    null doc_id is reported like any other.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", item_shingles(F.col("text")).alias("found")).filter("found is not null")
    items = saved(items.select("item_id", "found.width", "found.shingles").distinct(), "benchmark-shingles")
    widths = [r["width"] for r in items.select("width").distinct().collect()] or [WIDTH]  # five at most
    all_shingles = F.concat(*[shingle_hashes(F.col("text"), w) for w in sorted(widths)])
    held = docs.select("doc_id", F.explode(all_shingles).alias("shingle"))
    candidates = saved(held.join(small(item_samples(items, contained)), "shingle").select("doc_id", "item_id").distinct(), "leak-candidates")

    asked = saved(candidates.groupBy("doc_id").agg(F.collect_list("item_id").alias("items")), "leak-questions")
    asked = small(asked.withColumnRenamed("doc_id", "d"), "items")
    n, found = F.size("shingles"), F.size(F.array_intersect("held", "shingles"))
    return (
        docs.join(asked, docs["doc_id"].eqNullSafe(asked["d"]))
        .select("doc_id", all_shingles.alias("held"), "items")
        .select("doc_id", "held", F.explode("items").alias("item_id"))
        .join(small(items, "shingles"), "item_id")
        .select("doc_id", "item_id", n.cast("int").alias("n_shingles"), found.alias("n_found"))
        .groupBy("doc_id", "item_id", "n_shingles").agg(F.max("n_found").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .filter(F.col("containment") >= contained)
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``docs`` without the documents that contain an item; all columns stay.

    Rows that share a leaked document's id go with it.  A row without an id stays.
    """
    leaked = saved(find_leaks(docs, benchmark, contained).select("doc_id").distinct(), "leaked")
    return docs.join(small(leaked), "doc_id", "left_anti").select(*docs.columns)
