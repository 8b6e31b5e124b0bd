"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from vigil.session import checkpoint_root

#: The most rows, or elements of arrays in them, that a broadcast side may hold; a longer one is joined by shuffling.
BROADCAST_ROWS = 1_000_000
#: Matches of one text that are placed at a time.
PART = 256

_SPAN = "struct<start:int,end:int,match:string>"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold_case(text: Column) -> Column:
    """The text with A-Z as a-z and all other letters kept; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_field(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema.fields, StructField(name, kind)])


def saved(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what led to it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, arrays: str | None = None) -> DataFrame:
    """``df`` marked for broadcasting if it has few rows, and few elements in its column ``arrays``; else as it is."""
    size = F.count("*") if arrays is None else F.coalesce(F.sum(F.greatest(F.size(arrays), F.lit(1))), F.lit(0))
    return F.broadcast(df) if df.agg(size).first()[0] <= BROADCAST_ROWS else df


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` has it in a lambda."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as an array of (start, end, match).

    Positions count code points from 0, the end is exclusive.  The text between
    the matches tells where each one starts.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    length = lambda x: F.length(x["gap"]) + F.length(x["match"])
    begin = lambda at, kind: F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
    add = lambda seen, at, value: F.struct(at.alias("at"), F.array_append(seen["out"], value).alias("out"))

    def place(seen: Column, x: Column) -> Column:
        start, end = seen["at"] + F.length(x["gap"]), seen["at"] + length(x)
        return add(seen, end, F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match")))

    def in_parts(pairs: Column) -> Column:
        """Appending copies an array, so many matches are placed in parts of PART matches."""
        parts = F.transform(F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(PART)), lambda at: F.slice(pairs, at + 1, F.lit(PART)))
        total = lambda part: F.aggregate(part, F.lit(0), lambda n, x: n + length(x))
        starts = lambda parts: F.aggregate(parts, begin(F.lit(0), "int"), lambda seen, part: add(seen, seen["at"] + total(part), seen["at"]), lambda seen: seen["out"])
        spans = lambda part, at: F.aggregate(part, begin(at, _SPAN), place, lambda seen: seen["out"])
        return bound(parts, lambda parts: F.flatten(F.zip_with(parts, starts(parts), spans)))

    few = lambda pairs: F.aggregate(pairs, begin(F.lit(0), _SPAN), place, lambda seen: seen["out"])
    return bound(pairs, lambda pairs: F.when(F.size(pairs) <= PART, few(pairs)).otherwise(in_parts(pairs)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its ``mask``; of overlapping spans the first counts.

    ``spans`` are sorted by start.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(seen: Column, s: Column) -> Column:
        kept = F.substring(text, seen["at"] + 1, s["start"] - seen["at"])
        grown = F.struct(s["end"].alias("at"), F.concat(seen["out"], F.array(kept, s["mask"])).alias("out"))
        return F.when(s["start"] >= seen["at"], grown).otherwise(seen)

    rest = lambda seen: F.concat(F.array_join(seen["out"], ""), F.substring(text, seen["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))
