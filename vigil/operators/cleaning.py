"""Cleaning the landed log and merging other sources into it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.calendar import check_date
from vigil.operators.silence import with_usable_time
from vigil.schema import DIMENSIONS, LOG_COLUMNS, NAMED_OUTCOMES

#: Spellings that win over any other, however often that one is used.
FIXED_SPELLINGS = {"shift": ("Morning", "Evening"), "violation_type": NAMED_OUTCOMES}


def without_usable_time(df: DataFrame) -> DataFrame:
    """The checks that :func:`~vigil.operators.silence.with_usable_time` leaves out."""
    return df.where(F.col("check_ts").isNull() | (F.col("check_ts") == F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def _tidy(label: str) -> Column:
    """The label without outer spaces and with single spaces inside; an empty one is null."""
    tidy = F.trim(F.regexp_replace(label, " +", " "))
    return F.when(tidy != "", tidy)


def spellings(df: DataFrame, columns: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``{dimension, label, spelling}`` for every label that is not the spelling chosen for it.

    Labels that differ only in case take the spelling on most rows, of equally frequent ones the first by
    code point, unless one of FIXED_SPELLINGS is meant.
    """
    values = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("label")) for c in columns])
    counts = df.select(F.inline(values)).where("label is not null").groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("n"))
    alike = Window.partitionBy("dimension", F.lower("label"))
    fixed = F.coalesce(*[
        F.when((F.col("dimension") == c) & (F.lower("label") == s.lower()), F.lit(s)) for c, names in FIXED_SPELLINGS.items() for s in names
    ])
    chosen = F.coalesce(fixed, F.first("label").over(alike.orderBy(F.desc("n"), "label")))
    return counts.withColumn("spelling", chosen).where("label <> spelling").select("dimension", "label", "spelling")


def tidy_checks(df: DataFrame) -> DataFrame:
    """Checks with a usable time, their labels without needless spaces; empty labels are null."""
    return with_usable_time(df).select(*[_tidy(c).alias(c) if c in DIMENSIONS else c for c in LOG_COLUMNS])


def respell(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct rows with the labels replaced that ``changes``, from :func:`spellings`, lists."""
    for c in DIMENSIONS:
        # Few labels change, so Spark sends them to the log and does not move it.
        own = changes.where(F.col("dimension") == c).select(F.col("label").alias(c), "spelling")
        rows = rows.join(own, c, "left").withColumn(c, F.coalesce("spelling", c)).drop("spelling")
    # Nearly all rows differ, so they are dealt out before copies are dropped: no task holds a whole split of the log.
    return rows.select(*LOG_COLUMNS).repartition(*LOG_COLUMNS).distinct()


def clean_checks(df: DataFrame) -> DataFrame:
    """The log with one spelling for each label, without exact copies and checks without a usable time.

    Rows that differ in any column all stay, also under one ``check_id``.  Cleaning the result again changes nothing.
    A job that stores the :func:`spellings` in between reads the log twice; this function reads it once per dimension.
    """
    rows = tidy_checks(df)
    return respell(rows, spellings(rows))


def merge_sources(log: DataFrame, uploads: DataFrame) -> DataFrame:
    """``{check_date, *dimensions, log_checks, checks}``: each distinct check of the log and of the uploaded files.

    Repeats within a source are separate checks, while equal rows of different sources are the same ones, so
    ``checks`` is the largest number that any single source holds.  ``uploads`` has ``file_id`` and the same columns;
    ``log_checks`` counts the rows of the log.  Null equals null.
    """
    what = ("check_date", *DIMENSIONS)
    own = log.select(F.lit(None).cast("bigint").alias("file_id"), check_date().alias("check_date"), *DIMENSIONS)
    held = own.unionByName(uploads.select("file_id", *what)).groupBy("file_id", *what).agg(F.count(F.lit(1)).alias("n"))
    in_log = F.max(F.when(F.col("file_id").isNull(), F.col("n")))
    return held.groupBy(*what).agg(F.coalesce(in_log, F.lit(0)).cast("bigint").alias("log_checks"), F.max("n").alias("checks"))
