"""Keeping daily check measures current as check rows arrive.

The log is append-only, so the additive measures (``n_checks``,
``n_with_outcome``, ``n_compliant``, ``n_compliant_with_employee``) can be
maintained by a Structured Streaming aggregation instead of recomputing the
whole log:

* the source is a folder of Parquet files, read incrementally;
* ``groupBy(check_date, *keys)`` keeps one running total per day and key in
  the state store, checkpointed with the source offsets, so a restart after a
  stop resumes from the last committed batch without double counting;
* no watermark is set by default, because a check that lands months late
  must still count; state then grows with days x keys, which the RocksDB
  state store keeps on disk for many keys;
* each micro-batch emits the changed keys' new totals (update mode) and
  ``foreachBatch`` upserts them into a daily table.

The daily table is merge-on-read: every micro-batch writes its changed rows
as partition ``batch=<id>`` (replacing that partition if the batch is
replayed after a failure, so replays are idempotent), and readers take, per
key, the row of the highest batch.  Every few batches the current rows are
written as a snapshot, and readers then read the latest snapshot plus the
change partitions after it.  See :func:`read_upserted`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.measures import is_compliant
from vigil.sources.checklog import read_or_none

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_measure_aggs() -> list:
    """Aggregates of the four additive measures, named for the daily table."""
    ok = is_compliant()
    return [
        F.count(F.lit(1)).alias("n_checks"),
        F.count("violation_type").alias("n_with_outcome"),
        F.count_if(ok).alias("n_compliant"),
        F.count_if(ok & F.col("employee_name").isNotNull()).alias("n_compliant_with_employee"),
    ]


def daily_measures(checks: DataFrame, keys: Sequence[str], lateness: str | None = None) -> DataFrame:
    """Per (check_date, *keys) measures of a batch or streaming frame.

    Rows without a time stamp or with a null key are left out.  With
    ``lateness`` (such as ``'30 days'``) a watermark bounds the state, at the
    price of dropping rows that arrive later than that.
    """
    rows = checks.where(F.col("check_ts").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if lateness:
        rows = rows.withWatermark("check_ts", lateness)
    return rows.groupBy(F.to_date("check_ts").alias("check_date"), *keys).agg(*daily_measure_aggs())


def overall_measures(checks: DataFrame) -> DataFrame:
    """One-row totals over every check, nulls and repeats included."""
    ok = is_compliant()
    return checks.groupBy().agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(ok).alias("compliant_checks"),
        F.count_if(F.col("violation_type").isNotNull() & ~ok).alias("typed_violations"),
    )


def snapshot_folder(table: str) -> str:
    """Folder of a merge-on-read table's compacted snapshots."""
    return table.rstrip("/") + "_snapshots"


def upsert_writer(table: str, keys: Sequence[str] | None = None, compact_every: int = 0):
    """``foreachBatch`` function that upserts a batch's rows as ``batch=<id>``.

    With ``compact_every`` and the table's ``keys``, every that many batches
    the current rows are also written as a snapshot (see
    :func:`compact_upserted`), so readers skip older change partitions.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))
        if compact_every and keys is not None and (batch_id + 1) % compact_every == 0:
            compact_upserted(batch.sparkSession, table, keys, batch.schema, upto=batch_id)

    return write


def read_upserted(
    spark: SparkSession, table: str, keys: Sequence[str], schema: T.StructType, upto: int | None = None
) -> DataFrame:
    """Current rows of a merge-on-read table: per key, the latest batch's row.

    Reads the latest snapshot (if any) and only the change partitions written
    after it; ``upto`` reads the table as of that batch.
    """
    changes = read_or_none(spark, table)
    if changes is None:
        return spark.createDataFrame([], schema)
    changes = changes.withColumn("batch", F.col("batch").cast("bigint"))
    snaps = read_or_none(spark, snapshot_folder(table))
    if snaps is not None:
        snaps = snaps.withColumn("upto", F.col("upto").cast("bigint"))
        if upto is not None:
            snaps = snaps.where(F.col("upto") <= upto)
        last = snaps.agg(F.max("upto")).first()[0]
        if last is not None:
            snap = snaps.where(F.col("upto") == last).drop("upto").withColumn("batch", F.lit(last).cast("bigint"))
            changes = changes.where(F.col("batch") > last).unionByName(snap)
    if upto is not None:
        changes = changes.where(F.col("batch") <= upto)
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("row"))
    return latest.select(*keys, "row.*")


def compact_upserted(spark: SparkSession, table: str, keys: Sequence[str], schema: T.StructType, upto: int) -> None:
    """Write the table's rows as of batch ``upto`` as snapshot ``upto=<id>``.

    Rewriting the same snapshot after a replayed batch gives the same rows,
    so compaction is idempotent.
    """
    current = read_upserted(spark, table, keys, schema, upto=upto)
    current.write.mode("overwrite").parquet(os.path.join(snapshot_folder(table), f"upto={upto}"))


def start_refresh(
    spark: SparkSession,
    source: DataFrame,
    measures,
    table: str,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    keys: Sequence[str] | None = None,
    compact_every: int = 0,
):
    """Start the refresh query; returns the ``StreamingQuery``.

    ``source`` is a streaming frame of check rows and ``measures`` turns it
    into the aggregate to maintain.  With ``available_now`` the query
    processes everything that has arrived and stops, which suits scheduled
    runs; otherwise it keeps running.  ``keys`` and ``compact_every`` enable
    periodic snapshots of the upserted table.
    """
    writer = (
        measures(source)
        .writeStream.outputMode(output_mode)
        .foreachBatch(upsert_writer(table, keys, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def check_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                 max_files: int | None = None) -> DataFrame:
    """Check rows read incrementally from the Parquet files of ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the
    session already names a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def daily_table_as_cube(daily: DataFrame) -> DataFrame:
    """A refreshed daily measures table as a measure cube.

    Renames ``n_checks, n_with_outcome, n_compliant,
    n_compliant_with_employee`` to the cube's ``n, nt, c, ce``, so the count,
    rate, zone and forecast operators run on the continuously maintained
    table instead of rescanning the log.  The table leaves out checks without
    a time stamp or a unit, so results over it describe the checks that have
    both.
    """
    return (
        daily.withColumnRenamed("n_checks", "n")
        .withColumnRenamed("n_with_outcome", "nt")
        .withColumnRenamed("n_compliant", "c")
        .withColumnRenamed("n_compliant_with_employee", "ce")
    )
