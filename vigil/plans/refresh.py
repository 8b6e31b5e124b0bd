"""Streaming jobs that keep daily measures and overall totals current.

Each job reads ``ppe_checks`` as a stream, processes everything that has
arrived (``availableNow``), upserts the changed rows into its table under the
session's checkpoint folder and returns the table's current contents.  A
later run resumes from the checkpoint and only processes new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.measures import pct_or_zero
from vigil.operators.rates import landed_measures, monthly_rate_restatements as restatements
from vigil.operators.silence import camera_times, silences
from vigil.session import job_folder
from vigil.sources.checklog import read_check_log, table_path
from vigil.streaming.refresh import (
    check_stream,
    daily_measures,
    overall_measures,
    read_upserted,
    start_refresh,
    use_rocksdb_state,
)


# Micro-batches between snapshots of a daily table.
COMPACT_EVERY = 16

# Files per micro-batch: a first run over a large landed log works through it
# in bounded batches rather than one batch holding the whole log.
MAX_FILES_PER_BATCH = 1000


def _run(spark: SparkSession, data_dir: str, job: str, measures, keys, rocksdb: bool = False) -> DataFrame:
    log = read_check_log(spark, data_dir)
    folder = job_folder(spark, job, table_path(data_dir, "ppe_checks"))
    table, checkpoint = os.path.join(folder, "table"), os.path.join(folder, "checkpoint")
    if rocksdb:
        use_rocksdb_state(spark)
    # As a pattern the path stands for the log itself, be it one file or a folder of part files.
    path = table_path(data_dir, "ppe_checks")
    source = check_stream(spark, f"{path[:-1]}[{path[-1]}]", log.schema, max_files=MAX_FILES_PER_BATCH)
    query = start_refresh(spark, source, measures, table, checkpoint, keys=keys, compact_every=COMPACT_EVERY)
    query.awaitTermination()
    schema = measures(log).schema
    return read_upserted(spark, table, keys, schema)


def refresh_daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, factory, department) measures, kept current by a stream."""
    keys = ["check_date", "factory", "department"]
    return _run(spark, data_dir, "daily_unit_measures",
                lambda s: daily_measures(s, ["factory", "department"]), keys)


def refresh_daily_employee_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, employee) measures, kept current by a stream with RocksDB state."""
    keys = ["check_date", "employee_name"]
    t = _run(spark, data_dir, "daily_employee_measures",
             lambda s: daily_measures(s, ["employee_name"]), keys, rocksdb=True)
    return t.select(*keys, "n_checks", "n_with_outcome", "n_compliant",
                    (F.col("n_checks") - F.col("n_compliant")).alias("n_violations"))


def streaming_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall totals and both headline rates, kept current by a stream."""
    t = _run(spark, data_dir, "kpi_totals", overall_measures, [])
    total, comp = F.col("total_checks"), F.col("compliant_checks")
    return t.select(
        "total_checks",
        "compliant_checks",
        (total - comp).alias("violation_checks"),
        "typed_violations",
        pct_or_zero(comp, total).alias("compliance_rate"),
        pct_or_zero(total - comp, total).alias("violation_rate"),
    )


def monthly_rate_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late checks changed each month's rate after it was first reported: a table renewed on each refresh."""
    table = os.path.join(job_folder(spark, "rate_restatements", table_path(data_dir, "ppe_checks")), "table")
    landed = _run(spark, data_dir, "landed_measures", landed_measures, ["month", "landed_month"])
    restatements(landed).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def silent_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of cameras, past and lasting, from check times kept current by a stream."""
    return silences(_run(spark, data_dir, "camera_times", camera_times, ["camera", "check_date"], rocksdb=True))
