"""Ingestion of uploaded check files.

``read_checks_csv``, ``read_checks_xlsx`` and ``upload_file_audit`` are lazy
views of the decoded uploads.  ``ingest_upload_files`` is the loading job:
it decodes only files not processed before into a staging table, writes the
accepted rows of the run as one new partition of the typed check log and
records every file's verdict, so a rerun after a stop loads no file twice and
a file is loaded whole or not at all.  The run then removes its own staging
table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import job_folder
from vigil.sources.checklog import read_or_none, read_table, table_path
from vigil.sources.uploads import UPLOAD_ROW_COLUMNS, accepted_rows, decode_uploads, file_audit, of_kind


def read_checks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed check rows of every accepted ``.csv`` upload."""
    return accepted_rows(decode_uploads(of_kind(read_table(spark, data_dir, "upload_files"), "csv")))


def read_checks_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed check rows of every accepted ``.xlsx`` upload (first sheet)."""
    return accepted_rows(decode_uploads(of_kind(read_table(spark, data_dir, "upload_files"), "xlsx")))


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict, reason and data-row count of every upload."""
    return file_audit(decode_uploads(read_table(spark, data_dir, "upload_files")))


def read_committed(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Rows of ``folder/name`` (``checks`` or ``files``) from runs that ended well; None before the first."""
    commits, rows = (read_or_none(spark, os.path.join(folder, n)) for n in ("commits", name))
    if commits is None or rows is None:
        return None
    return rows.join(commits.select("run").distinct(), "run", "left_semi")


def ingest_uploads(spark: SparkSession, uploads: DataFrame, folder: str) -> tuple[str, str]:
    """Load the uploads not processed before into the tables under ``folder``.

    ``folder/checks`` is the typed check log and ``folder/files`` the verdict on every
    file, each with one ``run=...`` partition per run.  A run counts only once its row in
    ``folder/commits``, written last, is there: what a stopped run has left is never read,
    and the next run loads those files whole.  Returns the paths of both tables; read them
    with :func:`read_committed`.
    """
    checks_path = os.path.join(folder, "checks")
    files_path = os.path.join(folder, "files")
    done = read_committed(spark, folder, "files")
    todo = uploads if done is None else uploads.join(done.select("file_id").distinct(), "file_id", "left_anti")
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    staged = os.path.join(folder, "staging", run)
    # Decode once into a staging table; both outputs are read from it.
    decode_uploads(todo).write.parquet(staged)
    decoded = spark.read.parquet(staged)
    accepted_rows(decoded).write.parquet(os.path.join(checks_path, f"run={run}"))
    file_audit(decoded).write.parquet(os.path.join(files_path, f"run={run}"))
    spark.range(1).select(F.lit(run).alias("run")).write.mode("append").parquet(os.path.join(folder, "commits"))
    remove_own_folder(spark, staged)
    return checks_path, files_path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (the staging table), on any file system
    Spark can write to."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def ingest_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loading job over ``upload_files`` and return the typed check log."""
    folder = job_folder(spark, "ingest", table_path(data_dir, "upload_files"))
    ingest_uploads(spark, read_table(spark, data_dir, "upload_files"), folder)
    return read_committed(spark, folder, "checks").select(*UPLOAD_ROW_COLUMNS)
