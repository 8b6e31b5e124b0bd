"""Reading and conforming the landed check log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vigil.functions.calendar import check_date, month_start, month_text
from vigil.schema import LOG_COLUMNS, REQUIRED_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_check_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed check log ``ppe_checks`` as it is, nulls and repeats included."""
    return spark.read.parquet(table_path(data_dir, "ppe_checks"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def require_columns(df: DataFrame, columns=REQUIRED_COLUMNS) -> None:
    """Fail, before any work is done, when the log lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"check log lacks required columns: {', '.join(missing)}")


def dated(df: DataFrame) -> DataFrame:
    """Checks with a time stamp: the rows the default date range keeps."""
    return df.where(F.col("check_ts").isNotNull())


def with_check_date(df: DataFrame) -> DataFrame:
    """Add ``check_date``, the calendar date of ``check_ts``."""
    return df.withColumn("check_date", check_date())


def conform_check_log(df: DataFrame, keep_extra: bool = False) -> DataFrame:
    """The typed analytics log: every landed row, with its check date.

    Checks the seven required columns first and raises ``ValueError`` when a
    column is missing, so nothing is written from a malformed log.  Values are
    copied unchanged: no trimming, case change or deduplication.  Columns
    outside the log layout are dropped, or kept after it with ``keep_extra``.
    """
    require_columns(df)
    cols = [c for c in LOG_COLUMNS if c in df.columns and c != "check_ts"]
    extra = [c for c in df.columns if c not in LOG_COLUMNS] if keep_extra else []
    return df.select(*[c for c in cols if c == "check_id"], check_date().alias("check_date"),
                     *[c for c in cols if c != "check_id"], *extra)


def with_month(df: DataFrame) -> DataFrame:
    """Tag every check with its ``check_date`` and ``'YYYY-MM'`` month."""
    d = check_date()
    return df.withColumn("check_date", d).withColumn("month", month_text(month_start(d)))


def write_conformed_log(df: DataFrame, path: str) -> None:
    """Write the conformed log as Parquet partitioned by check month.

    Partitioning by month lets date-range filters prune whole folders.  The
    write replaces the table at ``path``.
    """
    out = conform_check_log(df).withColumn("check_month", month_text(month_start(F.col("check_date"))))
    out.hint("rebalance", "check_month").write.mode("overwrite").partitionBy("check_month").parquet(path)
