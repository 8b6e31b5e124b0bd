"""Loading check logs from files on storage: CSV, workbooks or Parquet.

:func:`load_checks` reads a file, a folder of exports or a glob pattern into one log.  Each
export is decoded whole, on an executor, by its own case-sensitive suffix, with columns bound by
its own header.  A file that cannot be loaded stops the run, so no export goes missing
unnoticed; :func:`read_check_exports` leaves such files out instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.uploads import CHECK_FIELDS, accepted_rows, decode_uploads

SUFFIXES = (".csv", ".xlsx")


def _exports(spark: SparkSession, path: str, name: str = "*") -> DataFrame:
    """``{file_id, file_name, content}`` of the files under ``path``; the id is a hash of the file's path."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", name)
    return reader.load(path).select(F.xxhash64("path").alias("file_id"), F.col("path").alias("file_name"), "content")


def read_check_exports(spark: SparkSession, path: str, suffix: str, sheet: str | None = None) -> DataFrame:
    """Typed check rows, with ``file_id``, of every file under ``path`` whose name ends in ``suffix``.

    Files may order their columns differently.  A file that fails a test, such as one with
    an invalid date or without a required column, gives no rows at all
    (see :func:`vigil.sources.uploads.file_audit` for the reasons).  Workbooks are read from
    their first sheet, or from ``sheet``.
    """
    return accepted_rows(decode_uploads(_exports(spark, path, f"*{suffix}"), sheet))


def load_checks(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """The check log at ``path``: a file, a folder with any number of them, or a glob pattern.

    A path that ends in ``.parquet`` gives the landed log as stored.  Anything else is read as check
    exports, ``.csv`` and ``.xlsx`` files side by side, and gives one row per data row:
    ``check_id, check_date, employee_name, shift, factory, department, camera, violation_type, notes``.
    ``check_id`` and ``notes`` are null where a file lacks them.  Workbooks are read from their first
    sheet, or from ``sheet``.

    Raises ``ValueError`` at once if a file has another suffix.  A file that is unreadable, lacks a
    required column or holds an invalid date fails the job that reads the rows, with its name and
    the reason in the message.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    exports = _exports(spark, path)
    known = F.col("file_name").endswith(SUFFIXES[0]) | F.col("file_name").endswith(SUFFIXES[1])
    unknown = exports.where(~known).select("file_name").first()  # reads names only, no content
    if unknown:
        raise ValueError(f"unsupported file type: {unknown['file_name']}")
    decoded = decode_uploads(exports, sheet)
    failed = F.raise_error(F.concat(F.lit("cannot load "), "file_name", F.lit(": "), "reason"))
    return decoded.where(F.when(F.col("status") == "rejected", failed.cast("boolean")).otherwise(F.col("row_no").isNotNull())).select(*CHECK_FIELDS, "notes")
