"""Uploaded check files as a Spark source.

The ``upload_files`` table holds one uploaded file per row (name and bytes).
:func:`decode_uploads` decodes every file on the executors with
``mapInPandas`` - files are independent, so parallelism is across files and
a file is never split - and emits one row per data row of an accepted file,
plus one row per file that has no data row (rejected or empty), all tagged
with the file's verdict.  Audits and check rows are projections of that one
result.

Arrow moves files to the Python workers in batches; with large files, bound
the input batch by bytes with ``spark.sql.execution.arrow.maxBytesPerBatch``.
Output is yielded in slices of at most :data:`OUTPUT_ROWS` rows.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import spread
from vigil.sources.filedecode import decode_file

# The decoding step travels with the tasks, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("check_id", T.LongType()),
        T.StructField("check_date", T.DateType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("shift", T.StringType()),
        T.StructField("factory", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("camera", T.StringType()),
        T.StructField("violation_type", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

CHECK_FIELDS = ("check_id", "check_date", "employee_name", "shift", "factory", "department", "camera", "violation_type")

# Columns of typed check rows read from uploads.
UPLOAD_ROW_COLUMNS = ("file_id", *CHECK_FIELDS)

OUTPUT_ROWS = 20_000


def _frame(buf: list[dict]) -> pd.DataFrame:
    """Rows as a frame with one explicit dtype per column (nullable integers
    keep 64-bit ids exact; dates stay Python dates even when all are null)."""
    cols = {}
    for f in DECODED_SCHEMA.fields:
        values = [r.get(f.name) for r in buf]
        if isinstance(f.dataType, T.LongType):
            cols[f.name] = pd.array(values, dtype="Int64")
        else:
            cols[f.name] = pd.Series(values, dtype="object")
    return pd.DataFrame(cols)


def _decode_batches(batches: Iterator[pd.DataFrame], sheet: str | None = None) -> Iterator[pd.DataFrame]:
    buf: list[dict] = []
    for batch in batches:
        for file_id, name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
            kind, reason, rows = decode_file(name, bytes(content), sheet)
            head = {
                "file_id": file_id,
                "file_name": name,
                "kind": kind,
                "status": "rejected" if reason else "accepted",
                "reason": reason,
                "data_rows": None if reason else len(rows),
            }
            if not rows:
                buf.append({**head, "row_no": None})
            for i, r in enumerate(rows, start=1):
                buf.append({**head, "row_no": i, **r})
            if len(buf) >= OUTPUT_ROWS:
                yield _frame(buf)
                buf = []
    if buf:
        yield _frame(buf)


def of_kind(uploads: DataFrame, kind: str) -> DataFrame:
    """The files of one kind (csv, xlsx) by name, so that no other file is decoded."""
    return uploads.where(F.col("file_name").endswith(f".{kind}"))


def decode_uploads(uploads: DataFrame, sheet: str | None = None) -> DataFrame:
    """Decode every uploaded file; see the module docstring for the layout.

    Workbooks are read from their first sheet, or from ``sheet`` when named.
    """
    files = spread(uploads.select("file_id", "file_name", "content"))
    return files.mapInPandas(functools.partial(_decode_batches, sheet=sheet), DECODED_SCHEMA)


def file_audit(decoded: DataFrame) -> DataFrame:
    """``{file_id, file_name, status, reason, data_rows}``: one row per file.

    Taken from each file's first decoded row, so no shuffle is needed.
    """
    first = F.col("row_no").isNull() | (F.col("row_no") == 1)
    return decoded.where(first).select("file_id", "file_name", "status", "reason", "data_rows")


def accepted_rows(decoded: DataFrame) -> DataFrame:
    """Typed check rows of accepted files."""
    rows = decoded.where((F.col("status") == "accepted") & F.col("row_no").isNotNull())
    return rows.select(*UPLOAD_ROW_COLUMNS)
