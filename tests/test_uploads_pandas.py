"""The CSV decoder agrees with pandas' reader on every accepted CSV upload."""

from __future__ import annotations

import io
import os

import duckdb
import pandas as pd

from datafolder import data_root
from vigil.sources.filedecode import NULL_TOKENS, decode_file

FIELDS = {"Employee_Name": "employee_name", "Shift": "shift", "Factory": "factory", "Department": "department",
          "Camera": "camera", "Violation_Type": "violation_type"}


def test_csv_uploads_match_pandas():
    path = os.path.join(data_root(), "sf0.01", "upload_files.parquet")
    files = duckdb.sql(f"SELECT file_name, content FROM read_parquet('{path}')").fetchall()
    checked = 0
    for name, content in files:
        kind, reason, rows = decode_file(name, bytes(content))
        if kind != "csv" or reason is not None:
            continue
        frame = pd.read_csv(io.BytesIO(bytes(content)), dtype=str, keep_default_na=False,
                            na_values=sorted(NULL_TOKENS))
        assert len(frame) == len(rows), name
        for col, key in FIELDS.items():
            expected = [None if pd.isna(v) else v for v in frame[col]]
            assert [r[key] for r in rows] == expected, (name, col)
        if "check_id" in frame:
            assert [r["check_id"] for r in rows] == [None if pd.isna(v) else int(v) for v in frame["check_id"]]
        checked += 1
    assert checked > 0
