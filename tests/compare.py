"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("ppe_checks", "upload_files", "saved_filters", "shift_schedule")


def duck_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6) -> None:
    """Fail unless the Spark DataFrame and the SQL give the same multiset of rows."""
    cols, expected = duck_result(sql, data_dir)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: spark {got_cols} vs sql {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row: spark {x} vs sql {y}"
