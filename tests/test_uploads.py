"""Reading uploaded CSV files and workbooks: round trips and rejections."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from edge import EDGE_ROWS
from vigil.plans.ingest import ingest_uploads, read_committed
from vigil.sources.filedecode import decode_file, serial_to_date
from vigil.sources.uploads import accepted_rows, decode_uploads, file_audit
from workbooks import csv_bytes, workbook_bytes

HEADER = ["check_id", "Date", "Employee_Name", "Shift", "Factory", "Department", "Camera", "Violation_Type"]
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def expected_rows():
    return sorted(
        (cid, dt.date.fromisoformat(d), emp, sh, fac, dep, cam, vt)
        for cid, d, emp, sh, fac, dep, cam, vt in EDGE_ROWS
    )


def as_tuples(rows):
    keys = ("check_id", "check_date", "employee_name", "shift", "factory", "department", "camera", "violation_type")
    return sorted(tuple(r[k] for k in keys) for r in rows)


def test_csv_round_trip_binds_by_header_name():
    order = [7, 1, 0, 2, 3, 4, 5, 6]
    rows = [[HEADER[i] for i in order]] + [[list(r)[i] for i in order] for r in EDGE_ROWS]
    kind, reason, out = decode_file("a/b/checks.csv", csv_bytes(rows))
    assert (kind, reason) == ("csv", None)
    assert as_tuples(out) == expected_rows()


def workbook_rows(date1904=False):
    rows = [HEADER]
    for cid, d, emp, sh, fac, dep, cam, vt in EDGE_ROWS:
        day = dt.date.fromisoformat(d)
        stamp = dt.datetime.combine(day, dt.time(23, 59, 30)) if cid % 2 else day
        rows.append([cid, stamp, emp, sh, None if fac is None else int(fac), int(dep), cam, vt])
    return rows


@pytest.mark.parametrize("date1904", [False, True])
@pytest.mark.parametrize("shared", [False, True])
def test_workbook_round_trip(date1904, shared):
    data = workbook_bytes({"Checks": workbook_rows(date1904), "Other": [["x"]]}, date1904, shared)
    kind, reason, out = decode_file("up/checks.xlsx", data)
    assert (kind, reason) == ("xlsx", None)
    assert as_tuples(out) == expected_rows()


def test_null_tokens_and_text_kept_as_is():
    # Made-up rows: a quoted note with a comma and quotes, and null tokens.
    rows = [HEADER + ["Notes"],
            [1, "2024-01-02 07:08:09", "NA", "N/A", "null", "None", "nan", "", 'said "hi", left'],
            [2, "2024-01-02", " Ada ", "morning", "1", "1", "C1", "Compliant ", "x"]]
    _, reason, out = decode_file("x.csv", csv_bytes(rows))
    assert reason is None
    assert out[0]["employee_name"] is None and out[0]["violation_type"] is None and out[0]["camera"] is None
    assert out[1]["employee_name"] == " Ada " and out[1]["violation_type"] == "Compliant "
    assert out[0]["check_date"] == dt.date(2024, 1, 2)


@pytest.mark.parametrize(
    "name,content,reason",
    [
        ("checks.txt", b"Date\n", "unsupported_suffix"),
        ("checks.CSV", b"Date\n", "unsupported_suffix"),
        ("checks.xlsx", b"PK\x03\x04 truncated", "unreadable"),
        ("checks.csv", b"\xff\xfe\x00bad", "unreadable"),
        ("checks.csv", b"date,employee_name,shift,factory,department,camera,violation_type\n2024-01-01,a,b,1,1,c,d\n", "missing_columns"),
        ("checks.csv", b"Date,Employee_Name,Shift,Factory,Department,Camera\n2024-01-01,a,b,1,1,c\n", "missing_columns"),
        ("checks.csv", b"Date,Employee_Name,Shift,Factory,Department,Camera,Violation_Type\n2023-02-30,a,b,1,1,c,d\n", "bad_date"),
        ("checks.csv", b"Date,Employee_Name,Shift,Factory,Department,Camera,Violation_Type\n31/12/2023,a,b,1,1,c,d\n", "bad_date"),
        ("checks.csv", b"Date,Employee_Name,Shift,Factory,Department,Camera,Violation_Type\nunknown,a,b,1,1,c,d\n", "bad_date"),
    ],
)
def test_rejections(name, content, reason):
    assert decode_file(name, content)[1] == reason


def test_serial_dates_in_both_systems():
    assert serial_to_date(45292.0, False) == dt.date(2024, 1, 1)
    assert serial_to_date(45292.0 - 1462, True) == dt.date(2024, 1, 1)
    assert serial_to_date(45292.999, False) == dt.date(2024, 1, 1)


def uploads(spark, files):
    now = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(i, n, now, c) for i, (n, c) in enumerate(files, start=1)], UPLOAD_SCHEMA)


def test_spark_decode_audit_and_rows(spark):
    good_csv = csv_bytes([HEADER] + [list(r) for r in EDGE_ROWS])
    files = [("a.csv", good_csv), ("b.xlsx", workbook_bytes({"S": workbook_rows()})), ("c.txt", b""),
             ("d.csv", b"Date\n2024-01-01\n"), ("e.csv", good_csv)]
    decoded = decode_uploads(uploads(spark, files))
    audit = {r["file_id"]: (r["status"], r["reason"], r["data_rows"]) for r in file_audit(decoded).collect()}
    assert audit == {1: ("accepted", None, 25), 2: ("accepted", None, 25), 3: ("rejected", "unsupported_suffix", None),
                     4: ("rejected", "missing_columns", None), 5: ("accepted", None, 25)}
    rows = accepted_rows(decoded).collect()
    assert len(rows) == 75  # the same bytes uploaded twice are both kept
    assert as_tuples([r for r in rows if r["file_id"] == 2]) == expected_rows()


def test_ingest_rerun_loads_no_file_twice(spark, tmp_path):
    good = csv_bytes([HEADER] + [list(r) for r in EDGE_ROWS])
    folder = str(tmp_path / "ingest")
    first = uploads(spark, [("a.csv", good), ("b.txt", b"")])
    ingest_uploads(spark, first, folder)
    both = uploads(spark, [("a.csv", good), ("b.txt", b""), ("c.csv", good)])
    checks_path, files_path = ingest_uploads(spark, both, folder)
    rows = spark.read.parquet(checks_path)
    assert rows.count() == 50
    assert sorted(r["file_id"] for r in rows.select("file_id").distinct().collect()) == [1, 3]
    assert spark.read.parquet(files_path).count() == 3
    assert os.path.isdir(checks_path)
    assert not os.listdir(os.path.join(folder, "staging"))  # each run removes its own staging table


def test_ingest_loads_files_whole_after_a_stopped_run(spark, tmp_path):
    good = csv_bytes([HEADER] + [list(r) for r in EDGE_ROWS])
    folder = str(tmp_path / "ingest")
    files = uploads(spark, [("a.csv", good), ("b.txt", b""), ("c.csv", good)])
    # What a run that stopped half way could leave: part of a file's rows and one verdict, no commit.
    decoded = decode_uploads(files)
    accepted_rows(decoded).where("file_id = 1").limit(7).write.parquet(f"{folder}/checks/run=stopped")
    file_audit(decoded).where("file_id = 1").write.parquet(f"{folder}/files/run=stopped")
    for _ in range(2):
        ingest_uploads(spark, files, folder)
        rows = read_committed(spark, folder, "checks").groupBy("file_id").count().collect()
        assert {r["file_id"]: r["count"] for r in rows} == {1: 25, 3: 25}
        assert read_committed(spark, folder, "files").count() == 3


def test_long_fields_and_oversized_ids_do_not_stop_a_file():
    row = ["99999999999999999999", "2024-01-02", "Ada", "Morning", "1", "1", "C1", "Other", "x" * 200_000]
    kind, reason, rows = decode_file("long.csv", csv_bytes([HEADER + ["Notes"], row]))
    assert reason is None and len(rows) == 1 and rows[0]["check_id"] is None


def test_styled_empty_workbook_rows_are_blank():
    import io
    import zipfile

    data = workbook_bytes({"S": workbook_rows()})
    # Append a made-up row whose cells carry a style but no value.
    src = zipfile.ZipFile(io.BytesIO(data))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as out:
        for name in src.namelist():
            body = src.read(name)
            if name == "xl/worksheets/sheet1.xml":
                body = body.replace(b"</sheetData>", b'<row r="99"><c r="A99" s="2"/><c r="B99" s="1"/></row></sheetData>')
            out.writestr(name, body)
    kind, reason, out_rows = decode_file("x.xlsx", buf.getvalue())
    assert reason is None and len(out_rows) == len(EDGE_ROWS)
