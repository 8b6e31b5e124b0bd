"""Loading check exports from paths: CSV, workbooks and dispatch by suffix."""

from __future__ import annotations

import datetime as dt

import pytest

from edge import EDGE_ROWS
from vigil.plans.publish import PAGES, report
from vigil.sources.files import load_checks, read_check_exports
from workbooks import csv_bytes, workbook_bytes

HEADER = ["check_id", "Date", "Employee_Name", "Shift", "Factory", "Department", "Camera", "Violation_Type"]
KEYS = ("check_id", "check_date", "employee_name", "shift", "factory", "department", "camera", "violation_type")


def expected():
    return sorted((c, dt.date.fromisoformat(d), e, s, f, dp, cam, v) for c, d, e, s, f, dp, cam, v in EDGE_ROWS)


def rows(df):
    return sorted(tuple(r[k] for k in KEYS) for r in df.collect())


def test_csv_files_bind_by_header_and_map_null_tokens(spark, tmp_path):
    order = [5, 7, 1, 0, 2, 3, 4, 6]
    body = [[HEADER[i] for i in order]] + [[("NA" if r[i] is None else r[i]) for i in order] for r in EDGE_ROWS]
    path = tmp_path / "checks.csv"
    path.write_bytes(csv_bytes(body))
    assert rows(load_checks(spark, str(path))) == expected()


def test_workbook_files(spark, tmp_path):
    body = [HEADER] + [[c, dt.date.fromisoformat(d), e, s, None if f is None else int(f), int(dp), cam, v]
                       for c, d, e, s, f, dp, cam, v in EDGE_ROWS]
    path = tmp_path / "checks.xlsx"
    path.write_bytes(workbook_bytes({"Data": body}))
    assert rows(load_checks(spark, str(path))) == expected()


def test_unknown_suffix_is_rejected(spark, tmp_path):
    """One made-up file of another type stops the whole folder."""
    (tmp_path / "good.csv").write_bytes(csv_bytes([HEADER, *map(list, EDGE_ROWS)]))
    assert load_checks(spark, str(tmp_path)).count() == len(EDGE_ROWS)
    (tmp_path / "checks.CSV").write_bytes(csv_bytes([HEADER, *map(list, EDGE_ROWS)]))
    for path in (tmp_path, tmp_path / "checks.CSV"):
        with pytest.raises(ValueError, match="checks.CSV"):
            load_checks(spark, str(path))


def test_folder_with_both_kinds_keeps_notes(spark, tmp_path):
    """Made-up exports, one of each kind and one in a subfolder; only some have notes."""
    row = ["2023-02-01", "Ada", "Night", 3, 4, "C1", "No Vest"]
    (tmp_path / "a.csv").write_text('Notes,' + ",".join(HEADER[1:]) + '\n"late, said ""sorry""",' + ",".join(map(str, row)) + "\nNA," + ",".join(map(str, row)) + "\n")
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "b.xlsx").write_bytes(workbook_bytes({"Data": [[*HEADER, "Notes"], [7, dt.date(2023, 2, 1), *row[1:], "seen"]]}))
    (tmp_path / "more" / "c.csv").write_bytes(csv_bytes([HEADER[1:], row]))
    found = load_checks(spark, str(tmp_path))
    assert found.columns == [*KEYS, "notes"]
    rest = (dt.date(2023, 2, 1), "Ada", "Night", "3", "4", "C1", "No Vest")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, *rest, 'late, said "sorry"'), (None, *rest, None), (7, *rest, "seen"), (None, *rest, None)], key=str)


@pytest.mark.parametrize("name,content,reason", [
    ("cut.xlsx", b"PK\x03\x04 not a whole workbook", "unreadable"),
    ("text.csv", b"\xff\xfe\x00", "unreadable"),
    ("columns.csv", b"Date,Shift\n2023-02-01,Day\n", "missing_columns"),
    ("infinite.xlsx", workbook_bytes({"Data": [HEADER, [float("inf"), "2023-02-01", "Ada", "Day", 1, 1, "C1", "Other"]]}), "unreadable"),
])
def test_one_bad_file_stops_the_load(spark, tmp_path, name, content, reason):
    """Made-up broken files beside a good one."""
    (tmp_path / "good.csv").write_bytes(csv_bytes([HEADER, *map(list, EDGE_ROWS)]))
    (tmp_path / name).write_bytes(content)
    with pytest.raises(Exception, match=f"{name}: {reason}"):
        load_checks(spark, str(tmp_path)).count()
    assert read_check_exports(spark, str(tmp_path), name[-4:], None).count() == (len(EDGE_ROWS) if name.endswith(".csv") else 0)


def test_page_reports_cover_every_page(spark):
    from edge import edge_log

    log = edge_log(spark)
    for page in PAGES:
        tables = report(log, page)
        assert tables, page
    assert set(report(log, "risk_radar")) == {"risk_summary", "department_outcome_mix", "low_performing_departments"}


def test_named_sheet(spark, tmp_path):
    body = [HEADER] + [[c, dt.date.fromisoformat(d), e, s, None if f is None else int(f), int(dp), cam, v]
                       for c, d, e, s, f, dp, cam, v in EDGE_ROWS]
    path = tmp_path / "two.xlsx"
    path.write_bytes(workbook_bytes({"Notes": [["made-up notes sheet"]], "Sheet1": body}))
    assert rows(load_checks(spark, str(path), sheet="Sheet1")) == expected()
    assert read_check_exports(spark, str(path), ".xlsx").count() == 0  # the first sheet has no header


def test_key_order_sorts_numeric_labels_by_value(spark):
    from vigil.operators.counts import frequency_order, key_order

    df = spark.createDataFrame([("10", 1), ("2", 5), ("1", 5), ("x", 2)], "factory string, count long")
    assert [r["factory"] for r in key_order(df, "factory").collect()] == ["1", "2", "10", "x"]
    assert [r["factory"] for r in frequency_order(df, "count", ["factory"]).collect()] == ["1", "2", "x", "10"]


def test_csv_file_with_a_bad_date_gives_no_rows(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    good = [HEADER] + [list(r) for r in EDGE_ROWS]
    # A made-up export whose first date does not exist.
    bad = [HEADER, [1, "2023-02-30", "Ada", "Morning", "1", "1", "C1", "Compliant"],
           [2, "2023-02-01", "Ben", "Morning", "1", "1", "C1", "Compliant"]]
    (folder / "good.csv").write_bytes(csv_bytes(good))
    (folder / "bad.csv").write_bytes(csv_bytes(bad))
    assert rows(read_check_exports(spark, str(folder), ".csv")) == expected()


def test_each_csv_file_binds_by_its_own_header(spark, tmp_path):
    """Made-up exports with other column orders, quotes and a line break inside fields, and an id beyond 64 bits."""
    first = 'Date,Employee_Name,Shift,Factory,Department,Camera,Violation_Type,check_id\n2023-02-01,"said ""hi"", left",Night,1,2,C1,Compliant,7\n'
    second = 'check_id,Department,Factory,Date,Employee_Name,Shift,Camera,Violation_Type\n99999999999999999999,4,3,2023-02-02,"Ben\nNoor",Day,C2,No Helmet\n'
    (tmp_path / "a.csv").write_text(first)
    (tmp_path / "b.csv").write_text(second)
    (tmp_path / "c.csv").write_text("Date,Shift\n2023-02-01,Day\n")
    found = read_check_exports(spark, str(tmp_path / "*.csv"), ".csv").orderBy("check_date").collect()
    assert [tuple(r[k] for k in KEYS) for r in found] == [
        (7, dt.date(2023, 2, 1), 'said "hi", left', "Night", "1", "2", "C1", "Compliant"),
        (None, dt.date(2023, 2, 2), "Ben\nNoor", "Day", "3", "4", "C2", "No Helmet"),
    ]
