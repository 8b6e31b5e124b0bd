"""Decoding one uploaded check file (CSV text or a workbook) into rows.

This module is the per-file helper behind :mod:`vigil.sources.uploads`: it
turns the bytes of one file into a verdict (accepted or the first failed
test) and, for an accepted file, its data rows as dictionaries of text.
Spark distributes the files; nothing here touches Spark.  It is pickled by
value with the tasks, so executors need only the standard library.

Rules (in test order): the name must end in ``.csv`` or ``.xlsx``
(case-sensitive); the content must be readable as that format; the header
must name all of ``Date, Employee_Name, Shift, Factory, Department, Camera,
Violation_Type``; every non-null ``Date`` must be a workbook date cell or the
text ``YYYY-MM-DD`` optionally followed by `` HH:MM:SS``.  Fields equal to
one of the null tokens become null; other text is kept as it is.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
import sys
import zipfile
from xml.etree import ElementTree

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header names a check file must carry, and the optional columns.
REQUIRED_HEADER = ("Date", "Employee_Name", "Shift", "Factory", "Department", "Camera", "Violation_Type")
ID_HEADER = "check_id"
NOTES_HEADER = "Notes"

# Field values that stand for a missing value.
NULL_TOKENS = frozenset({"", "NA", "N/A", "null", "None", "nan"})

DATE_TEXT = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?")

# Built-in number formats that display dates or times (ECMA-376, 18.8.30).
DATE_FORMAT_IDS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class Rejected(Exception):
    """A file fails a test; ``args[0]`` is the reason code."""


class DateCell:
    """A workbook cell that holds a date (serial number or ISO text)."""

    __slots__ = ("value",)

    def __init__(self, value: dt.date):
        self.value = value


def parse_date_text(text: str) -> dt.date | None:
    """The date of ``YYYY-MM-DD[ HH:MM:SS]`` text, or None if invalid."""
    m = DATE_TEXT.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mm, ss = m.groups()
    try:
        day = dt.date(int(y), int(mo), int(d))
        if hh is not None:
            dt.time(int(hh), int(mm), int(ss))
    except ValueError:
        return None
    return day


def null_if_token(v):
    if v is None:
        return None
    if isinstance(v, str) and v in NULL_TOKENS:
        return None
    return v


def number_text(x: float) -> str:
    """Workbook number as text: whole numbers without decimals."""
    if x == int(x):
        return str(int(x))
    return repr(x)


def serial_to_date(serial: float, date1904: bool) -> dt.date:
    """Calendar date of a workbook serial date (time of day dropped)."""
    micros = round(serial * 86_400_000_000)
    days = micros // 86_400_000_000
    if date1904:
        return dt.date(1904, 1, 1) + dt.timedelta(days=days)
    # The 1900 system counts a non-existent 1900-02-29 as day 60.
    if days < 60:
        return dt.date(1899, 12, 31) + dt.timedelta(days=days)
    return dt.date(1899, 12, 30) + dt.timedelta(days=days)


# -- CSV -------------------------------------------------------------------

def read_csv_table(content: bytes) -> list[list[str]]:
    """Rows of a UTF-8 CSV file; blank lines are skipped."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError as e:
        raise Rejected("unreadable") from e
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))  # a field may be as long as the file
    try:
        rows = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
    except csv.Error as e:
        raise Rejected("unreadable") from e
    if not rows:
        raise Rejected("unreadable")
    return rows


# -- workbooks ---------------------------------------------------------------

def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _sheet_path(z: zipfile.ZipFile, name: str | None = None) -> tuple[str, bool]:
    """Path of the named sheet (the first sheet without a name) and whether
    the workbook uses the 1904 date system."""
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904", "false").lower() in ("1", "true")
    sheets = wb.findall("m:sheets/m:sheet", NS)
    if name is not None:
        sheets = [s for s in sheets if s.get("name") == name]
    if not sheets:
        raise Rejected("unreadable")
    sheet = sheets[0]
    rid = sheet.get(f"{{{REL_NS}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            path = target.lstrip("/") if target.startswith("/") else "xl/" + target
            return path, date1904
    raise Rejected("unreadable")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in st.iterfind("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = any(ch in code for ch in "ymd") or "h" in code
    out = set()
    for i, xf in enumerate(st.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def read_xlsx_table(content: bytes, sheet: str | None = None) -> list[list]:
    """Cell values of a workbook's first sheet (or the named one), row by row.

    Text cells give ``str``, number cells ``float``, date-formatted numbers
    and ISO date cells :class:`DateCell`, booleans ``bool``; missing cells
    are None.  Rows without any value are skipped.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheet_path, date1904 = _sheet_path(z, sheet)
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iterfind("m:si", NS)]
        date_styles = _date_styles(z)
        root = ElementTree.fromstring(z.read(sheet_path))
    except Rejected:
        raise
    except Exception as e:
        raise Rejected("unreadable") from e

    rows = []
    try:
        for row in root.iterfind("m:sheetData/m:row", NS):
            cells = {}
            pos = 0
            for c in row.iterfind("m:c", NS):
                ref = c.get("r")
                idx = _col_index(ref) if ref else pos
                pos = idx + 1
                kind = c.get("t", "n")
                v = c.find("m:v", NS)
                if kind == "inlineStr":
                    is_node = c.find("m:is", NS)
                    value = _text_of(is_node) if is_node is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind in ("str", "e"):
                    value = v.text
                elif kind == "b":
                    value = v.text.strip() in ("1", "true")
                elif kind == "d":
                    value = DateCell(dt.date.fromisoformat(v.text[:10]))
                else:
                    num = float(v.text)
                    if not math.isfinite(num):
                        raise Rejected("unreadable")
                    style = int(c.get("s", "0"))
                    value = DateCell(serial_to_date(num, date1904)) if style in date_styles else num
                cells[idx] = value
            # A row whose cells hold no value (only styling) is blank, like an
            # empty line of a CSV file.
            if any(v is not None for v in cells.values()):
                width = max(cells) + 1
                rows.append([cells.get(i) for i in range(width)])
    except Exception as e:
        raise Rejected("unreadable") from e
    if not rows:
        raise Rejected("unreadable")
    return rows


# -- both formats --------------------------------------------------------------

def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, float):
        return number_text(v)
    if isinstance(v, DateCell):
        return v.value.isoformat()
    return v


def _as_id(v):
    if v is None:
        return None
    number = None
    if isinstance(v, float) and v.is_integer():
        number = int(v)
    elif isinstance(v, str) and re.fullmatch(r"-?\d{1,19}", v.strip()):
        number = int(v)
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def file_kind(name: str) -> str | None:
    """``'csv'``, ``'xlsx'`` or None, by case-sensitive suffix."""
    if name.endswith(".csv"):
        return "csv"
    if name.endswith(".xlsx"):
        return "xlsx"
    return None


def decode_file(name: str, content: bytes, sheet: str | None = None) -> tuple[str, str | None, list[dict]]:
    """``(kind, reason, rows)`` for one file; ``reason`` is None when accepted.

    Workbooks are read from their first sheet, or from ``sheet`` when named
    (a workbook without that sheet is unreadable).

    Each row maps ``check_id, check_date, employee_name, shift, factory,
    department, camera, violation_type, notes`` to its value.
    """
    kind = file_kind(name)
    if kind is None:
        return "other", "unsupported_suffix", []
    try:
        table = read_csv_table(content) if kind == "csv" else read_xlsx_table(content, sheet)
        header = [_as_text(h) for h in table[0]]
        if any(h not in header for h in REQUIRED_HEADER):
            raise Rejected("missing_columns")
        pos = {h: header.index(h) for h in (*REQUIRED_HEADER, ID_HEADER, NOTES_HEADER) if h in header}
        out = []
        for raw in table[1:]:
            def field(h):
                i = pos.get(h)
                return null_if_token(raw[i]) if i is not None and i < len(raw) else None

            date = field("Date")
            if date is None:
                day = None
            elif isinstance(date, DateCell):
                day = date.value
            elif isinstance(date, str):
                day = parse_date_text(date)
                if day is None:
                    raise Rejected("bad_date")
            else:
                raise Rejected("bad_date")
            out.append(
                {
                    "check_id": _as_id(field(ID_HEADER)),
                    "check_date": day,
                    "employee_name": _as_text(field("Employee_Name")),
                    "shift": _as_text(field("Shift")),
                    "factory": _as_text(field("Factory")),
                    "department": _as_text(field("Department")),
                    "camera": _as_text(field("Camera")),
                    "violation_type": _as_text(field("Violation_Type")),
                    "notes": _as_text(field(NOTES_HEADER)),
                }
            )
    except Rejected as r:
        return kind, r.args[0], []
    return kind, None, out
