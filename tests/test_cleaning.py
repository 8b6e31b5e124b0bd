"""Cleaning the log and merging uploads, on the test tables and made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from datafolder import data_root
from jobs import job
from vigil.operators.cleaning import clean_checks, without_usable_time
from vigil.schema import DIMENSIONS
from vigil.sources.checklog import read_check_log, read_table
from vigil.sources.uploads import accepted_rows, decode_uploads


def test_cleaning_twice_changes_nothing(spark):
    log = read_check_log(spark, os.path.join(data_root(), "odd"))
    once = clean_checks(log)
    twice = clean_checks(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert without_usable_time(once).count() == 0 < without_usable_time(log).count()
    assert once.where("violation_type = 'compliant' or shift = 'morning'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_log_equals_a_plain_count(spark, folder):
    data = os.path.join(data_root(), folder)
    what = ["check_date", *DIMENSIONS]
    log = Counter(map(tuple, read_check_log(spark, data).selectExpr("to_date(check_ts)", *DIMENSIONS).collect()))
    files: dict = {}
    for row in accepted_rows(decode_uploads(read_table(spark, data, "upload_files"))).select("file_id", *what).collect():
        files.setdefault(row[0], Counter())[tuple(row)[1:]] += 1
    most = Counter(log)
    for held in files.values():
        most |= held
    found = {tuple(r)[:7]: tuple(r)[7:] for r in job("merge_uploads_into_log")(spark, data).collect()}
    assert found == {check: (log[check], n) for check, n in most.items()} and files
