"""The conformed log: typed copy with the check date, or nothing at all."""

from __future__ import annotations

import os

import pytest

from edge import edge_log
from vigil.session import recommended_settings
from vigil.sources.checklog import conform_check_log, write_conformed_log


def test_conformed_log_keeps_every_row_and_adds_the_date(spark, tmp_path):
    path = str(tmp_path / "log")
    write_conformed_log(edge_log(spark), path)
    back = spark.read.parquet(path)
    assert back.count() == 25
    assert {r["check_month"] for r in back.select("check_month").distinct().collect()} == {"2023-11", "2023-12", "2024-02"}
    assert back.where("check_date IS NULL").count() == 0


def test_missing_column_fails_before_writing(spark, tmp_path):
    path = str(tmp_path / "log")
    with pytest.raises(ValueError, match="camera"):
        write_conformed_log(edge_log(spark).drop("camera"), path)
    assert not os.path.exists(path)
    with pytest.raises(ValueError):
        conform_check_log(edge_log(spark).drop("check_ts"))


def test_recommended_settings_scale_partitions():
    small = recommended_settings(10 * 1024**2, 8)
    big = recommended_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 819200


def test_extra_columns_kept_on_request(spark):
    from pyspark.sql import functions as F

    df = edge_log(spark).withColumn("Notes", F.lit("made-up note"))
    assert "Notes" not in conform_check_log(df).columns
    assert conform_check_log(df, keep_extra=True).columns[-1] == "Notes"
