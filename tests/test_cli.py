"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from vigil.__main__ import main


def test_list_names_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "critical_zones" in out and "kpi_by_saved_filter" in out and "refresh_daily_measures" in out


def test_job_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "zones")
    main(["critical_zones", sf001, "--out", out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["mode", "factory", "department", "rate", "zone"]
    assert back.count() > 0 and os.path.isdir(out)
