"""Camera silences: streamed in parts and restarted, against the batch result and planted gaps."""

from __future__ import annotations

import datetime as dt
import os

from vigil.operators.silence import camera_times, silences
from vigil.plans import refresh
from vigil.schema import LOG_COLUMNS

START = dt.datetime(2024, 3, 30, 12)


def log(spark, times):
    """Made-up checks of (camera, hours after START)."""
    rows = [(camera, None if h is None else START + dt.timedelta(hours=h)) for camera, h in times]
    df = spark.createDataFrame(rows, "camera string, check_ts timestamp_ntz")
    kinds = {"check_id": "bigint", "loaded_at": "timestamp_ntz"}
    return df.selectExpr(*[c if c in df.columns else f"cast(null as {kinds.get(c, 'string')}) as {c}" for c in LOG_COLUMNS])


def found(df):
    hours = lambda t: None if t is None else (t - START).total_seconds() / 3600
    return sorted((r["camera"], hours(r["quiet_from"]), hours(r["quiet_until"]), round(r["quiet_hours"], 9)) for r in df.collect())


STEADY = [("A", h) for h in range(100)]
REST = [("A", 100), ("A", 160), ("A", 160), ("A", None), (None, 3), *[("B", h / 2) for h in range(40)], ("C", 5), ("D", 0), ("D", 170)]


def test_planted_silences(spark):
    got = found(silences(camera_times(log(spark, STEADY + REST))))
    # A was away once, B is gone since 19.5, C was heard once, D has no pace to break.
    assert got == [("A", 100.0, 160.0, 60.0), ("B", 19.5, None, 150.5)]
    assert found(silences(camera_times(log(spark, [])))) == []


def test_a_gap_of_just_ten_mean_gaps_is_usual(spark):
    times = [*range(90), 100]  # 90 gaps over 100 hours; the last one is 11 hours
    edge = [("E", h) for h in times] + [("E", 100 + 100 / 9)]
    assert found(silences(camera_times(log(spark, edge)))) == []
    assert len(found(silences(camera_times(log(spark, edge[:-1])), 9))) == 1


def test_stream_with_late_checks_and_restarts_equals_batch(spark, tmp_path):
    path = os.path.join(tmp_path, "ppe_checks.parquet")
    parts = [STEADY[50:], REST[:5], REST[5:], STEADY[:50]]  # the earliest checks land last
    for k, part in enumerate(parts):
        log(spark, part).coalesce(1).write.mode("append").parquet(path)
        landed = log(spark, [row for p in parts[: k + 1] for row in p])
        assert found(refresh.silent_cameras(spark, str(tmp_path))) == found(silences(camera_times(landed)))
        assert found(refresh.silent_cameras(spark, str(tmp_path))) == found(silences(camera_times(landed)))  # nothing new
