"""Backtests, association and risk on small made-up logs."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from datafolder import data_root
from edge import edge_log
from jobs import job
from vigil.operators.association import outcome_association
from vigil.operators.forecast import forecast_backtest, next_month_prediction
from vigil.operators.risk import violation_risk
from vigil.sources.checklog import read_check_log

UNIT = ["factory", "department"]


def test_backtest_predicts_from_earlier_months_only(spark):
    log = edge_log(spark)
    rows = forecast_backtest(log, UNIT).collect()
    assert {r["month"] for r in rows} == {"2023-12", "2024-02"}
    for month in ("2023-12", "2024-02"):
        earlier = next_month_prediction(log.where(F.col("check_ts") < F.lit(f"{month}-01").cast("timestamp_ntz")), UNIT)
        want = {(r["mode"], r["factory"], r["department"]): (r["months"], r["method"], r["prediction"]) for r in earlier.collect()}
        for r in rows:
            if r["month"] == month:
                assert want[r["mode"], r["factory"], r["department"]] == (r["months"], r["method"], r["prediction"])
    one = next(r for r in rows if (r["mode"], r["factory"], r["department"], r["month"]) == ("violation", "1", "1", "2023-12"))
    # November: 2 of 4 checks are violations; December: 1 of 3.
    assert one["last_rate"] == 50.0 and math.isclose(one["actual_rate"], 100 / 3)


def test_association_counts_pairs_that_never_meet(spark):
    rows = [("a", "Compliant")] * 3 + [("b", None), ("b", "No Vest"), ("b", "No Vest"), (None, "Other")]
    df = spark.createDataFrame(rows, "shift string, violation_type string")
    got = {r["outcome"]: tuple(r)[2:] for r in outcome_association(df, ["shift"]).collect()}
    assert got == {"violation": (6, 6.0, 1, 1.0), "kind": (2, 0.0, 0, None)}
    assert outcome_association(df.limit(0), ["shift"]).count() == 0


def test_risk_leans_on_wider_areas(spark):
    old, new = dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1)
    schema = "check_id long, check_ts timestamp_ntz, factory string, department string, camera string, violation_type string"
    rows = [(i, old, "1", "1", "A" if i % 2 else None, "Compliant" if i % 2 else "Other") for i in range(200)]
    rows += [(900, new, "1", "1", "A", None), (901, new, "1", "1", None, "Compliant"), (902, new, "1", "1", "new", "Other"), (903, new, None, "9", None, "Other")]
    got = {r["check_id"]: r for r in violation_risk(spark.createDataFrame(rows, schema), new.date()).collect()}
    assert 0 < got[900]["risk"] < 0.1 and 0.9 < got[901]["risk"] < 1
    assert math.isclose(got[902]["risk"], 0.5) and math.isclose(got[903]["risk"], 0.5)
    assert got[900]["is_violation"] and not got[901]["is_violation"]
    alone = violation_risk(spark.createDataFrame(rows[-4:], schema), new.date()).collect()
    assert [r["risk"] for r in alone] == [0.5] * 4


def test_risk_beats_the_overall_share(spark):
    data = os.path.join(data_root(), "sf0.01")
    log_loss = lambda p: -F.avg(F.log(F.when(F.col("is_violation"), p).otherwise(1 - p)))
    earlier = read_check_log(spark, data).where("check_ts < timestamp_ntz'2024-01-01'")
    share = earlier.agg(F.avg((~F.col("violation_type").eqNullSafe("Compliant")).cast("int"))).first()[0]
    model, constant = job("check_violation_risk")(spark, data).agg(log_loss(F.col("risk")), log_loss(F.lit(share))).first()
    assert model < 0.94 * constant
