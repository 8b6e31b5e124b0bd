"""Hand-derived results on the 25-row edge log (nulls, zones, forecasts)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edge import EDGE_ROWS, edge_log
from vigil.operators import counts, forecast, rates
from vigil.sources.checklog import dated, with_check_date


@pytest.fixture(scope="module")
def log(spark):
    return with_check_date(dated(edge_log(spark)))


def as_dict(df, key, value, mode="violation"):
    rows = df.where(F.col("mode") == mode).collect() if "mode" in df.columns else df.collect()
    return {r[key]: r[value] for r in rows}


def test_kpi_summary_both_modes(log):
    got = {r["mode"]: r for r in forecast.kpi_summary(log).collect()}
    assert (got["violation"]["current_rate"], got["violation"]["total_checks"], got["violation"]["relevant_checks"]) == (36.0, 25, 9)
    assert (got["compliance"]["current_rate"], got["compliance"]["total_checks"], got["compliance"]["relevant_checks"]) == (64.0, 25, 16)


def test_factory_totals_lose_rows_without_shift(log):
    t = counts.factory_totals(log)
    assert as_dict(t, "factory", "total") == {"1": 4, "2": 1, "3": 2}
    assert {r["max_total"] for r in t.where("mode = 'violation'").collect()} == {4}


def test_shift_totals_scale_over_all_shifts(log):
    t = counts.shift_totals(log)
    assert as_dict(t, "shift", "total") == {"Morning": 3, "Evening": 2}
    assert {r["max_total"] for r in t.where("mode = 'violation'").collect()} == {3}


def test_counts_by_employee_counts_null_outcomes(log):
    assert as_dict(counts.counts_by_employee(log), "employee_name", "count") == {
        "Eli": 3, "Ben": 2, "Cy": 2, "Ada": 1, "Dee": 1,
    }


def test_counts_by_factory_identified_compliance(log):
    t = counts.counts_by_factory(log)
    assert as_dict(t, "factory", "total") == {"1": 5, "2": 1, "3": 2}
    assert as_dict(t, "factory", "total", "compliance") == {"1": 8, "2": 6}


def test_counts_by_type(log):
    assert as_dict(counts.counts_by_type(log), "violation_type", "count") == {
        "No Helmet": 3, "No Vest": 2, "No Gloves": 1, "No Goggles": 1, "Other": 1,
    }


def test_counts_by_camera_counts_null_outcome(log):
    assert as_dict(counts.counts_by_camera(log), "camera", "total") == {"C1": 1, "C2": 4, "C3": 1, "C4": 3}


def test_monthly_rate_skips_missing_month(log):
    got = as_dict(rates.monthly_rate(log), "month", "rate")
    assert got == pytest.approx({"2023-11": 50.0, "2023-12": 37.5, "2024-02": 200 / 9})


def test_unit_target_divides_by_all_rows(log):
    t = rates.unit_targets(log).where("mode = 'violation' AND factory = '3' AND department = '3'").first()
    assert (t["actual_rate"], t["target_rate"]) == (100.0, 30.0)


def test_overall_target_counts_typed_violations(log):
    t = {r["mode"]: r for r in rates.overall_target(log).collect()}
    assert (t["violation"]["current_rate"], t["violation"]["target_rate"]) == (32.0, 10.0)


def test_risk_summary(log):
    got = {r["category"]: (r["rate"], r["at_risk"]) for r in rates.risk_summary(log).collect()}
    assert got == {"Compliance": (64.0, True), "Violation": (36.0, False)}


def test_low_performing_departments(log):
    got = {r["department"]: r["compliance_rate"] for r in rates.low_performing_departments(log).collect()}
    assert got == pytest.approx({"1": 220 / 3, "2": 200 / 3, "3": 0.0})
    written = {r["department"]: r["violation_rate"] for r in rates.low_performing_departments(log, as_written=True).collect()}
    assert set(written) == {"1", "2", "3", "4"} and written["4"] == 99.0


def test_department_shift_heatmap(log):
    got = {(r["department"], r["shift"]): r["total"] for r in rates.department_shift_heatmap(log).where("mode = 'violation'").collect()}
    assert got == {
        ("1", "Evening"): 1, ("1", "Morning"): 2, ("1", "Night"): 0,
        ("2", "Evening"): 1, ("2", "Morning"): 1, ("2", "Night"): 0,
        ("3", "Evening"): 0, ("3", "Morning"): 0, ("3", "Night"): 2,
    }


def test_zones_and_zero_rate_edge(spark):
    whole = edge_log(spark)
    z = {(r["mode"], r["factory"], r["department"]): r["zone"] for r in rates.critical_zones(whole).collect()}
    assert z[("violation", "1", "1")] == "Green Zone"  # exactly 30
    assert z[("compliance", "1", "1")] == "Yellow Zone"  # exactly 70
    assert z[("violation", "1", "2")] == "Yellow Zone"  # exactly 50
    assert z[("compliance", "1", "2")] == "Red Zone"  # exactly 50
    assert z[("compliance", "2", "1")] == "Yellow Zone"  # exactly 80
    assert z[("violation", "2", "2")] == "Green Zone"  # exactly 0
    assert z[("compliance", "3", "3")] == "Red Zone"  # exactly 0
    assert z[("violation", "3", "3")] == "Red Zone"
    aw = {(r["mode"], r["factory"], r["department"]): r["zone"] for r in rates.critical_zones(whole, as_written=True).collect()}
    assert aw[("violation", "2", "2")] is None and aw[("compliance", "3", "3")] is None
    assert all(k[1] is not None for k in z)  # the row without a factory is dropped


def test_damped_trend_branch(log):
    p = forecast.next_month_prediction(log).where("mode = 'violation'").first()
    assert (p["method"], p["month"], p["months"]) == ("damped_trend", "2024-03", 3)
    assert p["prediction"] == pytest.approx(10.2053, abs=1e-4)
    fit = forecast.forecast_damped_trend(log).where("mode = 'violation'").first()
    assert (fit["alpha"], fit["beta"], fit["phi"]) == (0.4, 0.4, 0.98)


def test_linear_branch(spark):
    upto = [r for r in EDGE_ROWS if r[1] <= "2023-12-31"]
    log = with_check_date(dated(edge_log(spark, upto)))
    p = forecast.next_month_prediction(log).where("mode = 'violation'").first()
    assert (p["method"], p["month"], p["prediction"]) == ("linear", "2024-01", 25.0)


def test_flat_branch(spark):
    upto = [r for r in EDGE_ROWS if r[1] <= "2023-11-30"]
    log = with_check_date(dated(edge_log(spark, upto)))
    p = forecast.next_month_prediction(log).where("mode = 'violation'").first()
    assert (p["method"], p["month"], p["prediction"]) == ("flat", "2023-12", 50.0)


def test_forecast_as_written_is_current_rate(log):
    p = forecast.next_month_prediction_as_written(log).where("mode = 'violation'").first()
    assert (p["prediction"], p["month"]) == (36.0, "2024-02")


def test_forecast_series_appends_next_month(log):
    s = forecast.forecast_series(log).where("mode = 'violation'").orderBy("month").collect()
    assert [r["month"] for r in s] == ["2023-11", "2023-12", "2024-02", "2024-03"]
    assert [r["is_forecast"] for r in s] == [False, False, False, True]


def test_monthly_growth(log):
    got = [r["growth"] for r in rates.monthly_growth(log).where("mode = 'violation'").orderBy("month").collect()]
    assert got == pytest.approx([0.0, -12.5, -15.277777777777779])


def test_growth_vs_baseline(log):
    got = {r["period"]: r for r in rates.growth_vs_baseline(log).where("mode = 'violation'").collect()}
    assert got["Previous"]["rate"] == 5.0 and got["Current"]["rate"] == 36.0
    assert got["Current"]["total_growth"] == 31.0 and got["Current"]["rising"]


def test_empty_input_gives_zeros_not_errors(spark):
    empty = with_check_date(dated(edge_log(spark, [])))
    k = {r["mode"]: r for r in forecast.kpi_summary(empty).collect()}
    assert k["violation"]["current_rate"] == 0.0 and k["violation"]["next_month_prediction"] == 0.0
    assert counts.counts_by_factory(empty).count() == 0
    assert {r["category"]: r["rate"] for r in rates.risk_summary(empty).collect()} == {"Compliance": 0.0, "Violation": 0.0}
    assert rates.growth_vs_baseline(empty).count() == 0
    assert {r["total"] for r in counts.shift_totals(empty).collect()} == {0}


def test_unit_target_as_written_divides_by_named_outcomes(log):
    t = rates.unit_targets(log, as_written=True).where("mode = 'violation' AND factory = '3' AND department = '3'").first()
    assert t["actual_rate"] == 150.0


def test_forecast_table_has_current_and_predicted_rows(log):
    got = {r["period"]: r["rate_text"] for r in forecast.forecast_table(log).where("mode = 'violation'").collect()}
    assert got == {"Current": "36.00%", "Predicted": "10.21%"}
