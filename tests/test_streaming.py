"""Streamed daily measures equal the batch result, with late rows and restarts."""

from __future__ import annotations

import os

from edge import EDGE_ROWS, edge_log
from vigil.streaming.refresh import check_stream, daily_measures, overall_measures, read_upserted, start_refresh


def rows_of(df, keys):
    return sorted(tuple(r[c] for c in df.columns) for r in df.select(*keys, *[c for c in df.columns if c not in keys]).collect())


def run(spark, landing, table, checkpoint, measures, schema):
    q = start_refresh(spark, check_stream(spark, landing, schema), measures, table, checkpoint)
    q.awaitTermination()


def test_stream_equals_batch_with_late_rows_and_restart(spark, tmp_path):
    landing, table, ck = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    keys = ["check_date", "factory", "department"]

    def measures(s):
        return daily_measures(s, ["factory", "department"])

    schema = edge_log(spark).schema

    # Rows 9-25 land first; rows 1-8 arrive later, with earlier dates.
    edge_log(spark, EDGE_ROWS[8:]).write.mode("append").parquet(landing)
    run(spark, landing, table, ck, measures, schema)
    first = read_upserted(spark, table, keys, measures(edge_log(spark)).schema)
    assert rows_of(first, keys) == rows_of(daily_measures(edge_log(spark, EDGE_ROWS[8:]), ["factory", "department"]), keys)

    # A restart with nothing new changes nothing.
    run(spark, landing, table, ck, measures, schema)
    again = read_upserted(spark, table, keys, measures(edge_log(spark)).schema)
    assert rows_of(again, keys) == rows_of(first, keys)

    edge_log(spark, EDGE_ROWS[:8]).write.mode("append").parquet(landing)
    run(spark, landing, table, ck, measures, schema)
    final = read_upserted(spark, table, keys, measures(edge_log(spark)).schema)
    assert rows_of(final, keys) == rows_of(daily_measures(edge_log(spark), ["factory", "department"]), keys)


def test_overall_totals_stream(spark, tmp_path):
    landing, table, ck = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    schema = edge_log(spark).schema
    edge_log(spark, EDGE_ROWS[:10]).write.mode("append").parquet(landing)
    run(spark, landing, table, ck, overall_measures, schema)
    edge_log(spark, EDGE_ROWS[10:]).write.mode("append").parquet(landing)
    run(spark, landing, table, ck, overall_measures, schema)
    got = read_upserted(spark, table, [], overall_measures(edge_log(spark)).schema).first()
    assert (got["total_checks"], got["compliant_checks"], got["typed_violations"]) == (25, 16, 8)


def test_snapshots_bound_reads_and_keep_results(spark, tmp_path):
    from vigil.streaming.refresh import compact_upserted, snapshot_folder

    landing, table, ck = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    keys = ["check_date", "factory", "department"]
    schema = edge_log(spark).schema

    def measures(s):
        return daily_measures(s, ["factory", "department"])

    out_schema = measures(edge_log(spark)).schema
    for part in (EDGE_ROWS[:8], EDGE_ROWS[8:16], EDGE_ROWS[16:]):
        edge_log(spark, part).write.mode("append").parquet(landing)
        q = start_refresh(spark, check_stream(spark, landing, schema), measures, table, ck, keys=keys, compact_every=2)
        q.awaitTermination()
    assert os.path.isdir(os.path.join(snapshot_folder(table), "upto=1"))
    compact_upserted(spark, table, keys, out_schema, upto=2)
    final = read_upserted(spark, table, keys, out_schema)
    assert rows_of(final, keys) == rows_of(daily_measures(edge_log(spark), ["factory", "department"]), keys)
    as_of_first = read_upserted(spark, table, keys, out_schema, upto=0)
    assert rows_of(as_of_first, keys) == rows_of(daily_measures(edge_log(spark, EDGE_ROWS[:8]), ["factory", "department"]), keys)


def test_dashboard_tables_from_the_streamed_table(spark, tmp_path):
    from compare import normalise
    from vigil.operators import forecast, rates
    from vigil.sources.checklog import dated, with_check_date
    from vigil.streaming.refresh import daily_table_as_cube

    landing, table, ck = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    keys = ["check_date", "factory", "department"]

    def measures(s):
        return daily_measures(s, ["factory", "department"])

    edge_log(spark).write.mode("append").parquet(landing)
    start_refresh(spark, check_stream(spark, landing, edge_log(spark).schema), measures, table, ck).awaitTermination()
    cube = daily_table_as_cube(read_upserted(spark, table, keys, measures(edge_log(spark)).schema))
    # The daily table only holds rows with a unit, so compare with those rows.
    rows = with_check_date(dated(edge_log(spark))).where("factory IS NOT NULL AND department IS NOT NULL")
    for op in (rates.critical_zones, rates.unit_monthly_rate, forecast.kpi_summary):
        assert normalise(map(tuple, op(cube).collect())) == normalise(map(tuple, op(rows).collect())), op.__name__


def test_refresh_jobs_read_a_log_of_part_files(spark, tmp_path):
    from vigil.plans import refresh

    log = str(tmp_path / "ppe_checks.parquet")
    for part in (EDGE_ROWS[:10], EDGE_ROWS[10:]):
        edge_log(spark, part).repartition(2).write.mode("append").parquet(log)
        landed = spark.read.parquet(log)
        keys = ["check_date", "factory", "department"]
        got = refresh.refresh_daily_measures(spark, str(tmp_path))
        assert rows_of(got, keys) == rows_of(daily_measures(landed, keys[1:]), keys)
        assert refresh.streaming_kpi_totals(spark, str(tmp_path)).first()["total_checks"] == landed.count()
        people = refresh.refresh_daily_employee_measures(spark, str(tmp_path))
        assert people.count() == daily_measures(landed, ["employee_name"]).count()
