"""Audits without a fixed output, checked against brute-force computations."""

from __future__ import annotations

import math

from conftest import duck
from tidemark.plans import jobs


def test_approx_distinct_callers_within_tolerance(spark, sf):
    got = {r.extract_date: r.approx_callers for r in jobs.approx_distinct_callers_per_day(spark, sf).collect()}
    exact = dict(duck(sf).execute(
        "SELECT updated_at::DATE, count(DISTINCT caller_number) FROM call_logs "
        "WHERE updated_at IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n, day
        else:
            assert abs(got[day] - n) <= 0.05 * n, day


def test_lag_quantiles_are_actual_lags_near_exact_rank(spark, sf):
    out = {r.extract_date: r for r in jobs.approx_sync_lag_quantiles(spark, sf).collect()}
    lags = {}
    for day, lag in duck(sf).execute(
            "SELECT updated_at::DATE, (epoch_us(synced_at) - epoch_us(updated_at)) / 1e6 FROM call_logs "
            "WHERE updated_at IS NOT NULL").fetchall():
        lags.setdefault(day, []).append(lag)
    assert set(out) == set(lags)
    for day, values in lags.items():
        values.sort()
        n = len(values)
        assert out[day].row_count == n
        for p, got in ((0.5, out[day].lag_p50), (0.95, out[day].lag_p95), (0.99, out[day].lag_p99)):
            rank = max(1, math.ceil(p * n))
            lo = values[max(0, rank - 1 - math.ceil(0.01 * n))]
            hi = values[min(n - 1, rank - 1 + math.ceil(0.01 * n))]
            assert lo - 1e-6 <= got <= hi + 1e-6, (day, p)


def test_volume_flags_catch_outage_days(spark, sf):
    flags = {(r.table_name, r.extract_date.isoformat()): r.flag
             for r in jobs.volume_anomaly_flags(spark, sf).collect()}
    assert flags[("call_logs", "2024-03-31")] == "low"
    assert flags[("call_logs", "2024-05-19")] == "low"
    assert flags[("work_orders", "2024-04-14")] == "low"


def test_forecast_covers_next_week_for_each_table(spark, sf):
    rows = jobs.daily_volume_forecast(spark, sf).collect()
    assert len(rows) == 4 * 7
    assert all(r.forecast_rows >= 0 for r in rows)
    assert all(r.low_rows <= r.high_rows for r in rows)


def test_schema_drift_sees_one_stable_schema(spark, sf):
    rows = jobs.schema_drift_report(spark, sf).collect()
    assert {r.column_name for r in rows} == set(spark.read.parquet(f"{sf}/call_logs.parquet").columns)
    assert {r.status for r in rows} == {"stable"}


def test_null_cursor_quarantine_keeps_every_null_cursor_row(spark, sf):
    import json
    rows = jobs.null_cursor_quarantine(spark, sf).collect()
    want = duck(sf).execute(
        "SELECT (SELECT count(*) FROM call_logs WHERE updated_at IS NULL)"
        " + (SELECT count(*) FROM work_orders WHERE created_at IS NULL)"
        " + (SELECT count(*) FROM order_status WHERE updated_at IS NULL)"
        " + (SELECT count(*) FROM case_updates WHERE updated_at IS NULL)").fetchone()[0]
    assert len(rows) == want
    for r in rows:
        doc = json.loads(r.row_json)
        cursor = "created_at" if r.table_name == "work_orders" else "updated_at"
        assert doc[cursor] is None
        assert list(doc.values())[0] == r.row_key


def test_watermark_import_quarantines_broken_versions(spark, sf):
    rows = jobs.watermark_import(spark, sf).collect()
    broken = [r for r in rows if not r.parsed]
    assert broken and all(r.source is None and r.table_name is None for r in broken)
    versions = duck(sf).execute("SELECT count(*) FROM watermark_docs").fetchone()[0]
    assert len({r.version_id for r in rows}) == versions


def test_watermark_export_round_trips(spark, sf):
    import json
    current = {(r.source, r.table_name): r.last_processed_date for r in jobs.watermark_current(spark, sf).collect()}
    for r in jobs.watermark_export(spark, sf).collect():
        assert r.object_key == f"{r.source}/{r.source}_last_processed_dates.json"
        doc = json.loads(r.doc)
        for table, entry in doc[r.source].items():
            d = current[(r.source, table)]
            assert entry["last_processed_date"] == (d.isoformat() if d else None)


def test_register_new_and_seed_fixed_keep_existing_entries(spark, sf):
    current = {(r.source, r.table_name): r.last_processed_date for r in jobs.watermark_current(spark, sf).collect()}
    for job in (jobs.watermark_register_new, jobs.watermark_seed_fixed):
        after = {(r.source, r.table_name): r.last_processed_date for r in job(spark, sf).collect()}
        assert all(after[k] == v for k, v in current.items())
        assert ("frontoffice", "case_updates_fo") in after


def test_config_load_quarantines_bad_documents(spark, sf):
    rows = jobs.config_load(spark, sf).collect()
    by_config = {}
    for r in rows:
        by_config.setdefault(r.config_name, []).append(r)
    assert all(not r.valid for r in by_config["warehouse_unknown_dialect"])
    truncated = by_config["prod_active_truncated"]
    assert len(truncated) == 1 and truncated[0].source is None and not truncated[0].valid
    braces = by_config["telephony_braces_in_sql"][0]
    assert braces.valid and '{\\"transfer\\": true}' not in braces.data_query and '{"transfer": true}' in braces.data_query
    legacy = [r for r in by_config["prod_legacy"]]
    assert all(r.min_date_query is None and r.historic_date is not None for r in legacy)
    assert any(r.schedule_time is None for r in by_config["staging_no_schedule"])


def test_lake_file_profile_accounts_for_every_row(spark, sf):
    rows = jobs.lake_file_profile(spark, sf).collect()
    total = duck(sf).execute("SELECT count(*) FROM call_logs WHERE updated_at IS NOT NULL").fetchone()[0]
    assert sum(r.row_count for r in rows) == total
    assert all(r.files >= 1 and r.smallest_file <= r.largest_file <= r.bytes for r in rows)


def test_watermark_history_only_moves_forward(spark, sf):
    dates = [r.last_processed_date for r in jobs.watermark_history(spark, sf).collect()]
    assert dates == sorted(dates) and dates[-1].isoformat() == "2024-06-30"
