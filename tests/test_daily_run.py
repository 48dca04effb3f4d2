"""The scheduled daily run over a config document."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from tidemark.operators import watermarks
from tidemark.plans import daily, extract
from tidemark.sources.lake import workspace


def test_daily_run_lands_every_table_and_is_idempotent(spark):
    sf = data_dir("sf0.001")
    configs = daily.read_configs(spark, f"{sf}/source_configs.parquet")
    lake = workspace(spark, "daily")
    runs = daily.run_config(spark, configs, "prod_active", lake, dt.date(2024, 7, 1), tables_dir=sf)
    assert {(r.source, r.table_name) for r in runs} == {
        ("telephony", "call_logs"), ("ordering", "work_orders"), ("ordering", "order_status"),
        ("backoffice", "case_updates"), ("backoffice", "departments")}
    assert all(r.error is None and r.watermark_after == dt.date(2024, 6, 30) for r in runs)
    again = daily.run_config(spark, configs, "prod_active", lake, dt.date(2024, 7, 1), tables_dir=sf)
    assert extract.manifest(spark, again).count() == 0


def test_daily_run_reports_unreachable_databases_per_table(spark):
    sf = data_dir("sf0.001")
    configs = daily.read_configs(spark, f"{sf}/source_configs.parquet")
    runs = daily.run_config(spark, configs, "prod_active", workspace(spark, "daily-jdbc"), dt.date(2024, 7, 1),
                            user="reader", password="made-up")
    assert runs and all(r.error is not None for r in runs)


def test_daily_run_compacts_state_once_reads_open_too_many_files(spark, tmp_path):
    root = str(tmp_path / "lake")
    state = extract.Lakehouse(root).state(spark)
    state.commit([("s", "a", dt.date(2024, 1, d)) for d in range(1, 4)])
    assert not daily.compact_state(spark, root, max_files=3)
    assert all("_snapshots" not in f for f in state.state_rows().inputFiles())
    assert daily.compact_state(spark, root, max_files=2)
    assert any("_snapshots" in f for f in state.state_rows().inputFiles())
    assert state.current("s", "a") == dt.date(2024, 1, 3)


def test_daily_run_resumes_from_state_documents_and_publishes_them(spark, tmp_path):
    sf = data_dir("sf0.001")
    configs = daily.read_configs(spark, f"{sf}/source_configs.parquet")
    root = str(tmp_path / "documents")
    entries = [("telephony", "call_logs"), ("ordering", "work_orders"), ("ordering", "order_status"),
               ("backoffice", "case_updates"), ("backoffice", "departments")]
    state = watermarks.state_frame(spark, [(s, t, dt.date(2024, 6, 28)) for s, t in entries])
    watermarks.write_documents(watermarks.export_documents(state), root)
    runs = daily.run_config(spark, configs, "prod_active", workspace(spark, "taken-over"), dt.date(2024, 7, 1),
                            tables_dir=sf, state_documents=root)
    assert all(r.error is None and r.watermark_before == dt.date(2024, 6, 28) for r in runs)
    again = daily.run_config(spark, configs, "prod_active", workspace(spark, "moved-on"), dt.date(2024, 7, 1),
                             tables_dir=sf, state_documents=root)
    assert all(r.watermark_before == dt.date(2024, 6, 30) and not r.batches for r in again)
