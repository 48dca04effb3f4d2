"""Every job's result equals its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from tidemark.plans import expected, jobs

CASES = [
    (jobs.events_incremental_extract, expected.EVENTS_DAILY_COUNTS),
    (jobs.call_logs_incremental_extract, expected.CALL_LOGS_DAILY_COUNTS),
    (jobs.multi_table_extract, expected.ACTIVE_CONFIG_DAILY_COUNTS),
    (jobs.historic_backfill, expected.LEGACY_CONFIG_DAILY_COUNTS),
    (jobs.backfill_in_batches, expected.WORK_ORDERS_BATCHES),
    (jobs.concurrent_table_loads, expected.CONCURRENT_LOADS_STATE),
    (jobs.daily_parquet_sink, expected.CASE_UPDATES_LANDED),
    (jobs.typed_roundtrip_sink, expected.WORK_ORDERS_LANDED),
    (jobs.lake_read_back, expected.ORDER_STATUS_MAY),
    (jobs.lake_current_snapshot, expected.CALLS_AS_OF_APRIL),
    (jobs.current_state_upsert, expected.CALLS_AS_OF_APRIL_8),
    (jobs.call_logs_day_slice, expected.CALLS_ON_LEAP_DAY),
    (jobs.call_logs_legacy_day_slice, expected.CALLS_ON_LEAP_DAY_LEGACY),
    (jobs.order_status_since_watermark, expected.ORDER_STATUS_SINCE_WATERMARK),
    (jobs.call_logs_partition_keys, expected.CALL_LOGS_DAY_KEYS),
    (jobs.work_orders_day_counts, expected.WORK_ORDERS_APRIL_COUNTS),
    (jobs.call_logs_day_preview, expected.CALL_LOGS_PREVIEW),
    (jobs.min_cursor_date, expected.ACTIVE_MIN_CURSOR_DATES),
    (jobs.watermark_bootstrap, expected.ACTIVE_BOOTSTRAP_STATE),
    (jobs.pending_days, expected.PENDING_DAYS),
    (jobs.backlog_report, expected.BACKLOG),
    (jobs.watermark_current, expected.CURRENT_STATE),
    (jobs.watermark_import, expected.WATERMARK_VERSIONS),
    (jobs.watermark_register_new, expected.LEGACY_STATE_REGISTERED),
    (jobs.watermark_seed_fixed, expected.LEGACY_STATE_FROM_HISTORIC_DATES),
    (jobs.config_load, expected.CONFIG_TABLES),
    (jobs.connection_options, expected.CONNECTION_OPTIONS),
    (jobs.templated_day_query, expected.CALL_TEMPLATE_DAYS),
    (jobs.attribute_key_profile, expected.ATTRIBUTE_KEYS),
    (jobs.late_arrivals, expected.LATE_CALL_ROWS),
    (jobs.last_second_loss_audit, expected.LAST_SECOND_ROWS),
    (jobs.empty_days_report, expected.EMPTY_DAYS),
    (jobs.duplicate_rows_report, expected.DUPLICATE_ROWS),
    (jobs.out_of_range_cursors, expected.OUT_OF_RANGE_CURSORS),
    (jobs.freshness_report, expected.FRESHNESS),
    (jobs.orphan_reference_check, expected.ORPHAN_DEPARTMENTS),
    (jobs.order_status_history, expected.ORDER_STATUS_INTERVALS),
    (jobs.soft_delete_capture, expected.SOFT_DELETED_CASES),
    (jobs.day_size_profile, expected.DAY_SIZE_PROFILE),
    (jobs.top_keys_per_day, expected.TOP_CALLERS_PER_DAY),
    (jobs.missed_versions_audit, expected.MISSED_CALL_VERSIONS),
    (jobs.customer_journeys, expected.CUSTOMER_JOURNEYS),
    (jobs.peak_concurrent_calls, expected.PEAK_CONCURRENT_CALLS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, sf, job, sql):
    df = job(spark, sf)
    assert_same_rows(df, sf, sql)
    names = [d[0] for d in duck(sf).execute(sql).description]
    assert df.columns == names


def test_flagship_counts_every_finished_day(spark, sf):
    rows = jobs.events_incremental_extract(spark, sf).collect()
    assert len(rows) == 29
    assert {r.extract_date.isoformat() for r in rows} >= {"2024-01-01", "2024-01-29"}
