"""Jobs on the small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows
from tidemark.plans import expected, jobs

ODD = [
    (jobs.events_incremental_extract, expected.EVENTS_DAILY_COUNTS),
    (jobs.call_logs_day_slice, expected.CALLS_ON_LEAP_DAY),
    (jobs.lake_current_snapshot, expected.CALLS_AS_OF_APRIL),
    (jobs.duplicate_rows_report, expected.DUPLICATE_ROWS),
    (jobs.missed_versions_audit, expected.MISSED_CALL_VERSIONS),
    (jobs.order_status_history, expected.ORDER_STATUS_INTERVALS),
    (jobs.soft_delete_capture, expected.SOFT_DELETED_CASES),
    (jobs.top_keys_per_day, expected.TOP_CALLERS_PER_DAY),
    (jobs.watermark_import, expected.WATERMARK_VERSIONS),
    (jobs.config_load, expected.CONFIG_TABLES),
    (jobs.typed_roundtrip_sink, expected.WORK_ORDERS_LANDED),
]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), odd, sql)
