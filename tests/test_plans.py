"""Physical plans have the shape that scales: pushed filters, pruned columns, partial aggregation."""

from __future__ import annotations

import datetime as dt
import re

from conftest import formatted_plan
from tidemark.operators import audit, history, slices


def plan(df) -> str:
    return formatted_plan(df)


def exchanges(p: str) -> list[str]:
    """The argument line of every shuffle in a formatted plan, leaves first."""
    return re.findall(r"^\(\d+\) Exchange\n.*?Arguments: (.*?)$", p, flags=re.M | re.S)


def test_day_range_reaches_the_parquet_scan(spark, sf):
    calls = spark.read.parquet(f"{sf}/call_logs.parquet")
    p = plan(slices.days_slice(calls, "updated_at", dt.date(2024, 1, 1), dt.date(2024, 1, 31)))
    assert "GreaterThanOrEqual(updated_at,2024-01-01T00:00)" in p
    assert "LessThan(updated_at,2024-02-01T00:00)" in p


def test_top_keys_read_two_columns_and_count_before_the_shuffle(spark, sf):
    calls = spark.read.parquet(f"{sf}/call_logs.parquet")
    p = plan(audit.top_keys_per_day(calls, "updated_at", "caller_number"))
    assert "ReadSchema: struct<updated_at:timestamp_ntz,caller_number:string>" in p
    assert p.index("partial_count(1)") < p.index("hashpartitioning(_groupingexpression")
    # Each task keeps only the day's top rows before the shuffle by day, so a heavy day stays small.
    day_shuffle = next(x for x in exchanges(p) if re.match(r"hashpartitioning\(extract_date#\d+, \d+\)", x))
    assert p.index("row_number(), 3, Partial") < p.index(day_shuffle)


def test_latest_per_key_combines_before_the_shuffle(spark, sf):
    calls = spark.read.parquet(f"{sf}/call_logs.parquet")
    p = plan(history.latest_per_key(calls, "call_id", "revision"))
    assert p.index("partial_max_by") < p.index("hashpartitioning(call_id")
    assert len(exchanges(p)) == 1


def test_duplicates_shuffle_digests_not_rows(spark, sf):
    calls = spark.read.parquet(f"{sf}/call_logs.parquet")
    p = plan(audit.duplicate_rows({"call_logs": (calls, "updated_at")}))
    first = exchanges(p)[0]
    assert "fp#" in first and "notes#" not in first


def test_copies_collapse_before_the_per_key_window(spark, sf):
    status = spark.read.parquet(f"{sf}/order_status.parquet")
    p = plan(history.validity_intervals(status, "order_id", "status_seq", "updated_at", "order_status"))
    shuffles = exchanges(p)
    assert shuffles[0].startswith("hashpartitioning(order_id") and "status_seq" in shuffles[0]
    assert re.match(r"hashpartitioning\(order_id#\d+L, _range#", shuffles[1])
    assert p.index("partial_first(") < p.index(shuffles[0])


def test_missed_versions_read_four_columns_and_dedupe_map_side(spark, sf):
    calls = spark.read.parquet(f"{sf}/call_logs.parquet")
    p = plan(history.missed_versions(calls, "call_id", "revision", "updated_at", "synced_at"))
    assert "ReadSchema: struct<call_id:bigint,revision:int,updated_at:timestamp_ntz,synced_at:timestamp_ntz>" in p
    assert any(x.startswith("hashpartitioning(call_id#") and "synced_at" not in x for x in exchanges(p))
