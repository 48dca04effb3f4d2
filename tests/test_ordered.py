"""Range-split per-key scans equal plain per-key windows, however finely the ranges cut a key."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, formatted_plan, rows_of_spark
from tidemark.operators import history, ordered
from tidemark.plans import expected


@pytest.fixture(scope="module")
def hot_key_rows(spark):
    """One key with many rows and scattered sequence numbers, a few small keys, null values."""
    rows = [(1, s, None if s % 7 == 0 else s * 10) for s in range(0, 400, 3)]
    rows += [(1, 1000 + s, s) for s in range(5)]
    rows += [(2, 5, 1), (2, 6, None), (3, -4, 8), (3, 9, 2), (4, 0, None)]
    return spark.createDataFrame(rows, "k int, seq int, v int")


@pytest.mark.parametrize("width", [1, 2, 16, 1 << 16])
def test_lead_matches_the_plain_window(hot_key_rows, width):
    got = ordered.lead_by_key(hot_key_rows, "k", ["seq"], "v", ordered.fixed_ranges(F.col("seq"), width), "nxt")
    want = hot_key_rows.withColumn("nxt", F.lead("v").over(Window.partitionBy("k").orderBy("seq")))
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("width", [1, 5, 1 << 16])
def test_running_max_matches_the_plain_window(hot_key_rows, width):
    got = ordered.running_max_by_key(hot_key_rows, "k", ["seq"], "v",
                                     ordered.fixed_ranges(F.col("seq"), width), "m")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = hot_key_rows.withColumn("m", F.max("v").over(w))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_minute_ranges_count_from_a_fixed_origin(spark):
    df = spark.createDataFrame(
        [(dt.datetime(1970, 1, 1, 0, 59),), (dt.datetime(1970, 1, 1, 1, 0),), (dt.datetime(1969, 12, 31, 23, 59),)],
        "t timestamp_ntz")
    got = [r[0] for r in df.select(ordered.minute_ranges(F.col("t"), 60)).collect()]
    assert got == [0, 1, -1]


def test_rows_shuffle_by_key_and_range_only(spark, sf):
    """Full rows never shuffle by the key alone; only per-range summaries do, after partial aggregation."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        status = spark.read.parquet(f"{sf}/order_status.parquet")
        p = formatted_plan(history.validity_intervals(status, "order_id", "status_seq", "updated_at",
                                                      "order_status"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: hashpartitioning\((.*?), \d+\)",
                          p, flags=re.M)
    by_key_alone = [cols for cols, keys in shuffles if re.fullmatch(r"order_id#\d+L", keys)]
    assert by_key_alone and all("order_status" not in cols and "first" in cols for cols in by_key_alone)
    assert any("order_status" in cols and "_range" in keys for cols, keys in shuffles)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intervals_with_one_change_per_range(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    status = spark.read.parquet(f"{tables}/order_status.parquet")
    got = history.validity_intervals(status, "order_id", "status_seq", "updated_at", "order_status",
                                     seqs_per_range=1)
    assert_same_rows(got, tables, expected.ORDER_STATUS_INTERVALS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_versions_with_minute_ranges(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    calls = spark.read.parquet(f"{tables}/call_logs.parquet")
    got = history.missed_versions(calls, "call_id", "revision", "updated_at", "synced_at", range_minutes=1)
    assert_same_rows(got, tables, expected.MISSED_CALL_VERSIONS)


keyed_rows = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-60, 60), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=0, max_size=40, unique_by=lambda r: (r[0], r[1]))


def _brute_force(rows):
    """Next value and running maximum per key, computed row by row in plain Python."""
    out = {}
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        best = None
        for i, (_, seq, v) in enumerate(mine):
            if v is not None:
                best = v if best is None else max(best, v)
            out[(k, seq)] = (mine[i + 1][2] if i + 1 < len(mine) else None, best)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keyed_rows, width=st.sampled_from([1, 2, 7, 1000]))
def test_scans_match_a_brute_force_per_key_walk(spark, rows, width):
    df = spark.createDataFrame(rows, "k int, seq int, v int")
    ranges = ordered.fixed_ranges(F.col("seq"), width)
    nxt = {(r.k, r.seq): r.nxt for r in ordered.lead_by_key(df, "k", ["seq"], "v", ranges, "nxt").collect()}
    top = {(r.k, r.seq): r.m for r in ordered.running_max_by_key(df, "k", ["seq"], "v", ranges, "m").collect()}
    want = _brute_force(rows)
    assert nxt == {key: w[0] for key, w in want.items()}
    assert top == {key: w[1] for key, w in want.items()}
