"""Streaming landing, running day counts and latest-per-key state across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.sources.lake import read_lake, workspace
from tidemark.streaming import landing

T = dt.datetime
SCHEMA = "call_id bigint, revision int, updated_at timestamp_ntz, note string"

WAVE_1 = [
    (1, 1, T(2024, 3, 1, 10), "ringing"),
    (1, 2, T(2024, 3, 1, 10, 5), "answered"),
    (2, 1, T(2024, 3, 1, 23, 59, 59, 500000), "last second"),
    (2, 1, T(2024, 3, 1, 23, 59, 59, 500000), "last second"),
    (3, 1, None, "no cursor"),
]
WAVE_2 = [
    (1, 3, T(2024, 3, 2, 8), "qa edit"),
    (4, 1, T(2024, 2, 28, 12), "late arrival for an old day"),
    (1, 2, T(2024, 3, 1, 10, 5), "answered"),
]


def _deliver(spark, rows, inbox):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def test_each_start_lands_new_files_once(spark):
    root = workspace(spark, "stream-test")
    schema = spark.createDataFrame([], SCHEMA).schema
    args = (f"{root}/inbox", schema, "updated_at", f"{root}/lake", f"{root}/cp")
    _deliver(spark, WAVE_1, f"{root}/inbox")
    landing.land_stream(spark, *args)
    assert read_lake(spark, f"{root}/lake", schema=schema).count() == 4
    landing.land_stream(spark, *args)
    assert read_lake(spark, f"{root}/lake", schema=schema).count() == 4
    _deliver(spark, WAVE_2, f"{root}/inbox")
    landing.land_stream(spark, *args)
    lake = read_lake(spark, f"{root}/lake", schema=schema)
    assert lake.count() == 7
    assert lake.where(F.col("extract_date") == F.lit(dt.date(2024, 2, 28))).count() == 1


def test_running_day_counts_update_late_days(spark):
    root = workspace(spark, "stream-counts-test")
    schema = spark.createDataFrame([], SCHEMA).schema
    _deliver(spark, WAVE_1, f"{root}/inbox")
    landing.stream_day_counts(spark, f"{root}/inbox", schema, "updated_at", f"{root}/log", f"{root}/cp")
    _deliver(spark, WAVE_2, f"{root}/inbox")
    landing.stream_day_counts(spark, f"{root}/inbox", schema, "updated_at", f"{root}/log", f"{root}/cp")
    got = {r.extract_date: r.row_count for r in landing.day_counts(spark, f"{root}/log").collect()}
    assert got == {dt.date(2024, 3, 1): 5, dt.date(2024, 3, 2): 1, dt.date(2024, 2, 28): 1}


def test_latest_state_keeps_highest_revision(spark):
    root = workspace(spark, "stream-state-test")
    schema = spark.createDataFrame([], SCHEMA).schema
    _deliver(spark, WAVE_1, f"{root}/inbox")
    landing.stream_latest(spark, f"{root}/inbox", schema, "call_id", "revision", f"{root}/log", f"{root}/cp")
    _deliver(spark, WAVE_2, f"{root}/inbox")
    landing.stream_latest(spark, f"{root}/inbox", schema, "call_id", "revision", f"{root}/log", f"{root}/cp")
    how = (f"{root}/log", schema, "call_id", "revision")
    want = {1: (3, "qa edit"), 2: (1, "last second"), 3: (1, "no cursor"), 4: (1, "late arrival for an old day")}
    assert {r.call_id: (r.revision, r.note) for r in landing.latest_rows(spark, *how).collect()} == want


def test_merged_log_reads_like_the_changes_it_replaces(spark):
    root = workspace(spark, "stream-merge-test")
    schema = spark.createDataFrame([], SCHEMA).schema
    how = (f"{root}/log", schema, "call_id", "revision")
    for wave, through in ((WAVE_2, 0), (WAVE_1, 1)):  # later revisions come first
        _deliver(spark, wave, f"{root}/inbox")
        landing.stream_latest(spark, f"{root}/inbox", schema, "call_id", "revision", f"{root}/log", f"{root}/cp")
        before = sorted(map(str, landing.latest_rows(spark, *how).collect()))
        assert landing.merge_log(spark, *how) == landing.merge_log(spark, *how) == through
        after = landing.latest_rows(spark, *how)
        assert sorted(map(str, after.collect())) == before
        assert all(f"bases/through={through}" in f.replace("%3D", "=") or "changes" in f for f in after.inputFiles())
    assert {r.call_id: r.revision for r in landing.latest_rows(spark, *how).collect()}[1] == 3
