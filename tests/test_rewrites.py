"""Purges, compactions and summaries rewrite only what they must, and survive a stop at any step."""

from __future__ import annotations

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import rewrites, sinks
from tidemark.operators.summaries import DailySummary
from tidemark.sources.lake import read_lake

SCHEMA = "id long, ts timestamp_ntz, note string"


def rows_on(days, n, start=0):
    return [(start + i, dt.datetime(2024, 1, 1 + i % days, i % 24), f"note {i % 5}") for i in range(n)]


def files(lake):
    return {f for f in glob.glob(f"{lake}/extract_year=*/**/*.parquet", recursive=True)}


def content(spark, lake, schema):
    return sorted(map(tuple, read_lake(spark, lake, schema).select("id", "ts", "note").collect()), key=str)


@pytest.fixture
def lake(spark, tmp_path):
    """Five days of rows in four deliveries, so four files a day; a null id and repeated rows among them."""
    rows = rows_on(5, 200) + [(None, dt.datetime(2024, 1, 2), "no id"), (7, dt.datetime(2024, 1, 3, 7), "note 2")] * 2
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{tmp_path}/lake"
    for part in range(4):
        keyed = df.withColumns({"extract_year": F.year("ts"), "extract_month": F.month("ts"), "extract_date": F.to_date("ts")})
        (keyed.where(F.coalesce(F.col("id"), F.lit(0)) % 4 == part).coalesce(1).write.mode("append")
         .partitionBy("extract_year", "extract_month", "extract_date").parquet(path))
    return path, df.schema


def test_purge_rewrites_only_days_with_purged_rows(spark, lake):
    path, schema = lake
    before, old = content(spark, path, schema), files(path)
    gone = spark.createDataFrame([(2,), (12,), (2,), (None,), (9999,)], "id long")  # both ids fall on the third day
    assert rewrites.purge_keys(spark, path, schema, "id", gone) == [dt.date(2024, 1, 3)]
    assert content(spark, path, schema) == [r for r in before if r[0] not in (2, 12)]
    assert {f for f in old if "2024-01-03" not in f} == {f for f in files(path) if "2024-01-03" not in f}
    now = files(path)
    assert rewrites.purge_keys(spark, path, schema, "id", gone) == [] and files(path) == now


def test_purge_can_empty_a_day(spark, lake):
    path, schema = lake
    gone = spark.createDataFrame([(i,) for i in range(4, 200, 5)], "id long")
    rewrites.purge_keys(spark, path, schema, "id", gone)
    assert read_lake(spark, path, schema).where("extract_date = '2024-01-05'").count() == 0


def test_compaction_merges_files_and_then_finds_nothing_to_do(spark, lake):
    path, schema = lake
    before = content(spark, path, schema)
    report = {r.extract_date.day: (r.row_count, r.files_before, r.files_after) for r in rewrites.compact_lake(spark, path, schema).collect()}
    assert report[1] == (40, 4, 1) and len(report) == 5 and all(r[2] == 1 for r in report.values())
    assert content(spark, path, schema) == before
    now = files(path)
    assert {r.files_before for r in rewrites.compact_lake(spark, path, schema).collect()} == {1}
    assert files(path) == now


def test_compaction_keeps_files_near_the_target(spark, lake):
    path, schema = lake
    size = max(len(open(f, "rb").read()) for f in files(path))
    after = {r.files_after for r in rewrites.compact_lake(spark, path, schema, file_bytes=2 * size).collect()}
    assert after == {2}


@pytest.mark.parametrize("stop_at", ["staging", "swap", "half swap", "done"])
def test_a_stop_neither_loses_nor_doubles_rows(spark, lake, monkeypatch, stop_at):
    path, schema = lake
    before = content(spark, path, schema)
    write_text, write_days = rewrites.write_text, rewrites.write_days

    def stopping_text(spark, target, text):
        if stop_at == "staging" and target.endswith("ready.json") or stop_at == "done" and target.endswith("done.json"):
            raise KeyboardInterrupt
        write_text(spark, target, text)

    def stopping_days(rows, target, days, **more):
        if stop_at == "half swap":
            write_days(rows.where("day(extract_date) < 3"), target, days[:2], rebalance=False, present=days[:2])
        if stop_at.endswith("swap"):
            raise KeyboardInterrupt
        return write_days(rows, target, days, **more)

    with monkeypatch.context() as m:
        m.setattr(rewrites, "write_text", stopping_text)
        m.setattr(rewrites, "write_days", stopping_days)
        with pytest.raises(KeyboardInterrupt):
            rewrites.compact_lake(spark, path, schema)
    assert content(spark, path, schema) == before
    assert rewrites.finish_rewrites(spark, path) == (0 if stop_at == "staging" else 1)
    assert content(spark, path, schema) == before
    assert rewrites.finish_rewrites(spark, path) == 0


def summed(revisions):
    latest = {}
    for key, version, day, group, amount in revisions:
        if day is not None and (key not in latest or version > latest[key][0]):
            latest[key] = version, day, group, amount
    out = {}
    for _, day, group, amount in latest.values():
        n, total = out.get((day, group), (0, 0))
        out[day, group] = n + 1, total + amount
    return out


def test_refreshed_summary_equals_a_rebuild(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    revisions = [(rng.randrange(60), v, rng.choice([None, *(dt.date(2024, 1, d) for d in range(1, 9))]), rng.choice(["a", None]), v % 7)
                 for v in range(300)]
    df = spark.createDataFrame(revisions, "id long, version int, day date, team string, amount long")
    summary = DailySummary(spark, f"{tmp_path}/s", df.schema, "id", "version", "day", ["team"])

    def now():
        return {(r.day, r.team): (r["keys"], r.amount) for r in summary.read().collect()}

    assert summary.refresh(df.where("version < 0")) == [] and now() == {}
    summary.refresh(df.where("version < 200"))
    assert now() == summed(r for r in revisions if r[1] < 200)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr("tidemark.operators.summaries.write_days", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        summary.refresh(df.where("version between 200 and 280"))
    summary.refresh(df.where("version > 280"))
    assert now() == summed(revisions)
    summary.refresh(df)
    assert now() == summed(revisions)


def test_a_refresh_leaves_other_days_alone(spark, tmp_path):
    df = spark.createDataFrame([(i, 1, dt.date(2024, 1, 1 + i % 9), 1) for i in range(90)], "id long, version int, day date, amount long")
    summary = DailySummary(spark, f"{tmp_path}/s", df.schema, "id", "version", "day", [])
    summary.refresh(df)
    old = files(f"{tmp_path}/s/summary")
    moved = spark.createDataFrame([(0, 2, dt.date(2024, 1, 4), 5)], df.schema)
    assert summary.refresh(moved) == [dt.date(2024, 1, 1), dt.date(2024, 1, 4)]
    assert len(old & files(f"{tmp_path}/s/summary")) == len(old) - 2


def test_prune_keeps_the_newest_old_version_and_all_recent_ones(spark, tmp_path):
    day = lambda n, hour=0: dt.datetime(2024, 1, n, hour)
    rows = [(1, 1, day(1)), (1, 2, day(2)), (1, 2, day(2)), (1, 3, day(4, 9)), (1, 4, day(5)), (1, 4, day(5)),
            (2, 1, day(3)), (2, None, day(1)), (None, 1, day(1)), (None, 1, day(1)), (3, 1, day(4, 13)), (4, 1, day(4, 9))]
    df, path = spark.createDataFrame(rows, "id long, version int, ts timestamp_ntz"), f"{tmp_path}/lake"
    sinks.land_days(df, "ts", path)
    old, cutoff = files(path), day(4, 12)
    prune = lambda: rewrites.prune_superseded(spark, path, df.schema, "id", "version", "ts", cutoff)
    assert prune() == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    got = sorted((tuple(r) for r in read_lake(spark, path, df.schema).select("id", "version", "ts").collect()), key=str)
    assert got == sorted([r for r in rows if r[:2] not in ((1, 1), (1, 2))], key=str)
    assert {f for f in old if "01-01" not in f and "01-02" not in f} <= files(path)
    now = files(path)
    assert prune() == [] and files(path) == now
