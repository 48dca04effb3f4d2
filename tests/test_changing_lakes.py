"""Lakes whose columns changed, comparisons of lake and source, and lookups of the last event before a row."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import assert_same_rows
from tidemark.operators import compare, history, sinks
from tidemark.plans import expected, jobs, migrate
from tidemark.sources import changing
from tidemark.sources.lake import read_lake


def day(d, hour=12):
    return dt.datetime(2024, 1, d, hour)


@pytest.fixture
def lake(spark, tmp_path):
    path = f"{tmp_path}/lake"
    for schema, rows in [("id int, ts timestamp_ntz, code int, old string", [(1, day(1), 5, "x"), (2, day(2), None, None)]),
                         ("id long, ts timestamp_ntz, code string", [(3_000_000_000, day(3), "a7")]),
                         ("ts timestamp_ntz, id long, code string, extra double", [(day(4), 4, "8", 0.5)])]:
        sinks.land_days(spark.createDataFrame(rows, schema), "ts", path)
    return path


def test_retyped_columns_read_as_one_table(spark, lake):
    wanted = spark.createDataFrame([], "id long, ts timestamp_ntz, code string, old string, extra double").schema
    got = changing.read_changing_lake(spark, lake, wanted)
    assert [tuple(r)[:5] for r in got.orderBy("ts").collect()] == [
        (1, day(1), "5", "x", None), (2, day(2), None, None, None), (3_000_000_000, day(3), "a7", None, None), (4, day(4), "8", None, 0.5)]
    found = changing.read_changing_lake(spark, lake)
    assert [(f.name, f.dataType.simpleString()) for f in found.schema][:5] == [
        ("id", "bigint"), ("ts", "timestamp_ntz"), ("code", "string"), ("old", "string"), ("extra", "double")]
    some = changing.read_changing_lake(spark, lake, wanted, dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    assert sorted(r.id for r in some.collect()) == [2, 3_000_000_000] and some.schema == got.schema


def test_files_of_one_day_may_differ(spark, lake):
    late = spark.createDataFrame([(9, day(1), "late")], "id long, ts timestamp_ntz, code string")
    late.withColumn("extract_date", F.to_date("ts")).drop("extract_date").write.mode("append").parquet(
        f"{lake}/extract_year=2024/extract_month=1/extract_date=2024-01-01")
    wanted = spark.createDataFrame([], "id long, code string").schema
    got = changing.read_changing_lake(spark, lake, wanted, last=dt.date(2024, 1, 1))
    assert sorted((r.id, r.code) for r in got.collect()) == [(1, "5"), (9, "late")]


@pytest.mark.parametrize("one,other,both", [
    ("int", "bigint", "bigint"), ("float", "double", "double"), ("int", "string", "string"), ("date", "date", "date"),
    ("decimal(12,2)", "decimal(10,4)", "decimal(14,4)"), ("decimal(38,0)", "decimal(38,10)", "string")])
def test_common_types(one, other, both):
    types = [T._parse_datatype_string(t) for t in (one, other)]
    assert changing.common_type(*types).simpleString() == changing.common_type(*types[::-1]).simpleString() == both


@pytest.mark.parametrize("keys_per_range", [3, 10_000])
def test_differences_are_found_by_key(spark, keys_per_range):
    schema = "id long, ts timestamp_ntz, city string, tags array<string>"
    old = [(i, day(1 + i % 9), f"city {i}", ["a"]) for i in range(50)] + [(60, None, "never landed", None), (1, day(2), "city 1", ["a"])]
    new = [r for r in old if r[0] != 7] + [(70, day(3), None, None)]
    new[3], new[4], new[5] = (3, day(4), "CITY 3", None), (4, day(6), "city 4", ["a"]), (5, day(6), None, ["a"])
    got = compare.lake_source_diff(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "id", "ts", keys_per_range)
    assert sorted(map(tuple, got.collect())) == [
        (3, dt.date(2024, 1, 4), "changed", "city,tags"), (4, dt.date(2024, 1, 6), "changed", "ts"),
        (5, dt.date(2024, 1, 6), "changed", "city"), (7, dt.date(2024, 1, 8), "deleted", None), (70, dt.date(2024, 1, 3), "missing", None)]


@pytest.mark.parametrize("minutes", [1, 1440])
def test_last_event_before_each_row(spark, minutes):
    rng = random.Random(3)
    at = lambda: rng.choice([None, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(4000))])
    rows = [(i, rng.choice([None, 1, 1, 2]), at()) for i in range(150)]
    events = [(rng.choice([None, 1, 1, 3]), at(), i, rng.choice([None, 5])) for i in range(80)]
    got = history.last_before(spark.createDataFrame(rows, "id long, who long, ts timestamp_ntz"),
                              spark.createDataFrame(events, "who long, seen timestamp_ntz, event long, agent long"),
                              "who", "ts", "seen", ["event", "agent"], minutes).collect()
    want = []
    for i, who, ts in rows:
        before = [e for e in events if who is not None and ts is not None and e[0] == who and e[1] is not None and e[1] <= ts]
        want.append((i, who, ts, *max(before, key=lambda e: (e[1], e[2]), default=(None,) * 4)[1:]))
    assert sorted(map(tuple, got)) == sorted(want)


def test_orders_with_their_last_call(spark, sf):
    assert_same_rows(jobs.order_last_call(spark, sf), sf, expected.ORDERS_WITH_LAST_CALL)


def test_old_day_files_move_with_names_types_and_lost_seconds(spark, tmp_path):
    rows = [(i, dt.datetime(2024, 1, 1 + i % 3, *t), None if i == 2 else f"n{i}") for i, t in enumerate([(0,), (12,), (23, 59, 59), (9,), (23, 59, 59, 7)] * 3)]
    table = spark.createDataFrame([*rows, (99, None, "no day")], "id int, ts timestamp_ntz, note string")
    folder = tmp_path / "old" / "Year_2024" / "January_2024"
    folder.mkdir(parents=True)
    for d in range(1, 5):
        kept = [r for r in rows if r[1].day == d and (r[1].hour, r[1].minute, r[1].second) < (23, 59, 59)]
        columns = {"0": pa.array([r[0] for r in kept], pa.int64()), "1": pa.array([r[1] for r in kept], pa.timestamp("us")), "2": pa.array([r[2] for r in kept], pa.string())}
        pq.write_table(pa.table(columns if kept else {}), folder / f"2024-01-0{d}.parquet")
    before = {f: f.read_bytes() for f in folder.iterdir()}
    for _ in range(2):
        assert migrate.migrate_old_lake(spark, f"{tmp_path}/old", table, "ts", f"{tmp_path}/new") == {dt.date(2024, 1, d) for d in (1, 2, 3)}
        assert sorted(tuple(r)[:3] for r in read_lake(spark, f"{tmp_path}/new", table.schema).collect()) == sorted(rows)
    assert {f: f.read_bytes() for f in folder.iterdir()} == before
