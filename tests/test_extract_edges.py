"""Day boundaries, backlogs, recovery and type preservation on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import formatted_plan
from tidemark.operators import sinks, slices, watermarks
from tidemark.plans import extract
from tidemark.sources.config import TableSpec
from tidemark.sources.lake import read_lake, workspace
from tidemark.sources.tables import FrameTables

D = dt.date
T = dt.datetime

DAY_EDGES = [
    (1, T(2024, 2, 28, 0, 0, 0)),
    (2, T(2024, 2, 28, 23, 59, 58, 999999)),
    (3, T(2024, 2, 28, 23, 59, 59)),
    (4, T(2024, 2, 28, 23, 59, 59, 999999)),
    (5, T(2024, 2, 29, 0, 0, 0)),
    (6, T(2024, 3, 2, 12, 0, 0)),
    (7, T(2024, 3, 3, 0, 0, 0)),
    (8, None),
]


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(DAY_EDGES, "id bigint, created_at timestamp_ntz")


def _house(spark):
    return extract.Lakehouse(workspace(spark, "test"))


def _counts(spark, run):
    return {r.extract_date: r.row_count for r in extract.manifest(spark, [run]).collect()}


def test_day_edges_seed_counts_and_watermark(spark, edges):
    house = _house(spark)
    spec = TableSpec("app", "edges", "edges", "created_at")
    run = extract.incremental_extract(spark, spec, FrameTables(spark, {"edges": edges}), house, D(2024, 3, 3))
    assert _counts(spark, run) == {D(2024, 2, 28): 4, D(2024, 2, 29): 1, D(2024, 3, 1): 0, D(2024, 3, 2): 1}
    assert house.state(spark).current("app", "edges") == D(2024, 3, 2)
    lake = read_lake(spark, run.lake, schema=edges.schema)
    assert sorted(r.id for r in lake.collect()) == [1, 2, 3, 4, 5, 6]
    again = extract.incremental_extract(spark, spec, FrameTables(spark, {"edges": edges}), house, D(2024, 3, 3))
    assert again.batches == [] and house.state(spark).current("app", "edges") == D(2024, 3, 2)


def test_legacy_bound_drops_last_second(spark, edges):
    got = sorted(r.id for r in slices.day_slice(edges, "created_at", D(2024, 2, 28), drop_last_second=True).collect())
    assert got == [1, 2]
    assert sorted(r.id for r in slices.day_slice(edges, "created_at", D(2024, 2, 28)).collect()) == [1, 2, 3, 4]


def test_range_filter_reaches_the_scan(spark, sf):
    df = spark.read.parquet(f"{sf}/call_logs.parquet")
    plan = formatted_plan(slices.rows_since_watermark(df, "updated_at", D(2024, 2, 9), D(2024, 2, 20)))
    assert "GreaterThanOrEqual(updated_at,2024-02-10T00:00)" in plan
    assert "LessThan(updated_at,2024-02-20T00:00)" in plan


@pytest.mark.parametrize("watermark,run_date,n", [
    (D(2024, 2, 27), D(2024, 3, 3), 4),
    (D(2024, 3, 1), D(2024, 3, 3), 1),
    (D(2024, 3, 2), D(2024, 3, 3), 0),
    (D(2024, 3, 9), D(2024, 3, 3), 0),
    (D(2024, 12, 30), D(2025, 1, 2), 2),
])
def test_pending_days(spark, watermark, run_date, n):
    state = watermarks.state_frame(spark, [("s", "t", watermark)])
    assert slices.pending_days(state, run_date).count() == n
    row = slices.backlog(state, run_date).first()
    assert row.pending_days == n
    assert (row.first_pending is None) == (n == 0)


def test_empty_table_gets_no_watermark_and_others_load(spark):
    empty = spark.createDataFrame([(1, None)], "id bigint, created_at timestamp_ntz")
    full = spark.createDataFrame([(1, T(2024, 3, 1, 5))], "id bigint, created_at timestamp_ntz")
    house = _house(spark)
    tables = FrameTables(spark, {"empty": empty, "full": full})
    specs = [TableSpec("s", "empty", "empty", "created_at"), TableSpec("s", "full", "full", "created_at")]
    extract.extract_many(spark, specs, lambda s: tables, house, D(2024, 3, 3))
    state = {(r.source, r.table_name): r.last_processed_date for r in house.state(spark).read().collect()}
    assert state == {("s", "full"): D(2024, 3, 2)}


def test_failed_table_raises_after_others_and_keeps_its_watermark(spark):
    good = spark.createDataFrame([(1, T(2024, 3, 1, 5))], "id bigint, created_at timestamp_ntz")
    house = _house(spark)
    tables = FrameTables(spark, {"good": good})
    specs = [TableSpec("s", "missing", "missing", "created_at"), TableSpec("s", "good", "good", "created_at")]
    with pytest.raises(extract.ExtractFailed) as err:
        extract.extract_many(spark, specs, lambda s: tables, house, D(2024, 3, 3))
    assert [r.table_name for r in err.value.runs if r.error is not None] == ["missing"]
    assert house.state(spark).current("s", "good") == D(2024, 3, 2)
    assert house.state(spark).current("s", "missing") is None


def test_write_failure_keeps_watermark(spark):
    rows = spark.createDataFrame([(1, T(2024, 3, 1, 5), 0)], "id bigint, created_at timestamp_ntz, zero int")
    bad = rows.withColumn("boom", F.expr("assert_true(zero = 1)"))
    house = _house(spark)
    house.state(spark).commit([("s", "t", D(2024, 2, 28))])
    with pytest.raises(Exception):
        extract.incremental_extract(spark, TableSpec("s", "t", "t", "created_at"),
                                    FrameTables(spark, {"t": bad}), house, D(2024, 3, 3))
    assert house.state(spark).current("s", "t") == D(2024, 2, 28)


def test_replay_clears_a_day_that_became_empty(spark, edges):
    house = _house(spark)
    spec = TableSpec("app", "edges", "edges", "created_at")
    run = extract.incremental_extract(spark, spec, FrameTables(spark, {"edges": edges}), house, D(2024, 3, 3))
    without_leap_day = edges.where("id <> 5")
    counts = extract.replay_days(spark, spec, FrameTables(spark, {"edges": without_leap_day}), run.lake,
                                 [D(2024, 2, 29), D(2024, 2, 28)])
    assert counts == {D(2024, 2, 28): 4, D(2024, 2, 29): 0}
    assert sorted(r.id for r in read_lake(spark, run.lake, schema=edges.schema).collect()) == [1, 2, 3, 4, 6]
    assert house.state(spark).current("app", "edges") == D(2024, 3, 2)


def test_changed_rows_land_again_and_old_copies_stay(spark):
    schema = "id bigint, balance decimal(12,2), updated_at timestamp_ntz"
    day1 = spark.createDataFrame([(1, Decimal("10.00"), T(2024, 3, 1, 8)), (2, Decimal("5.00"), T(2024, 3, 1, 9))], schema)
    house = _house(spark)
    spec = TableSpec("bank", "accounts", "accounts", "updated_at")
    extract.incremental_extract(spark, spec, FrameTables(spark, {"accounts": day1}), house, D(2024, 3, 2))
    day2 = spark.createDataFrame([(1, Decimal("12.50"), T(2024, 3, 2, 17))], schema)
    run = extract.incremental_extract(spark, spec, FrameTables(spark, {"accounts": day2}), house, D(2024, 3, 3))
    lake = sorted((r.id, str(r.balance), r.extract_date) for r in read_lake(spark, run.lake).collect())
    assert lake == [(1, "10.00", D(2024, 3, 1)), (1, "12.50", D(2024, 3, 2)), (2, "5.00", D(2024, 3, 1))]


def test_a_column_added_later_reads_back_as_null_on_older_days(spark):
    house = _house(spark)
    spec = TableSpec("crm", "contacts", "contacts", "updated_at")
    before = spark.createDataFrame([(1, T(2024, 3, 1, 8))], "id bigint, updated_at timestamp_ntz")
    extract.incremental_extract(spark, spec, FrameTables(spark, {"contacts": before}), house, D(2024, 3, 2))
    after = spark.createDataFrame([(2, T(2024, 3, 2, 9), "x")], "id bigint, updated_at timestamp_ntz, region string")
    run = extract.incremental_extract(spark, spec, FrameTables(spark, {"contacts": after}), house, D(2024, 3, 3))
    for back in (read_lake(spark, run.lake), read_lake(spark, run.lake, schema=after.schema)):
        assert sorted((r.id, r.region) for r in back.collect()) == [(1, None), (2, "x")]


def test_typed_payload_survives_the_sink(spark):
    schema = ("id bigint, n int, amount decimal(18,4), ratio double, active boolean, note string, raw binary, "
              "tags array<string>, due date, created_at timestamp_ntz")
    rows = [
        (1, 3, Decimal("1.2345"), 0.5, True, "plain", bytearray(b"\x00\x01"), ["a"], D(2024, 1, 2), T(2024, 1, 1, 1)),
        (1, 3, Decimal("1.2345"), 0.5, True, "plain", bytearray(b"\x00\x01"), ["a"], D(2024, 1, 2), T(2024, 1, 1, 1)),
        (2, None, Decimal("-7.0000"), None, None, "नमस्ते  ", None, [], None, T(2024, 1, 2, 23, 59, 59, 5)),
        (3, None, None, float("inf"), False, "", bytearray(b""), None, D(2024, 2, 29), T(2024, 1, 2, 0, 0)),
    ]
    df = spark.createDataFrame(rows, schema)
    lake = workspace(spark, "typed") + "/payload"
    sinks.land_days(df, "created_at", lake)
    back = read_lake(spark, lake, schema=df.schema)
    assert back.drop("extract_year", "extract_month", "extract_date").schema == df.schema
    got = sorted((tuple(r) for r in back.select(*df.columns).collect()), key=repr)
    want = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == want


def test_partition_column_names_are_rejected(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 1), D(2024, 1, 1))], "id bigint, ts timestamp_ntz, extract_date date")
    with pytest.raises(sinks.PartitionColumnClash):
        sinks.land_days(df, "ts", workspace(spark, "clash"))


def test_empty_lake_reads_as_typed_empty_table(spark, edges):
    back = read_lake(spark, workspace(spark, "nothing") + "/lake", schema=edges.schema)
    assert back.count() == 0
    assert back.columns == ["id", "created_at", "extract_year", "extract_month", "extract_date"]


def test_unreadable_current_state_raises(spark):
    # Made-up state documents for the test; the latest one is truncated.
    docs = spark.createDataFrame([
        ("a/a_last_processed_dates.json", "v1", T(2024, 1, 1), '{"a": {"t": {"last_processed_date": "2024-01-01"}}}'),
        ("a/a_last_processed_dates.json", "v2", T(2024, 1, 2), '{"a": {"t": {"last_proc'),
    ], "object_key string, version_id string, written_at timestamp_ntz, body string")
    with pytest.raises(watermarks.StateUnreadable):
        watermarks.current_from_documents(docs)


def test_advance_never_moves_backwards(spark):
    state = watermarks.state_frame(spark, [("s", "a", D(2024, 3, 9)), ("s", "b", None)])
    done = watermarks.state_frame(spark, [("s", "a", D(2024, 3, 1)), ("s", "b", D(2024, 3, 2)), ("s", "c", D(2024, 3, 3))])
    got = {(r.source, r.table_name): r.last_processed_date for r in watermarks.advance(state, done).collect()}
    assert got == {("s", "a"): D(2024, 3, 9), ("s", "b"): D(2024, 3, 2), ("s", "c"): D(2024, 3, 3)}


def test_batches_commit_in_order_and_resume(spark, edges):
    house = _house(spark)
    spec = TableSpec("app", "edges", "edges", "created_at")
    tables = FrameTables(spark, {"edges": edges})
    first = extract.incremental_extract(spark, spec, tables, house, D(2024, 3, 3), batch_days=2,
                                        stop_after_batches=1)
    assert house.state(spark).current("app", "edges") == D(2024, 2, 29)
    assert [(b.first, b.last) for b in first.batches] == [(D(2024, 2, 28), D(2024, 2, 29))]
    rest = extract.incremental_extract(spark, spec, tables, house, D(2024, 3, 3), batch_days=2)
    assert [(b.first, b.last) for b in rest.batches] == [(D(2024, 3, 1), D(2024, 3, 2))]
    assert house.state(spark).current("app", "edges") == D(2024, 3, 2)
    assert read_lake(spark, rest.lake).count() == 6


def test_empty_last_days_still_advance_the_watermark(spark, edges):
    house = _house(spark)
    spec = TableSpec("app", "edges", "edges", "created_at")
    run = extract.incremental_extract(spark, spec, FrameTables(spark, {"edges": edges}), house, D(2024, 3, 9))
    counts = _counts(spark, run)
    assert [counts[D(2024, 3, d)] for d in range(3, 9)] == [1, 0, 0, 0, 0, 0]
    assert house.state(spark).current("app", "edges") == D(2024, 3, 8)


def test_every_batch_is_committed_even_without_rows(spark, edges):
    house = _house(spark)
    spec = TableSpec("app", "edges", "edges", "created_at")
    run = extract.incremental_extract(spark, spec, FrameTables(spark, {"edges": edges}), house, D(2024, 3, 9), batch_days=1)
    commits = sorted(r.last_processed_date for r in house.state(spark).history().collect())
    assert commits == [b.last for b in run.batches] and len(commits) > 6


def test_a_lake_reads_back_after_a_column_was_widened_added_or_dropped(spark):
    lake = workspace(spark, "retyped") + "/t"
    days = ["SELECT 1 AS id, 'a' AS gone, TIMESTAMP_NTZ '2024-01-01 08:00:00' AS at",
            "SELECT 5000000000L AS id, TIMESTAMP_NTZ '2024-01-02 08:00:00' AS at, 2.5D AS extra"]
    for rows in map(spark.sql, days):
        sinks.land_days(rows, "at", lake)
    back = read_lake(spark, lake, schema=spark.sql(days[1]).schema)
    assert sorted((r.id, r.extra, r.extract_date) for r in back.collect()) == [
        (1, None, D(2024, 1, 1)), (5000000000, 2.5, D(2024, 1, 2))]


def test_a_replay_of_days_far_apart_skips_what_lies_between(spark, edges):
    asked = []

    class Recorded(FrameTables):
        def scan(self, relation, cursor, first, last):
            asked.append((first, last))
            return super().scan(relation, cursor, first, last)

    spec = TableSpec("app", "edges", "edges", "created_at")
    lake = workspace(spark, "far-apart") + "/edges"
    days = [D(2024, 3, 1), D(2024, 2, 29), D(2024, 3, 3)]
    counts = extract.replay_days(spark, spec, Recorded(spark, {"edges": edges}), lake, days)
    assert asked == [(D(2024, 2, 29), D(2024, 3, 1)), (D(2024, 3, 3), D(2024, 3, 3))]
    assert read_lake(spark, lake, schema=edges.schema).count() == sum(counts.values()) > 0
