"""JDBC reading through Spark's data source, against in-process Derby (no server needed)."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import formatted_plan
from tidemark.plans import extract
from tidemark.sources import jdbc, ranges
from tidemark.sources.config import SourceSpec, TableSpec
from tidemark.sources.lake import read_lake, workspace
from tidemark.sources.tables import JdbcTables

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.fixture(scope="module")
def derby(spark, sf):
    url = f"jdbc:derby:memory:tidemark{uuid.uuid4().hex[:8]};create=true"
    events = spark.read.parquet(f"{sf}/events.parquet").selectExpr(
        "event_id AS EVENT_ID", "ts AS TS", "event_type AS EVENT_TYPE", "value AS VAL")
    (events.write.format("jdbc").option("url", url).option("driver", DERBY_DRIVER)
     .option("dbtable", "EVENTS").option("createTableColumnTypes", "EVENT_TYPE VARCHAR(64)")
     .mode("overwrite").save())
    source = SourceSpec("app", "postgresql", host="unused", port="0", database="unused")
    return JdbcTables(spark, source, options={"url": url, "driver": DERBY_DRIVER}, max_partitions=8)


def test_query_runs_in_the_database(derby):
    df = derby.sql("SELECT * FROM EVENTS WHERE EVENT_TYPE = 'purchase'")
    assert df.count() == 1981
    assert df.schema["TS"].dataType.typeName() == "timestamp_ntz"


def test_cursor_range_is_pushed_and_split(derby):
    scan = derby.scan("EVENTS", "TS", dt.date(2024, 1, 10), dt.date(2024, 1, 19))
    assert scan.rdd.getNumPartitions() == 8
    rows = scan.where((F.col("TS") >= F.lit("2024-01-10").cast("timestamp_ntz"))
                      & (F.col("TS") < F.lit("2024-01-20").cast("timestamp_ntz")))
    plan = formatted_plan(rows)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(TS" in plan
    assert rows.count() == 3351


def test_extract_from_jdbc_equals_extract_from_parquet(spark, sf, derby):
    house = extract.Lakehouse(workspace(spark, "jdbc"))
    run = extract.incremental_extract(spark, TableSpec("app", "events", "EVENTS", "TS"), derby, house, "2024-01-30")
    counts = {r.extract_date: r.row_count for r in extract.manifest(spark, [run]).collect()}
    assert len(counts) == 29 and sum(counts.values()) == 9671
    lake = read_lake(spark, run.lake)
    assert lake.where(F.col("extract_date") == F.lit(dt.date(2024, 1, 4))).count() == 326


@pytest.mark.parametrize("name,url,literal", [
    ("mssql", "jdbc:sqlserver://h:1433;databaseName=db;encrypt=true;trustServerCertificate=false",
     "'2024-02-29 00:00:00'"),
    ("postgresql", "jdbc:postgresql://h:1433/db", "'2024-02-29 00:00:00'"),
    ("oracle", "jdbc:oracle:thin:@h:1433/db", "TO_DATE('2024-02-29 00:00:00', 'YYYY-MM-DD HH24:MI:SS')"),
])
def test_dialects(name, url, literal):
    d = jdbc.dialect(name)
    assert d.url("h", "1433", "db") == url
    assert d.day_literal(dt.date(2024, 2, 29)) == literal
    opts = jdbc.connection_options(SourceSpec("s", name, "h", "1433", "db", user="u"), password="made-up")
    assert opts["url"] == url and opts["password"] == "made-up" and opts["user"] == "u"


def test_unknown_dialect_is_rejected_by_name():
    with pytest.raises(jdbc.UnknownDialectError, match="db2"):
        jdbc.dialect("db2")


def test_day_predicates_cover_the_range_without_overlap():
    preds = jdbc.day_predicates(jdbc.dialect("postgresql"), "c", dt.date(2024, 1, 1), dt.date(2024, 12, 31), 64)
    assert len(preds) <= 64
    assert preds[0].startswith("c >= '2024-01-01 00:00:00'")
    assert preds[-1].endswith("c < '2025-01-01 00:00:00'")
    for a, b in zip(preds, preds[1:]):
        assert a.split(" < ")[1] == b.split(" >= ")[1].split(" AND")[0]


def test_one_day_is_read_over_several_connections():
    preds = jdbc.day_predicates(jdbc.dialect("mssql"), "c", dt.date(2024, 2, 29), dt.date(2024, 2, 29), 8)
    assert len(preds) == 8
    assert preds[0] == "c >= '2024-02-29 00:00:00' AND c < '2024-02-29 03:00:00'"
    assert preds[-1] == "c >= '2024-02-29 21:00:00' AND c < '2024-03-01 00:00:00'"


def test_predicates_hold_about_as_many_rows_each():
    days = {dt.date(1900, 1, 1): 1, **{dt.date(2024, 6, 1) + dt.timedelta(days=i): 1000 for i in range(30)}}
    preds = jdbc.day_predicates(jdbc.dialect("postgresql"), "c", dt.date(1900, 1, 1), dt.date(2024, 6, 30), 10, days)
    assert len(preds) == 10 and preds[0].startswith("c >= '1900-01-01 00:00:00'") and preds[-1].endswith("c < '2024-07-01 00:00:00'")
    assert preds[0].split(" < ")[1] < "'2024-06-05"
    for a, b in zip(preds, preds[1:]):
        assert a.split(" < ")[1] == b.split(" >= ")[1].split(" AND")[0]


def test_oracle_counts_days_by_trunc():
    query = jdbc.day_rows_query(jdbc.dialect("oracle"), "t", "c", dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    assert query.endswith("GROUP BY TRUNC(c)") and "c < TO_DATE('2024-01-03 00:00:00'" in query


@pytest.mark.parametrize("most", [1, 7, 64])
def test_balanced_ranges_cover_every_row_once(spark, most):
    start, rows = dt.datetime(2024, 5, 1), [(dt.datetime(1900, 1, 1),), (None,), (dt.datetime(2031, 1, 1),)]
    rows += [(start + dt.timedelta(seconds=i * i % 900, microseconds=i % 5),) for i in range(3000)]  # one crowded quarter of an hour
    rows += [(start + dt.timedelta(days=9),)] * 600  # one cursor value
    df, before = spark.createDataFrame(rows, "c timestamp_ntz"), dt.datetime(2024, 7, 1)
    found = ranges.balanced_ranges(df, "c", before, most)
    assert len(found) <= most and sum(n for *_, n in found) == 3601 and found[-1][1] == before
    assert [a[1] for a in found[:-1]] == [b[0] for b in found[1:]]
    read = dict(ranges.read_ranges(df, "c", found).groupBy("range_no").count().collect())
    assert read == {i: n for i, (*_, n) in enumerate(found, 1)}
    if most == 64:
        assert sorted(n for *_, n in found)[-2] < 0.04 * 3601
    assert ranges.balanced_ranges(df.limit(0), "c", before, most) == []
