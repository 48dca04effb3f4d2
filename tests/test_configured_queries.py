"""Configured queries decide what is landed, and configs that cannot run are never a success."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.strict_json import from_strict_json
from tidemark.operators import audit, drift, sinks
from tidemark.plans import daily, extract, jobs
from tidemark.sources import config as cfg
from tidemark.sources import files, jdbc
from tidemark.sources.lake import read_lake
from tidemark.sources.tables import FolderTables

BOUNDS = "ts >= '{read_data_of_date} 00:00:00' AND ts < '{read_data_of_date} 23:59:59'"


@pytest.fixture
def tables_dir(spark, tmp_path):
    rows = [(i, dt.datetime(2024, 1, 1 + i % 3, 12), "completed" if i % 2 else "queued") for i in range(12)]
    spark.createDataFrame(rows, "id int, ts timestamp_ntz, status string").write.parquet(f"{tmp_path}/t.parquet")
    return str(tmp_path)


def configs(spark, query, dialect="postgresql", **more):
    source = {"database_type": dialect, "table_queries": {"t": {"data_query": query, "min_date_query": "SELECT min(ts) FROM t"}}}
    body = json.dumps({"sources": {"app": source, **more}})
    return spark.createDataFrame([("good", body), ("broken", body[:40])], "config_name string, body string")


@pytest.mark.parametrize("query, rows, columns", [
    (f"SELECT * FROM t WHERE {BOUNDS}", 12, {"id", "ts", "status"}),
    (f"SELECT * FROM t WHERE status = 'completed' AND {BOUNDS}", 6, {"id", "ts", "status"}),
    (f"SELECT id, ts FROM t WHERE {BOUNDS}", 12, {"id", "ts"}),
])
def test_the_query_decides_rows_and_columns(spark, tables_dir, tmp_path, query, rows, columns):
    runs = daily.run_config(spark, configs(spark, query), "good", f"{tmp_path}/lake", dt.date(2024, 1, 5), tables_dir)
    assert [r.error for r in runs] == [None]
    lake = read_lake(spark, runs[0].lake)
    assert lake.count() == rows
    assert {c for c in lake.columns if not c.startswith("extract_")} == columns


def test_day_slices_are_told_from_other_queries():
    to_date = "TO_DATE('{read_data_of_date} 00:00:00', 'YYYY-MM-DD HH24:MI:SS')"
    assert cfg.is_day_slice(f"SELECT * FROM t WHERE {BOUNDS}")
    assert cfg.is_day_slice(f"SELECT * FROM s.t WHERE ts >= {to_date} AND ts < {to_date.replace('00:00:00', '23:59:59')}")
    assert not cfg.is_day_slice(f"SELECT * FROM s.t WHERE ts >= {to_date} AND ts < {to_date}")
    assert not cfg.is_day_slice(f"SELECT * FROM t WHERE {BOUNDS.replace('00:00:00', '09:00:00')}")
    assert not cfg.is_day_slice(f"SELECT * FROM t WHERE {BOUNDS.replace('23:59:59', '17:00:00')}")
    for other in (f"SELECT id FROM t WHERE {BOUNDS}", f"SELECT * FROM t WHERE {BOUNDS} AND id > 3", None,
                  f"SELECT * FROM t WHERE id = 1 AND {BOUNDS}", f"SELECT * FROM t JOIN u USING (id) WHERE {BOUNDS}"):
        assert not cfg.is_day_slice(other)


@pytest.mark.parametrize("name", ["absent", "broken"])
def test_a_config_that_cannot_run_raises(spark, tables_dir, tmp_path, name):
    with pytest.raises(ValueError, match=name):
        daily.run_config(spark, configs(spark, f"SELECT * FROM t WHERE {BOUNDS}"), name, f"{tmp_path}/lake", dt.date(2024, 1, 5), tables_dir)


def test_invalid_entries_are_reported_after_the_others(spark, tables_dir, tmp_path):
    other = {"database_type": "db2", "table_queries": {"u": "SELECT * FROM u"}}
    runs = daily.run_config(spark, configs(spark, f"SELECT * FROM t WHERE {BOUNDS}", other=other), "good",
                            f"{tmp_path}/lake", dt.date(2024, 1, 5), tables_dir)
    assert [(r.source, r.table_name, r.error is None) for r in runs] == [("app", "t", True), ("other", "u", False)]
    assert "db2" in str(runs[1].error)


def test_only_whole_json_values_are_read(spark):
    texts = ['{"a": "1"}', "{'a': '1'}", '{"a": "1"} x', '{"a": "1"}, {"b": "2"}', '{"a": ', "", None, "{}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    schema = spark.createDataFrame([], "m map<string,string>").schema["m"].dataType
    assert [r.i for r in rows.where(from_strict_json(F.col("t"), schema).isNotNull()).orderBy("i").collect()] == [0, 7]


def test_empty_strings_count_as_a_value(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1), k) for k in ("", "a", "b", None)], "ts timestamp_ntz, k string")
    assert audit.approx_distinct_per_day(rows, "ts", "k").first()["approx"] == 3


def test_added_and_retyped_columns_show_as_drift(spark, tmp_path):
    for day, columns in ((1, "1 AS a, 'x' AS gone"), (2, "1L AS a, 'y' AS new")):
        sinks.land_days(spark.sql(f"SELECT {columns}, timestamp_ntz'2024-01-0{day} 10:00:00' AS ts"), "ts", f"{tmp_path}/lake")
    report = {r.column_name: r.status for r in drift.drift_report(drift.file_schemas(spark, f"{tmp_path}/lake")).collect()}
    assert report == {"a": "retyped", "gone": "dropped", "new": "added", "ts": "stable"}


def test_office_hours_land_only_their_rows(spark, tables_dir, tmp_path):
    late = BOUNDS.replace("23:59:59", "12:00:00")
    runs = daily.run_config(spark, configs(spark, f"SELECT * FROM t WHERE {late}"), "good", f"{tmp_path}/lake", dt.date(2024, 1, 5), tables_dir)
    assert [r.error for r in runs] == [None] and sum(b.row_count for b in runs[0].batches) == 0


@pytest.mark.parametrize("batch_days", [1, 3, 31])
def test_a_daily_count_lands_a_row_for_every_day(spark, tables_dir, tmp_path, batch_days):
    query = f"SELECT count(*) AS n FROM t WHERE {BOUNDS}"
    runs = daily.run_config(spark, configs(spark, query), "good", f"{tmp_path}/lake", dt.date(2024, 1, 7), tables_dir, batch_days=batch_days)
    assert sorted((r.extract_date.day, r.n) for r in read_lake(spark, runs[0].lake).collect()) == [(1, 4), (2, 4), (3, 4), (4, 0), (5, 0), (6, 0)]


def test_a_table_without_a_start_is_named(spark, tables_dir, tmp_path):
    query = "SELECT * FROM t WHERE to_date(ts) = '{read_data_of_date}'"
    body = json.dumps({"sources": {"app": {"database_type": "mssql", "table_queries": {"t": query}}}})
    config = spark.createDataFrame([("c", body)], "config_name string, body string")
    run = daily.run_config(spark, config, "c", f"{tmp_path}/lake", dt.date(2024, 1, 5), tables_dir)[0]
    assert "app.t" in str(run.error) and "min_date_query" in str(run.error)
    extract.Lakehouse(f"{tmp_path}/lake").state(spark).commit([("app", "t", dt.date(2024, 1, 1))])
    run = daily.run_config(spark, config, "c", f"{tmp_path}/lake", dt.date(2024, 1, 5), tables_dir)[0]
    assert run.error is None and run.batches[0].row_count == 8


def test_oracle_day_bounds_run_on_spark_tables(spark, tables_dir):
    bound = "TO_DATE('2024-01-02 00:00:00', 'YYYY-MM-DD HH24:MI:SS')"
    assert FolderTables(spark, tables_dir).sql(f"SELECT * FROM t WHERE ts >= {bound}").count() == 8


def test_publishing_keeps_entries_that_the_run_does_not_know(spark, tables_dir, tmp_path):
    document = f"{tmp_path}/state/app/app_last_processed_dates.json"
    entry = lambda date: {"last_processed_date": date}
    files.write_text(spark, document, json.dumps({"app": {"t": entry("2024-01-01"), "gone": entry("2023-05-05"), "new": entry(None)}}))
    config = configs(spark, f"SELECT * FROM t WHERE {BOUNDS}")
    for landed in (8, 0):
        root = f"{tmp_path}/lake{landed}"  # the second run starts from the published document alone
        runs = daily.run_config(spark, config, "good", root, dt.date(2024, 1, 5), tables_dir, state_documents=f"{tmp_path}/state")
        assert sum(b.row_count for b in runs[0].batches) == landed
        assert json.loads(files.read_text(spark, document)) == {
            "app": {"t": entry("2024-01-04"), "gone": entry("2023-05-05"), "new": entry(None)}}


def test_connections_of_an_unknown_dialect_raise_by_name(spark):
    other = {"lost": {"database_type": "db2", "table_queries": {"x": "SELECT 1"}}}
    with pytest.raises(jdbc.UnknownDialectError, match="lost.*db2"):
        jobs.configured_connections(spark, configs(spark, "SELECT * FROM t", **other), "good", dt.date(2024, 1, 1))
    assert jobs.configured_connections(spark, configs(spark, "SELECT * FROM t"), "good", dt.date(2024, 1, 1)).count() == 1
