"""Config documents in both shapes, with the defects real documents carry."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.sources import config as cfg

# Made-up config documents for the test; hosts and passwords are placeholders.
ACTIVE = {"sources": {"tel": {
    "database_type": "postgresql",
    "params": {"host": "db.example.invalid", "port": "5432", "database": "tel", "user": "reader",
               "password": "not-a-real-secret"},
    "table_queries": {"calls": {
        "data_query": "SELECT * FROM calls WHERE updated_at >= '{read_data_of_date} 00:00:00' "
                      "AND updated_at < '{read_data_of_date} 23:59:59'",
        "min_date_query": "SELECT min(updated_at) AS min_date FROM calls"}},
    "schedule_time": "14:40"}}}
LEGACY = {"sources": {"bo": {
    "database_type": "oracle",
    "params": {"host": "ora.example.invalid", "port": "1521", "database": "BO"},
    "table_queries": {"cases_fo": "SELECT * FROM cases WHERE updated_at >= TO_DATE('{read_data_of_date} 00:00:00', "
                                  "'YYYY-MM-DD HH24:MI:SS')"},
    "historic_date": "2023-12-01"}}}
UNKNOWN = {"sources": {"wh": {"database_type": "db2", "params": {},
                              "table_queries": {"moves": {"data_query": "SELECT 1", "min_date_query": "SELECT 1"}}}}}
BRACES = {"sources": {"tel": {"database_type": "postgresql", "params": {}, "table_queries": {"ivr": {
    "data_query": "SELECT * FROM calls WHERE attributes LIKE '%{\"transfer\": true}%' "
                  "AND updated_at >= '{read_data_of_date} 00:00:00'",
    "min_date_query": "SELECT min(updated_at) FROM calls"}}}}}


def _docs(spark):
    rows = [("active", json.dumps(ACTIVE)), ("legacy", json.dumps(LEGACY)), ("unknown", json.dumps(UNKNOWN)),
            ("braces", json.dumps(BRACES)), ("truncated", json.dumps(ACTIVE)[:120])]
    return spark.createDataFrame(rows, "config_name string, body string")


def test_parse_configs_rows_and_validity(spark):
    rows = {(r.config_name, r.source, r.table_name): r for r in cfg.parse_configs(_docs(spark)).collect()}
    active = rows[("active", "tel", "calls")]
    assert active.valid and active.schedule_time == "14:40" and active.historic_date is None
    assert active.min_date_query.startswith("SELECT min(updated_at)")
    legacy = rows[("legacy", "bo", "cases_fo")]
    assert legacy.valid and legacy.min_date_query is None and legacy.historic_date == dt.date(2023, 12, 1)
    assert legacy.schedule_time is None
    assert not rows[("unknown", "wh", "moves")].valid
    assert rows[("braces", "tel", "ivr")].valid
    assert not rows[("truncated", None, None)].valid
    assert "password" not in " ".join(str(v) for r in rows.values() for v in r)


def test_specs_carry_relation_and_cursor(spark):
    (tel,) = cfg.load_sources(_docs(spark), "active")
    (calls,) = tel.tables
    assert (calls.relation, calls.cursor) == ("calls", "updated_at")
    assert tel.host == "db.example.invalid" and not hasattr(tel, "password")
    (bo,) = cfg.load_sources(_docs(spark), "legacy")
    (fo,) = bo.tables
    assert (fo.table_name, fo.relation, fo.cursor) == ("cases_fo", "cases", "updated_at")
    assert cfg.load_sources(_docs(spark), "unknown") == []


def test_bind_day_replaces_only_the_token():
    text = BRACES["sources"]["tel"]["table_queries"]["ivr"]["data_query"]
    bound = cfg.bind_day(text, dt.date(2024, 2, 29))
    assert "'2024-02-29 00:00:00'" in bound and '{"transfer": true}' in bound and "{read_data_of_date}" not in bound


def test_cursor_from_either_query():
    assert cfg.cursor_of(None, "SELECT MIN(moved_at) FROM stock") == "moved_at"
    assert cfg.cursor_of("SELECT * FROM t WHERE created_at >= '{read_data_of_date} 00:00:00'", None) == "created_at"
    assert cfg.cursor_of("SELECT * FROM t WHERE c >= TO_DATE('{read_data_of_date} 00:00:00', 'x')", None) == "c"
