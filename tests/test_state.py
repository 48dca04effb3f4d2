"""Watermark state compaction: snapshots plus later commits read like the whole history."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from tidemark.operators.watermarks import StateStore, StateUnreadable, export_documents, take_over, write_documents
from tidemark.plans import jobs
from tidemark.sources.files import write_text

D = dt.date


def _fold(history) -> list[tuple]:
    best: dict = {}
    for r in history:
        key = (r.source, r.table_name)
        if r.last_processed_date is not None and (key not in best or r.last_processed_date > best[key]):
            best[key] = r.last_processed_date
    return sorted((s, t, d) for (s, t), d in best.items())


def test_compacted_state_matches_every_commit_and_skips_folded_files(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"))
    store.commit([("s", "a", D(2024, 1, 5)), ("s", "b", D(2024, 1, 7)), ("s", "a", D(2024, 1, 9))])
    folded = set(store.history().inputFiles())
    time.sleep(1.2)
    snap = store.compact(margin=dt.timedelta(0))
    assert sorted(tuple(r) for r in snap.collect()) == [("s", "a", D(2024, 1, 9)), ("s", "b", D(2024, 1, 7))]
    time.sleep(1.2)
    # An older date for a, a later one for b and a table the snapshot does not know.
    store.commit([("s", "a", D(2024, 1, 3)), ("s", "b", D(2024, 1, 8)), ("t", "c", D(2024, 2, 1))])
    got = sorted(tuple(r) for r in store.read().collect())
    assert got == _fold(store.history().collect())
    assert got == [("s", "a", D(2024, 1, 9)), ("s", "b", D(2024, 1, 8)), ("t", "c", D(2024, 2, 1))]
    assert store.current("s", "a") == D(2024, 1, 9)
    assert store.current("t", "c") == D(2024, 2, 1)
    opened = store.state_rows().inputFiles()
    assert not folded & set(opened)
    assert sum("_snapshots" in f for f in opened) == 1

    time.sleep(1.2)
    store.compact(margin=dt.timedelta(0))
    assert sorted(tuple(r) for r in store.read().collect()) == got
    assert all("_snapshots" in f for f in store.state_rows().inputFiles())


def test_compaction_of_an_empty_store_keeps_it_empty(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"))
    assert store.compact().count() == 0
    assert store.read().count() == 0
    store.commit([("s", "a", D(2024, 1, 5))])
    assert store.current("s", "a") == D(2024, 1, 5)


def test_state_compaction_job_resumes_through_the_snapshot(spark, sf):
    rows = jobs.state_compaction(spark, sf).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.source, row.table_name) == ("ordering", "work_orders")
    assert row.snapshot_date == jobs.STATE_RUN_DATE - dt.timedelta(days=1)
    assert row.last_processed_date == jobs.RUN_DATE - dt.timedelta(days=1)
    assert row.commits >= 2


def test_names_that_spark_would_hide_or_split_keep_their_watermark(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"))
    entries = [("_crm", "_calls", D(2024, 1, 5)), ("a/b", "c d%{x}", D(2024, 1, 6))]
    store.commit(entries)
    assert sorted(tuple(r) for r in store.read().collect()) == entries
    store.compact()
    assert [store.current(s, t) for s, t, _ in entries] == [d for *_, d in entries]


def test_published_documents_start_another_store_and_leave_other_sources_alone(spark, tmp_path):
    root = str(tmp_path / "documents")
    store = StateStore(spark, str(tmp_path / "state"))
    store.commit([("_crm", "calls", D(2024, 1, 5)), ("shop", "orders", D(2024, 2, 1))])
    write_documents(export_documents(store.read()), root)
    assert json.loads((tmp_path / "documents/shop/shop_last_processed_dates.json").read_text()) == {
        "shop": {"orders": {"last_processed_date": "2024-02-01"}}}

    other = StateStore(spark, str(tmp_path / "other"))
    other.commit([("shop", "orders", D(2024, 3, 1))])
    take_over(other, root, ["_crm", "shop", "absent"])
    assert sorted(tuple(r) for r in other.read().collect()) == [("_crm", "calls", D(2024, 1, 5)), ("shop", "orders", D(2024, 3, 1))]
    assert other.history().count() == 2

    write_documents(export_documents(other.read().where("source = 'shop'")), root)
    assert (tmp_path / "documents/_crm/_crm_last_processed_dates.json").exists()
    # A document cut short, made up for this test.
    write_text(spark, f"{root}/shop/shop_last_processed_dates.json", '{"shop": {"orders"')
    with pytest.raises(StateUnreadable):
        take_over(other, root, ["shop"])
