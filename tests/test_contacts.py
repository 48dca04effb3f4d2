"""Journeys, simultaneous calls, lost callers and pseudonyms against plain versions, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import contacts, pseudonyms, sinks
from tidemark.sources.lake import read_lake

START = dt.datetime(2024, 1, 1)


def test_journeys_end_after_a_week_without_contact(spark):
    week = dt.timedelta(days=7)
    times = [START, START + week, START + 2 * week + dt.timedelta(microseconds=1), dt.datetime(1900, 1, 1)]
    rows = [(1, t, "call") for t in times] + [(2, START, "order"), (None, START, "call"), (2, None, "call")]
    found = contacts.journeys(spark.createDataFrame(rows, "who long, t timestamp_ntz, kind string"), "who", "t", "kind",
                              {"call": "calls", "order": "orders"})
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, times[3], times[3], 1, 0), (1, 2, times[0], times[1], 2, 0), (1, 3, times[2], times[2], 1, 0), (2, 1, START, START, 0, 1)]


@pytest.mark.parametrize("range_minutes", [1, 60, 100_000])
def test_peak_load_equals_counting(spark, range_minutes):
    rng = random.Random(4)
    calls = [(rng.choice(["a", None]), START + dt.timedelta(minutes=rng.randrange(3000)), rng.randrange(90)) for _ in range(300)]
    calls = [(q, t, t + dt.timedelta(minutes=n)) for q, t, n in calls] + [("a", None, None), ("b", START, START)]
    want = {}
    for q, t, end in calls:
        if t and end > t:
            load = sum(q2 == q and t2 is not None and t2 <= t < end2 for q2, t2, end2 in calls)
            want[t.date(), q] = max(want.get((t.date(), q), (0, START)), (load, t), key=lambda x: (x[0], START - x[1]))
    found = contacts.peak_load(spark.createDataFrame(calls, "q string, a timestamp_ntz, b timestamp_ntz"), "q", "a", "b", range_minutes)
    assert {(r.call_date, r.queue): (r.peak_calls, r.peak_at) for r in found.collect()} == want


@pytest.mark.parametrize("range_minutes", [1, 1440])
def test_a_caller_is_lost_unless_answered_later_within_a_day(spark, range_minutes):
    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    rows = [(1, "+1 (5)", " Abandoned ", None, START), (2, "1-5", "completed", 9, START + day),  # answered just in time
            (3, "26", "abandoned", None, START), (4, "26", "completed", 9, START + day + tick),  # too late
            (5, "37", "abandoned", 9, START), (6, "37", "completed", 9, START),  # not later
            (7, "48", "abandoned", None, START), (8, "48", "abandoned", 9, START + tick),  # an agent, though abandoned
            (9, "none", "abandoned", None, START), (10, None, "abandoned", None, START), (11, "59", "abandoned", None, None)]
    schema = "call_id long, caller_number string, call_status string, agent_id long, created_at timestamp_ntz"
    calls = spark.createDataFrame(rows, schema).withColumn("dept_id", F.lit(None).cast("int"))
    found = contacts.lost_calls(calls, range_minutes=range_minutes).collect()
    assert sorted((r.call_id, r.phone) for r in found) == [(3, "26"), (5, "37"), (8, "48")]


def test_pseudonyms_link_people_across_tables_and_runs(spark, tmp_path):
    secret, other = b"made up for this test", b"another made-up secret"
    rows = [(1, 7, "+1 55", START), (2, 7, "1-5-5", START), (3, None, "-", START + dt.timedelta(days=1)), (4, 155, None, START)]
    df = spark.createDataFrame(rows, "id long, customer long, phone string, t timestamp_ntz")
    sinks.land_days(df, "t", f"{tmp_path}/lake")
    before = sorted(read_lake(spark, f"{tmp_path}/lake", df.schema).inputFiles())
    replace = {"customer": pseudonyms.Token("customer_token", "customer", F.col("customer")),
               "phone": pseudonyms.Token("phone_token", "caller", contacts.digits("phone"))}
    copy = pseudonyms.copy_lake(spark, f"{tmp_path}/lake", df.schema, f"{tmp_path}/copy", secret, replace, [])
    assert copy.columns == ["id", "customer_token", "phone_token", "t", "extract_year", "extract_month", "extract_date"]
    got = {r.id: r for r in copy.collect()}
    assert got[1].customer_token == got[2].customer_token and got[1].phone_token == got[2].phone_token
    assert got[3].customer_token is None and got[3].phone_token is None and got[4].phone_token is None
    assert got[4].customer_token not in (got[1].phone_token, got[1].customer_token)
    again, foreign = (pseudonyms.pseudonymised(df, s, replace, ["t"]).where("id = 1").first() for s in (secret, other))
    assert again.customer_token == got[1].customer_token != foreign.customer_token
    assert sorted(read_lake(spark, f"{tmp_path}/lake", df.schema).inputFiles()) == before
    with pytest.raises(ValueError, match="no such columns"):
        pseudonyms.pseudonymised(df, secret, replace, ["notes"])
