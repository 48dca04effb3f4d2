"""Properties of day slicing and extraction over generated cursors."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import slices
from tidemark.plans import extract
from tidemark.sources.config import TableSpec
from tidemark.sources.lake import read_lake, workspace
from tidemark.sources.tables import FrameTables

START = dt.datetime(2024, 2, 25)
cursors = st.lists(
    st.one_of(st.none(), st.integers(min_value=0, max_value=8 * 86_400_000_000 - 1).map(
        lambda us: START + dt.timedelta(microseconds=us))),
    min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=cursors)
def test_day_slices_are_disjoint_and_cover(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, c timestamp_ntz")
    seen = []
    for k in range(8):
        day = START.date() + dt.timedelta(days=k)
        ids = [r.id for r in slices.day_slice(df, "c", day).collect()]
        assert all(values[i] is not None and values[i].date() == day for i in ids)
        seen.extend(ids)
    assert sorted(seen) == [i for i, v in enumerate(values) if v is not None]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=cursors, split=st.integers(min_value=1, max_value=7))
def test_split_runs_equal_one_run(spark, values, split):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, c timestamp_ntz")
    tables = FrameTables(spark, {"t": df})
    spec = TableSpec("s", "t", "t", "c")
    end = START.date() + dt.timedelta(days=8)
    one = extract.Lakehouse(workspace(spark, "prop-one"))
    extract.incremental_extract(spark, spec, tables, one, end)
    two = extract.Lakehouse(workspace(spark, "prop-two"))
    extract.incremental_extract(spark, spec, tables, two, START.date() + dt.timedelta(days=split))
    extract.incremental_extract(spark, spec, tables, two, end)
    extract.incremental_extract(spark, spec, tables, two, end)
    a = sorted(r.id for r in read_lake(spark, one.lake("s", "t"), schema=df.schema).collect())
    b = sorted(r.id for r in read_lake(spark, two.lake("s", "t"), schema=df.schema).collect())
    assert a == b == sorted(i for i, v in enumerate(values) if v is not None and v.date() < end)
