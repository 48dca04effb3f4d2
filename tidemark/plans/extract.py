"""Incremental extraction: land every finished day of a table and move its watermark.

For one table ``(source, table_name)`` and a ``run_date``:

1. the watermark ``W`` is read from the state store; a table without state is
   seeded at ``date(min(cursor)) - 1`` (or ``historic_date - 1``), and a table
   without any non-null cursor is left unseeded and retried on the next run;
2. the pending days ``W < d < run_date`` are cut into batches, oldest first;
3. each batch is one range scan (cursor mode) or one query per day as written
   (template mode), one partitioned write, one count of the written days and
   one state append. Data is written before state, so a crash between the two
   only repeats an overwrite of the same days.

Only dates and per-day counts reach the driver; rows flow from the source
scan to the Parquet writer on the executors.
"""

from __future__ import annotations

import bisect
import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dates
from tidemark.operators import sinks
from tidemark.operators.rewrites import finish_rewrites
from tidemark.operators.slices import days_slice, with_partition_keys
from tidemark.operators.watermarks import StateStore
from tidemark.sources.config import TableSpec, bind_day, is_day_slice
from tidemark.sources.lake import read_lake, table_path
from tidemark.sources.tables import Tables

MANIFEST_SCHEMA = "source string, table_name string, extract_date date, row_count bigint"


@dataclass
class Batch:
    first: dt.date
    last: dt.date
    counts: dict = field(default_factory=dict)
    columns: list = field(default_factory=list)

    @property
    def row_count(self) -> int:
        return int(sum(self.counts.values()))


@dataclass
class TableRun:
    """What one extract of one table did."""

    source: str
    table_name: str
    lake: str
    watermark_before: dt.date | None = None
    watermark_after: dt.date | None = None
    batches: list = field(default_factory=list)
    error: BaseException | None = None


class ExtractFailed(RuntimeError):
    """Raised after every other table finished; carries the runs of all tables."""

    def __init__(self, runs: list[TableRun]):
        self.runs = runs
        failed = [f"{r.source}.{r.table_name}: {r.error!r}" for r in runs if r.error is not None]
        super().__init__("extract failed for " + "; ".join(failed))


@dataclass
class Lakehouse:
    """Folders of one deployment: ``<root>/data``, ``<root>/state``, ``<root>/quarantine``."""

    root: str

    @property
    def data_root(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    @property
    def state_root(self) -> str:
        return f"{self.root.rstrip('/')}/state"

    @property
    def quarantine_root(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    def lake(self, source: str, table_name: str) -> str:
        return table_path(self.data_root, source, table_name)

    def state(self, spark: SparkSession) -> StateStore:
        return StateStore(spark, self.state_root)


def seed_date(spec: TableSpec, tables: Tables, use_historic: bool = False) -> dt.date | None:
    """The watermark of a table that has none: earliest cursor date minus one day.

    With ``use_historic`` the source's configured ``historic_date`` minus one
    day is used instead. The minimum runs as the configured ``min_date_query``
    when there is one (so a database computes it), else as a global ``min``
    aggregate over the relation. Returns None for a table without cursors.
    Raises if the configuration names neither a query nor a cursor to find it by.
    """
    if use_historic and spec.historic_date is not None:
        return dates.as_date(spec.historic_date) - dt.timedelta(days=1)
    if spec.min_date_query:
        row = tables.sql(spec.min_date_query).first()
        value = None if row is None else row[0]
    elif spec.relation is None or spec.cursor is None:
        raise ValueError(f"{spec.source}.{spec.table_name} has no watermark, and its day query bounds no column by "
                         "'{read_data_of_date}' to start from: add a min_date_query")
    else:
        value = tables.min_cursor(spec.relation, spec.cursor)
    if value is None:
        return None
    return dates.as_date(value) - dt.timedelta(days=1)


def plan_batches(watermark: dt.date, run_date: dt.date, batch_days: int | None) -> list[Batch]:
    first = watermark + dt.timedelta(days=1)
    last = run_date - dt.timedelta(days=1)
    if first > last:
        return []
    if not batch_days:
        return [Batch(first, last)]
    out = []
    start = first
    while start <= last:
        end = min(start + dt.timedelta(days=batch_days - 1), last)
        out.append(Batch(start, end))
        start = end + dt.timedelta(days=1)
    return out


def batch_rows(spec: TableSpec, tables: Tables, batch: Batch, template: bool,
               drop_last_second: bool) -> DataFrame:
    """The rows of one batch with partition columns attached."""
    if template:
        parts = []
        for day in dates.day_range(batch.first, batch.last):
            result = tables.sql(bind_day(spec.data_query, day))
            sinks.check_payload(result)
            parts.append(result.withColumn("extract_date", F.lit(day)))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return with_partition_keys(rows, "extract_date")
    source = tables.scan(spec.relation, spec.cursor, batch.first, batch.last)
    sinks.check_payload(source)
    rows = days_slice(source, spec.cursor, batch.first, batch.last, drop_last_second)
    return with_partition_keys(rows, spec.cursor)


def day_counts(spark: SparkSession, lake: str, first: dt.date, last: dt.date) -> dict:
    """Rows per day as written, read from the lake's own files for the range."""
    try:
        rows = (read_lake(spark, lake, first=first, last=last, merge_schema=False)
                .groupBy("extract_date").count().collect())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return {}
        raise
    return {dates.as_date(r[0]): int(r[1]) for r in rows}


def land_batch(spark: SparkSession, spec: TableSpec, tables: Tables, lake: str, batch: Batch,
               template: bool = False, drop_last_second: bool = False,
               present: list[dt.date] | None = None, rebalance: bool = True) -> Batch:
    """Write one batch of days (replacing them) and record the rows each day got.

    ``present`` lists the lake's existing days when the caller knows them.
    ``rebalance=False`` skips the shuffle before the write, for sources whose
    splits already follow the cursor (each task then touches few days).
    """
    rows = batch_rows(spec, tables, batch, template, drop_last_second)
    batch.columns = [c for c in rows.columns if c not in dates.PARTITION_COLUMNS]
    sinks.write_days(rows, lake, days=(batch.first, batch.last), present=present, rebalance=rebalance)
    batch.counts = day_counts(spark, lake, batch.first, batch.last)
    return batch


def days_with_rows(spec: TableSpec, tables: Tables, first: dt.date, last: dt.date) -> list[dt.date]:
    """Sorted distinct cursor days in a range: a scan of the cursor column only."""
    source = tables.scan(spec.relation, spec.cursor, first, last)
    rows = (days_slice(source.select(spec.cursor), spec.cursor, first, last)
            .select(F.to_date(spec.cursor).alias("d")).distinct().collect())
    return sorted(dates.as_date(r[0]) for r in rows)


def lake_days(spark: SparkSession, lake: str, first: dt.date, last: dt.date) -> list[dt.date]:
    """Sorted day partitions present in a lake within a range (partition values only)."""
    try:
        rows = (spark.read.option("basePath", lake).parquet(lake)
                .where((F.col("extract_date") >= F.lit(first)) & (F.col("extract_date") <= F.lit(last)))
                .select("extract_date").distinct().collect())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise
    return sorted(dates.as_date(r[0]) for r in rows)


def _any_between(sorted_days: list[dt.date], first: dt.date, last: dt.date) -> bool:
    i = bisect.bisect_left(sorted_days, first)
    return i < len(sorted_days) and sorted_days[i] <= last


def incremental_extract(spark: SparkSession, spec: TableSpec, tables: Tables, house: Lakehouse,
                        run_date, *, batch_days: int | None = None, template: bool = False,
                        drop_last_second: bool = False, use_historic: bool = False,
                        stop_after_batches: int | None = None, rebalance: bool = True) -> TableRun:
    """Land every finished day after the table's watermark and advance it batch by batch.

    Raises on read or write failure; the watermark then stays at the last
    committed batch. A run with nothing pending reads and writes nothing.
    ``stop_after_batches`` ends the run early (the rest waits for the next run).

    A configured query that does more than slice the table by day is run as
    written, once for every pending day, in batches of 31 days: it may return
    rows also for a day without source rows. ``template`` runs any query so.

    When the range is cut into several cursor-mode batches, one scan of the
    cursor column first finds the days that hold rows. Batches without rows
    then cost no scan or write: stale partitions they cover are cleared. Every
    batch is committed as its own row. Those of a stretch of empty batches are
    written together, before the next batch that lands rows, since nothing is
    done between them that a restart would repeat.
    """
    run_date = dates.as_date(run_date)
    state = house.state(spark)
    lake = house.lake(spec.source, spec.table_name)
    run = TableRun(spec.source, spec.table_name, lake)
    watermark = state.current(spec.source, spec.table_name)
    run.watermark_before = watermark
    if watermark is None:
        watermark = seed_date(spec, tables, use_historic)
        if watermark is None:
            return run
    own_query = spec.data_query is not None and not is_day_slice(spec.data_query)
    template = template or own_query
    if template and batch_days is None:
        batch_days = 31
    batches = plan_batches(watermark, run_date, batch_days)
    if stop_after_batches is not None:
        batches = batches[:stop_after_batches]
    if not batches:
        run.watermark_after = run.watermark_before
        return run
    finish_rewrites(spark, lake)
    present = lake_days(spark, lake, batches[0].first, batches[-1].last)
    data_days = None
    if len(batches) > 1 and not template:
        data_days = days_with_rows(spec, tables, batches[0].first, batches[-1].last)
    finished = []
    for batch in batches:
        if data_days is None or _any_between(data_days, batch.first, batch.last):
            if finished:
                state.commit_days(spec.source, spec.table_name, finished)
            land_batch(spark, spec, tables, lake, batch, template, drop_last_second, present, rebalance)
            state.commit_days(spec.source, spec.table_name, [batch.last])
            finished = []
        else:
            if _any_between(present, batch.first, batch.last):
                stale = [d for d in present if batch.first <= d <= batch.last]
                sinks.clear_days(tables.scan(spec.relation, spec.cursor, batch.first, batch.last),
                                 lake, stale)
            finished.append(batch.last)
        run.batches.append(batch)
        run.watermark_after = batch.last
    if finished:
        state.commit_days(spec.source, spec.table_name, finished)
    if run.watermark_after is None:
        run.watermark_after = run.watermark_before
    return run


def manifest(spark: SparkSession, runs: list[TableRun]) -> DataFrame:
    """One row per landed day of every run: source, table_name, extract_date, row_count.

    Days without rows are included with 0. The calendar is expanded by Spark
    from each batch's bounds; only the days that got rows carry driver-side
    counts.
    """
    ranges = [(r.source, r.table_name, b.first, b.last) for r in runs for b in r.batches]
    counts = [(r.source, r.table_name, d, n) for r in runs for b in r.batches for d, n in b.counts.items()]
    if not ranges:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    days = spark.createDataFrame(ranges, "source string, table_name string, first date, last date").select(
        "source", "table_name", F.explode(F.sequence("first", "last")).alias("extract_date"))
    got = spark.createDataFrame(counts, "source string, table_name string, extract_date date, n bigint")
    return days.join(got, ["source", "table_name", "extract_date"], "left").select(
        "source", "table_name", "extract_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"))


def extract_many(spark: SparkSession, specs: list[TableSpec], tables_for, house: Lakehouse, run_date,
                 *, parallelism: int | None = None, raise_errors: bool = True, **options) -> list[TableRun]:
    """Run ``incremental_extract`` for many tables, several at a time.

    ``tables_for(spec)`` returns the provider of a table; by default up to
    eight tables run at once, each as its own Spark jobs. A failing table does
    not stop the others; after all finish, ``ExtractFailed`` is raised (when
    ``raise_errors``) and the failed table's watermark stays where it was.
    """
    def one(spec):
        try:
            return incremental_extract(spark, spec, tables_for(spec), house, run_date, **options)
        except Exception as err:
            return TableRun(spec.source, spec.table_name, house.lake(spec.source, spec.table_name),
                            error=err)

    workers = parallelism or min(8, len(specs))
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        runs = list(pool.map(one, specs))
    if raise_errors and any(r.error is not None for r in runs):
        raise ExtractFailed(runs)
    return runs


def replay_days(spark: SparkSession, spec: TableSpec, tables: Tables, lake: str, days,
                template: bool = False, drop_last_second: bool = False) -> dict:
    """Re-extract the given finished days and replace exactly those partitions.

    Each stretch of consecutive days is one range scan, so days far apart do not
    read what lies between. A day whose new result is empty is cleared. The
    watermark is not touched.
    Returns the rows each replayed day now holds.
    """
    wanted = sorted({dates.as_date(d) for d in days})
    if not wanted:
        return {}
    finish_rewrites(spark, lake)
    if template:
        parts = [tables.sql(bind_day(spec.data_query, d)).withColumn("extract_date", F.lit(d)) for d in wanted]
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        sinks.replace_days(rows, "extract_date", lake, wanted)
    else:
        parts = [days_slice(tables.scan(spec.relation, spec.cursor, first, last), spec.cursor, first, last, drop_last_second)
                 for first, last in dates.stretches(wanted)]
        sinks.replace_days(reduce(DataFrame.unionByName, parts), spec.cursor, lake, wanted)
    counts = day_counts(spark, lake, wanted[0], wanted[-1])
    return {d: counts.get(d, 0) for d in wanted}


def backfill_report(spark: SparkSession, run: TableRun) -> DataFrame:
    """One row per committed batch: batch_no, first_day, last_day, row_count, watermark_after."""
    rows = [(i + 1, b.first, b.last, b.row_count, b.last) for i, b in enumerate(run.batches)]
    return spark.createDataFrame(
        rows, "batch_no int, first_day date, last_day date, row_count bigint, watermark_after date")


def late_days(df: DataFrame, cursor: str, arrived: str, load_hour: int, first, last) -> DataFrame:
    """Days in a range holding a row that arrived after that day's daily run (``d + 1 day + load_hour``)."""
    lo, hi = dates.as_date(first), dates.as_date(last)
    run_at = F.to_timestamp_ntz(F.date_add(F.to_date(cursor), 1)) + F.make_interval(hours=F.lit(load_hour))
    return (days_slice(df, cursor, lo, hi).where(F.col(arrived) >= run_at)
            .select(F.to_date(cursor).alias("extract_date")).distinct())


def recover_late_days(spark: SparkSession, spec: TableSpec, tables: Tables, lake: str, arrived: str,
                      load_hour: int, first, last) -> DataFrame:
    """Replay exactly the days whose lake copy missed late rows; the watermark is untouched.

    Output: extract_date, rows_before (lake rows before the replay),
    rows_after (rows the day holds after it).
    """
    source = tables.table(spec.relation)
    days = sorted(dates.as_date(r[0]) for r in
                  late_days(source, spec.cursor, arrived, load_hour, first, last).collect())
    schema = "extract_date date, rows_before bigint, rows_after bigint"
    if not days:
        return spark.createDataFrame([], schema)
    before = day_counts(spark, lake, days[0], days[-1])
    after = replay_days(spark, spec, tables, lake, days)
    return spark.createDataFrame([(d, before.get(d, 0), after.get(d, 0)) for d in days], schema)
