"""Ready-to-run jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder that holds the source tables
as ``<name>.parquet`` (the operational tables of the contact-centre business:
``call_logs``, ``work_orders``, ``order_status``, ``case_updates``,
``departments``, the ``source_configs`` documents and the saved
``watermark_docs``), runs one piece of the ingestion or audit work, and
returns its result as a DataFrame.

The business half-year ends on 2024-06-30, so the daily run that lands it
runs on ``RUN_DATE`` 2024-07-01; jobs that look at the state mid-way use
``STATE_RUN_DATE`` 2024-03-20. Jobs that land data write into a fresh folder
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit, contacts, drift, history, sinks, slices, watermarks
from tidemark.plans import extract
from tidemark.sources import config as cfg
from tidemark.sources import jdbc, ranges
from tidemark.sources.lake import read_lake, workspace
from tidemark.sources.tables import FolderTables

RUN_DATE = dt.date(2024, 7, 1)
STATE_RUN_DATE = dt.date(2024, 3, 20)
ACTIVE_CONFIG = "prod_active"
LEGACY_CONFIG = "prod_legacy"

# Cursor of each operational table, as the active config's day queries bound them.
CURSORS = {
    "call_logs": "updated_at",
    "work_orders": "created_at",
    "order_status": "updated_at",
    "case_updates": "updated_at",
    "departments": "updated_at",
}
# Source database of each operational table in the active config.
SOURCES = {
    "call_logs": "telephony",
    "work_orders": "ordering",
    "order_status": "ordering",
    "case_updates": "backoffice",
    "departments": "backoffice",
}
GROWING_TABLES = ("call_logs", "work_orders", "order_status", "case_updates")

CALL_COLUMNS_ORDER = ["call_id", "revision", "synced_at"]


def _tables(spark: SparkSession, tables_dir: str) -> FolderTables:
    return FolderTables(spark, tables_dir)


def _named(t: FolderTables, names=GROWING_TABLES) -> dict:
    return {n: (t.table(n), CURSORS[n]) for n in names}


def table_spec(name: str, source: str | None = None) -> cfg.TableSpec:
    return cfg.TableSpec(source or SOURCES[name], name, relation=name, cursor=CURSORS[name])


def config_specs(spark: SparkSession, tables_dir: str, config_name: str = ACTIVE_CONFIG) -> list[cfg.TableSpec]:
    return cfg.load_tables(_tables(spark, tables_dir).table("source_configs"), config_name)


def cursor_mode(spec: cfg.TableSpec) -> cfg.TableSpec:
    """The spec without a day query that only slices the table, so it is extracted as one range scan."""
    if spec.data_query is not None and not cfg.is_day_slice(spec.data_query):
        return spec
    return cfg.TableSpec(spec.source, spec.table_name, spec.relation, spec.cursor, None,
                         spec.min_date_query, spec.historic_date, spec.database_type)


# ---------------------------------------------------------------- extracts

def events_incremental_extract(spark: SparkSession, tables_dir: str, run_date=dt.date(2024, 1, 30)) -> DataFrame:
    """Land every finished day of the shared ``events`` table (cursor ``ts``) and report rows per day."""
    house = extract.Lakehouse(workspace(spark, "events"))
    spec = cfg.TableSpec("app", "events", relation="events", cursor="ts")
    run = extract.incremental_extract(spark, spec, _tables(spark, tables_dir), house, run_date)
    return extract.manifest(spark, [run])


def call_logs_incremental_extract(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """First run of ``telephony.call_logs``: seed from the earliest cursor, land every finished day."""
    house = extract.Lakehouse(workspace(spark, "call-logs"))
    run = extract.incremental_extract(spark, table_spec("call_logs"), _tables(spark, tables_dir), house, run_date)
    return extract.manifest(spark, [run])


def multi_table_extract(spark: SparkSession, tables_dir: str, run_date=RUN_DATE,
                        config_name: str = ACTIVE_CONFIG) -> DataFrame:
    """Every table of every source in a config, each with its own cursor and watermark; one manifest."""
    tables = _tables(spark, tables_dir)
    specs = [cursor_mode(s) for s in cfg.load_tables(tables.table("source_configs"), config_name)]
    house = extract.Lakehouse(workspace(spark, "multi"))
    runs = extract.extract_many(spark, specs, lambda s: tables, house, run_date)
    return extract.manifest(spark, runs)


def historic_backfill(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Legacy config: start every table at its source's ``historic_date`` and land all finished days."""
    tables = _tables(spark, tables_dir)
    specs = [cursor_mode(s) for s in cfg.load_tables(tables.table("source_configs"), LEGACY_CONFIG)]
    house = extract.Lakehouse(workspace(spark, "historic"))
    runs = extract.extract_many(spark, specs, lambda s: tables, house, run_date, use_historic=True)
    return extract.manifest(spark, runs)


def backfill_in_batches(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, batch_days: int = 31) -> DataFrame:
    """Backfill ``work_orders`` in batches of at most ``batch_days`` days, committing after each."""
    house = extract.Lakehouse(workspace(spark, "batches"))
    run = extract.incremental_extract(spark, table_spec("work_orders"), _tables(spark, tables_dir), house,
                                      run_date, batch_days=batch_days)
    return extract.backfill_report(spark, run)


def concurrent_table_loads(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Load ``work_orders`` and ``order_status`` of one source at once; return the state afterwards."""
    house = extract.Lakehouse(workspace(spark, "concurrent"))
    tables = _tables(spark, tables_dir)
    specs = [table_spec("work_orders"), table_spec("order_status")]
    extract.extract_many(spark, specs, lambda s: tables, house, run_date, parallelism=2)
    return house.state(spark).read()


# ---------------------------------------------------------------- sinks and lakes

def daily_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``case_updates`` into day partitions and read the folder back."""
    df = _tables(spark, tables_dir).table("case_updates")
    lake = workspace(spark, "sink") + "/case_updates"
    sinks.land_days(df, "updated_at", lake)
    return read_lake(spark, lake, schema=df.schema)


def typed_roundtrip_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land ``work_orders`` (decimals, Unicode, nulls) through the sink and read it back unchanged."""
    df = _tables(spark, tables_dir).table("work_orders")
    lake = workspace(spark, "typed") + "/work_orders"
    sinks.land_days(df, "created_at", lake)
    return read_lake(spark, lake, schema=df.schema)


def lake_read_back(spark: SparkSession, tables_dir: str, first=dt.date(2024, 5, 1),
                   last=dt.date(2024, 5, 31)) -> DataFrame:
    """Land ``order_status`` and read back only May 2024, pruned by partition."""
    df = _tables(spark, tables_dir).table("order_status")
    lake = workspace(spark, "readback") + "/order_status"
    sinks.land_days(df, "updated_at", lake)
    return read_lake(spark, lake, schema=df.schema, first=first, last=last)


def _call_log_lake(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    df = _tables(spark, tables_dir).table("call_logs")
    lake = workspace(spark, "calls") + "/call_logs"
    sinks.land_days(df, "updated_at", lake)
    return df, read_lake(spark, lake, schema=df.schema)


def lake_current_snapshot(spark: SparkSession, tables_dir: str,
                          as_of=dt.datetime(2024, 4, 1)) -> DataFrame:
    """From the change-capture lake of ``call_logs``, each call's latest revision as of an instant."""
    src, lake = _call_log_lake(spark, tables_dir)
    payload = lake.where(F.col("extract_date") <= F.lit(as_of.date())).select(*src.columns)
    return history.state_as_of(payload, "call_id", "revision", "updated_at", as_of)


def current_state_upsert(spark: SparkSession, tables_dir: str, as_of=dt.datetime(2024, 4, 1),
                         first=dt.date(2024, 4, 1), last=dt.date(2024, 4, 7)) -> DataFrame:
    """Merge a week of landed ``call_logs`` slices into the current-state table by ``call_id``."""
    src, lake = _call_log_lake(spark, tables_dir)
    payload = lake.where(F.col("extract_date") <= F.lit(max(as_of.date(), last))).select(*src.columns)
    current_path = workspace(spark, "current") + "/call_logs_current"
    history.state_as_of(payload, "call_id", "revision", "updated_at", as_of).write.parquet(current_path + "/v0")
    current = spark.read.parquet(current_path + "/v0")
    changes = lake.where((F.col("extract_date") >= F.lit(first)) & (F.col("extract_date") <= F.lit(last)))
    merged = history.merge_latest(current, changes.select(*src.columns), "call_id", "revision")
    merged.write.parquet(current_path + "/v1")
    return spark.read.parquet(current_path + "/v1")


# ---------------------------------------------------------------- slices

def call_logs_day_slice(spark: SparkSession, tables_dir: str, day=dt.date(2024, 2, 29)) -> DataFrame:
    """All ``call_logs`` rows whose ``updated_at`` falls on one day."""
    return slices.day_slice(_tables(spark, tables_dir).table("call_logs"), "updated_at", day)


def call_logs_legacy_day_slice(spark: SparkSession, tables_dir: str, day=dt.date(2024, 2, 29)) -> DataFrame:
    """The legacy slice of one day that stops at 23:59:59, for comparison with old output."""
    return slices.day_slice(_tables(spark, tables_dir).table("call_logs"), "updated_at", day,
                            drop_last_second=True)


def order_status_since_watermark(spark: SparkSession, tables_dir: str, watermark=dt.date(2024, 2, 9),
                                 run_date=dt.date(2024, 2, 20)) -> DataFrame:
    """``order_status`` rows of the finished days after a watermark, holding back the run date."""
    return slices.rows_since_watermark(_tables(spark, tables_dir).table("order_status"), "updated_at",
                                       watermark, run_date)


def call_logs_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, month name and legacy object key of every day present in ``call_logs``."""
    return slices.partition_keys(_tables(spark, tables_dir).table("call_logs"), "updated_at",
                                 "telephony", "call_logs")


def work_orders_day_counts(spark: SparkSession, tables_dir: str, first=dt.date(2024, 4, 1),
                           last=dt.date(2024, 4, 30)) -> DataFrame:
    """Rows of ``work_orders`` per day of April 2024, days without orders included."""
    return audit.slice_row_counts(_tables(spark, tables_dir).table("work_orders"), "created_at", first, last)


def call_logs_day_preview(spark: SparkSession, tables_dir: str, day=dt.date(2024, 3, 5)) -> DataFrame:
    """The first 20 ``call_logs`` rows of one day by call, revision and sync time."""
    return audit.slice_preview(_tables(spark, tables_dir).table("call_logs"), "updated_at", day,
                               CALL_COLUMNS_ORDER)


def min_cursor_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest cursor date of every table of the active config."""
    t = _tables(spark, tables_dir)
    specs = cfg.load_tables(t.table("source_configs"), ACTIVE_CONFIG)
    return watermarks.min_cursor_dates([(s, t.table(s.relation)) for s in specs])


def watermark_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds of every active-config table without state: earliest cursor date minus one day."""
    return watermarks.bootstrap(min_cursor_date(spark, tables_dir))


def _current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarks.current_from_documents(_tables(spark, tables_dir).table("watermark_docs"))


def pending_days(spark: SparkSession, tables_dir: str, run_date=STATE_RUN_DATE) -> DataFrame:
    """Every day each table still has to load before the run date, from the saved state."""
    return slices.pending_days(_current_state(spark, tables_dir), run_date)


def backlog_report(spark: SparkSession, tables_dir: str, run_date=STATE_RUN_DATE) -> DataFrame:
    """Per table: how many days remain to load, and the first and last of them."""
    return slices.backlog(_current_state(spark, tables_dir), run_date)


# ---------------------------------------------------------------- state documents

def watermark_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved version of the watermark documents as rows; broken versions quarantined."""
    return watermarks.import_documents(_tables(spark, tables_dir).table("watermark_docs"))


def watermark_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current watermark of every table from the latest document version per key."""
    return _current_state(spark, tables_dir)


def watermark_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current state as one JSON document per source and read the documents back."""
    docs = watermarks.export_documents(_current_state(spark, tables_dir))
    root = workspace(spark, "state-docs")
    watermarks.write_documents(docs, root)
    return watermarks.read_documents(spark, root, [r[0] for r in docs.select("source").collect()])


def _legacy_tables(spark: SparkSession, tables_dir: str) -> tuple[FolderTables, list[cfg.TableSpec]]:
    t = _tables(spark, tables_dir)
    return t, cfg.load_tables(t.table("source_configs"), LEGACY_CONFIG)


def watermark_register_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed legacy-config tables missing from the current state; keep every existing entry."""
    t, specs = _legacy_tables(spark, tables_dir)
    state = _current_state(spark, tables_dir)
    configured = spark.createDataFrame([s.key for s in specs], "source string, table_name string")
    missing = {(r[0], r[1]) for r in watermarks.missing_tables(configured, state).collect()}
    todo = [s for s in specs if s.key in missing]
    if not todo:
        return state
    seeds = watermarks.bootstrap(watermarks.min_cursor_dates([(s, t.table(s.relation)) for s in todo]))
    return watermarks.register_new(state, seeds)


def watermark_seed_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start legacy-config tables without state from their source's ``historic_date`` minus one day."""
    _, specs = _legacy_tables(spark, tables_dir)
    configured = spark.createDataFrame([(s.source, s.table_name, s.historic_date) for s in specs],
                                       "source string, table_name string, historic_date date")
    return watermarks.seed_fixed(_current_state(spark, tables_dir), configured)


# ---------------------------------------------------------------- config and sources

def config_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every config document as one row per configured table, invalid ones flagged."""
    return cfg.parse_configs(_tables(spark, tables_dir).table("source_configs"))


def connection_options(spark: SparkSession, tables_dir: str, day=dt.date(2024, 2, 29)) -> DataFrame:
    """JDBC URL, driver class and day literal of each source of the active config (no secrets)."""
    return configured_connections(spark, _tables(spark, tables_dir).table("source_configs"), ACTIVE_CONFIG, day)


def configured_connections(spark: SparkSession, configs: DataFrame, config_name: str, day: dt.date) -> DataFrame:
    """The connection of each source of a config document; a source of an unknown dialect raises, by name."""
    for source, _, database_type in cfg.invalid_entries(configs, config_name):
        if database_type not in cfg.KNOWN_DIALECTS:
            raise jdbc.UnknownDialectError(f"source {source!r} has the unknown database_type {database_type!r}")
    return jdbc.connection_table(spark, cfg.load_sources(configs, config_name), day)


CALL_TEMPLATE = ("SELECT * FROM call_logs WHERE call_status = 'completed' AND updated_at >= "
                 "'{read_data_of_date} 00:00:00' AND updated_at < '{read_data_of_date} 23:59:59'")


def templated_day_query(spark: SparkSession, tables_dir: str, template: str = CALL_TEMPLATE,
                        days=(dt.date(2024, 2, 10), dt.date(2024, 2, 11), dt.date(2024, 2, 12))) -> DataFrame:
    """Bind each day into a day query template, run it as written and tag rows with the day."""
    t = _tables(spark, tables_dir)
    parts = [t.sql(cfg.bind_day(template, d)).withColumn("extract_date", F.lit(d)) for d in days]
    return audit.union_all(parts)


# ---------------------------------------------------------------- audits

def approx_distinct_callers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct caller numbers per day of ``call_logs``."""
    df = _tables(spark, tables_dir).table("call_logs")
    return audit.approx_distinct_per_day(df, "updated_at", "caller_number").withColumnRenamed(
        "approx", "approx_callers")


def approx_sync_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: median, 95th and 99th percentile of the delay from cursor to arrival."""
    return audit.lag_quantiles(_tables(spark, tables_dir).table("call_logs"), "updated_at", "synced_at")


def attribute_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day carrying each top-level key of the ``attributes`` JSON."""
    return audit.json_key_profile(_tables(spark, tables_dir).table("call_logs"), "updated_at", "attributes")


def _growing_counts(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audit.daily_counts(_named(t), dt.date(2024, 1, 1), run_date - dt.timedelta(days=1))


def daily_volume_forecast(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Next week's expected rows per table and day, from weekday history with a trend."""
    return audit.volume_forecast(_growing_counts(spark, tables_dir, run_date), run_date)


def volume_anomaly_flags(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Every day of each table with its weekday baseline and a low/high/normal flag."""
    return audit.volume_anomalies(_growing_counts(spark, tables_dir, run_date))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land ``call_logs`` and compare the column sets and types of its day files."""
    df = _tables(spark, tables_dir).table("call_logs")
    lake = workspace(spark, "drift") + "/call_logs"
    sinks.land_days(df, "updated_at", lake)
    return drift.drift_report(drift.file_schemas(spark, lake))


def late_arrivals(spark: SparkSession, tables_dir: str, load_hour: int = 9) -> DataFrame:
    """``call_logs`` rows that reached the source after the daily run had loaded their day."""
    return audit.late_rows(_tables(spark, tables_dir).table("call_logs"), "updated_at", "synced_at",
                           load_hour, ["call_id", "revision"])


def null_cursor_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a null cursor, written to a quarantine table apart from the lake and read back."""
    t = _tables(spark, tables_dir)
    named = {n: (SOURCES[n], t.table(n), CURSORS[n]) for n in GROWING_TABLES}
    path = workspace(spark, "quarantine") + "/null_cursor"
    rows = audit.null_cursor_rows(named)
    rows.write.partitionBy("source", "table_name").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select("source", "table_name", "row_key", "row_json")


def last_second_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and day in the last second before midnight, which the legacy bound lost."""
    return audit.last_second_loss(_named(_tables(spark, tables_dir)))


def empty_days_report(spark: SparkSession, tables_dir: str, first=dt.date(2024, 1, 1),
                      last=dt.date(2024, 6, 30)) -> DataFrame:
    """Days of the loaded range on which a table has no rows."""
    return audit.empty_days(_named(_tables(spark, tables_dir)), first, last)


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra copies of exactly repeated rows per table and cursor day."""
    return audit.duplicate_rows(_named(_tables(spark, tables_dir), ("call_logs", "order_status", "case_updates")))


def out_of_range_cursors(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Cursor values before 2000 or after the run date, such as placeholders and bad clocks."""
    return audit.out_of_range_cursors(_named(_tables(spark, tables_dir)), run_date)


def freshness_report(spark: SparkSession, tables_dir: str, run_date=STATE_RUN_DATE) -> DataFrame:
    """Per state entry of the configured sources: watermark lag and newest cursor before the run date."""
    t = _tables(spark, tables_dir)
    specs = cfg.load_tables(t.table("source_configs"), ACTIVE_CONFIG)
    state = _current_state(spark, tables_dir).where(F.col("source").isin(sorted({s.source for s in specs})))
    maxes = audit.max_cursor_before({s.key: (t.table(s.relation), s.cursor) for s in specs}, run_date)
    return audit.freshness(state, maxes, run_date)


def orphan_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department ids in ``call_logs`` and ``case_updates`` that match no department."""
    t = _tables(spark, tables_dir)
    return audit.orphan_references({"call_logs": t.table("call_logs"), "case_updates": t.table("case_updates")},
                                   t.table("departments"), "dept_id")


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every order status change, until the order's next change."""
    df = _tables(spark, tables_dir).table("order_status")
    return history.validity_intervals(df, "order_id", "status_seq", "updated_at", "order_status")


def soft_delete_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose latest update marks them deleted, with when and in which department."""
    df = _tables(spark, tables_dir).table("case_updates")
    out = history.latest_flagged(df, "case_id", "update_seq", "is_deleted", ["updated_at", "dept_id"])
    return out.select("case_id", F.col("updated_at").alias("deleted_at"), "dept_id")


def day_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cursor day of each table and each day's share of the table."""
    return audit.day_size_profile(_named(_tables(spark, tables_dir)))


def top_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three heaviest caller numbers of each day."""
    return audit.top_keys_per_day(_tables(spark, tables_dir).table("call_logs"), "updated_at", "caller_number")


def missed_versions_audit(spark: SparkSession, tables_dir: str, load_hour: int = 9) -> DataFrame:
    """Call revisions a daily snapshot extract never landed, superseded or not yet visible."""
    df = _tables(spark, tables_dir).table("call_logs")
    return history.missed_versions(df, "call_id", "revision", "updated_at", "synced_at", load_hour)


def lake_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land ``call_logs`` by day and report each day's files, bytes and rows."""
    df = _tables(spark, tables_dir).table("call_logs")
    lake = workspace(spark, "files") + "/call_logs"
    sinks.land_days(df, "updated_at", lake)
    return audit.lake_file_profile(spark, lake)


def watermark_history(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, batch_days: int = 31) -> DataFrame:
    """Backfill ``work_orders`` in batches and list every watermark commit it made, oldest first."""
    house = extract.Lakehouse(workspace(spark, "history"))
    extract.incremental_extract(spark, table_spec("work_orders"), _tables(spark, tables_dir), house,
                                run_date, batch_days=batch_days)
    return (house.state(spark).history()
            .select("source", "table_name", "last_processed_date", "committed_at")
            .orderBy("committed_at", "last_processed_date"))


def state_compaction(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, batch_days: int = 31,
                     compact_on=STATE_RUN_DATE) -> DataFrame:
    """Compact the watermark state mid-backfill and check the resumed state reads through it.

    ``work_orders`` is backfilled in batches up to ``compact_on``, its commits
    are folded into a snapshot, and the backfill resumes to ``run_date``.
    Output, one row per table: source, table_name, last_processed_date (read
    through the snapshot and the commits after it), snapshot_date (the date
    the snapshot holds) and commits (every commit the runs wrote).
    """
    house = extract.Lakehouse(workspace(spark, "compaction"))
    spec, tables = table_spec("work_orders"), _tables(spark, tables_dir)
    extract.incremental_extract(spark, spec, tables, house, compact_on, batch_days=batch_days)
    state = house.state(spark)
    snapshot = state.compact().withColumnRenamed("last_processed_date", "snapshot_date")
    extract.incremental_extract(spark, spec, tables, house, run_date, batch_days=batch_days)
    commits = state.history().groupBy(*watermarks.KEYS).agg(F.count(F.lit(1)).alias("commits"))
    return (state.read().join(snapshot, watermarks.KEYS, "left").join(commits, watermarks.KEYS, "left")
            .select(*watermarks.KEYS, "last_processed_date", "snapshot_date", "commits"))


def balanced_source_read(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, most_ranges: int = 64) -> DataFrame:
    """Read the whole ``call_logs`` backlog in ranges of similar row count; report each range and the rows read for it."""
    calls = _tables(spark, tables_dir).table("call_logs")
    found = ranges.balanced_ranges(calls, "updated_at", dt.datetime.combine(run_date, dt.time()), most_ranges)
    bounds = spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(found, 1)],
                                   "range_no int, lower_bound timestamp_ntz, upper_bound timestamp_ntz")
    read = ranges.read_ranges(calls.select("updated_at"), "updated_at", found).groupBy("range_no").agg(F.count("*").alias("row_count"))
    return bounds.join(read, "range_no").select("range_no", "lower_bound", "upper_bound", "row_count")


def order_last_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the last call that its customer had started by then, as the call's latest revision describes it."""
    t = _tables(spark, tables_dir)
    calls = history.latest_per_key(t.table("call_logs").select("call_id", "revision", "customer_id", "agent_id", "created_at"),
                                   "call_id", "revision")
    calls = calls.select("customer_id", F.col("created_at").alias("call_started_at"), "call_id", "agent_id")
    orders = t.table("work_orders").select("order_id", "customer_id", "created_at")
    linked = history.last_before(orders, calls, "customer_id", "created_at", "call_started_at", ["call_id", "agent_id"])
    return linked.select("order_id", "customer_id", "call_id", "call_started_at", "agent_id")


def customer_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's calls, orders and cases, grouped into journeys that end after a week without contact."""
    t = _tables(spark, tables_dir)
    calls = history.latest_per_key(t.table("call_logs").select("call_id", "revision", "customer_id", "created_at"), "call_id", "revision")
    cases = history.latest_per_key(t.table("case_updates").select("case_id", "update_seq", "customer_id", "opened_at"), "case_id", "update_seq")
    orders = t.table("work_orders").select("order_id", "customer_id", "created_at").distinct()
    found = [rows.select(F.col("customer_id").cast("long"), F.col(start).cast("timestamp_ntz").alias("start"), F.lit(kind).alias("kind"))
             for rows, start, kind in ((calls, "created_at", "call"), (orders, "created_at", "order"), (cases, "opened_at", "case"))]
    return contacts.journeys(found[0].union(found[1]).union(found[2]), "customer_id", "start", "kind",
                             {"call": "calls", "order": "orders", "case": "cases"})


def peak_concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most simultaneous calls of every queue and day, to size phone lines and staff."""
    calls = _tables(spark, tables_dir).table("call_logs").select("call_id", "revision", "queue_name", "created_at", "wait_sec", "duration_sec")
    seconds = sum(F.greatest(F.coalesce(F.col(c).cast("long"), F.lit(0)), F.lit(0)) for c in ("wait_sec", "duration_sec"))
    timed = history.latest_per_key(calls, "call_id", "revision").select(
        contacts.tidy("queue_name").alias("queue"), "created_at", F.timestamp_add("SECOND", seconds, F.col("created_at")).alias("ended_at"))
    return contacts.peak_load(timed, "queue", "created_at", "ended_at")
