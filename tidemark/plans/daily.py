"""The daily run, as a scheduler starts it.

    python -m tidemark.plans.daily --configs <configs> --config-name prod_active \
        --lake s3a://bucket/lake --run-date 2024-07-01 [--tables <folder>] \
        [--user etl_reader --password-env ETL_DB_PASSWORD] [--batch-days 31] [--template] \
        [--compact-after 1000] [--state-documents s3a://bucket/state]

``--configs`` is a Parquet or JSON-lines table with ``config_name`` and
``body`` columns. Without ``--tables`` every source is read over JDBC with the
credentials given on the command line or in the named environment variable;
with ``--tables`` the relations are read from ``<folder>/<name>.parquet``.
The run lands every finished day of every valid table, prints the manifest
and exits non-zero if any table failed (after all others finished). When a
read of the watermark state would open more than ``--compact-after`` files,
the state is then folded into a snapshot. With ``--state-documents`` the run
starts from the JSON watermark documents below that folder, where they are
ahead of its own state, and publishes them there again when it is done.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import watermarks
from tidemark.plans import extract
from tidemark.sources import config as cfg
from tidemark.sources.tables import FolderTables, JdbcTables


def read_configs(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".json") or path.endswith(".jsonl"):
        return spark.read.schema("config_name string, body string").json(path)
    return spark.read.parquet(path)


def run_config(spark: SparkSession, configs: DataFrame, config_name: str, lake_root: str, run_date,
               tables_dir: str | None = None, user: str | None = None, password: str | None = None,
               batch_days: int | None = None, template: bool = False, parallelism: int = 4,
               state_documents: str | None = None):
    """Run every valid table of one config document; return the runs of all tables.

    A table without state starts the day after its source's ``historic_date``
    when the document gives one, else after its earliest cursor date. Entries
    that cannot run come back as failed runs; a document that is absent, broken
    or without any valid table raises.
    """
    sources = cfg.load_sources(configs, config_name)
    if not sources:
        raise ValueError(f"config {config_name!r} is absent, broken or has no valid table")
    house = extract.Lakehouse(lake_root)
    names = [s.name for s in sources]
    if state_documents:
        watermarks.take_over(house.state(spark), state_documents, names)
    providers = {}
    for source in sources:
        if tables_dir:
            providers[source.name] = FolderTables(spark, tables_dir)
        else:
            providers[source.name] = JdbcTables(spark, source, user=user, password=password)
    specs = [t for s in sources for t in s.tables]
    runs = extract.extract_many(spark, specs, lambda s: providers[s.source], house, run_date,
                                parallelism=parallelism, raise_errors=False, use_historic=True,
                                batch_days=batch_days, template=template)
    if state_documents:
        watermarks.publish(house.state(spark), state_documents, names)
    return runs + [
        extract.TableRun(source, name, house.lake(source, name), error=ValueError(f"invalid entry, dialect {dialect!r}"))
        for source, name, dialect in cfg.invalid_entries(configs, config_name)]


def compact_state(spark: SparkSession, lake_root: str, max_files: int) -> bool:
    """Compact the watermark state when reading it would open more than ``max_files`` files.

    The count comes from listing only (``inputFiles``); nothing is read.
    """
    state = extract.Lakehouse(lake_root).state(spark)
    if len(state.state_rows().inputFiles()) <= max_files:
        return False
    state.compact()
    return True


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Land every finished day of the configured tables.")
    parser.add_argument("--configs", required=True)
    parser.add_argument("--config-name", required=True)
    parser.add_argument("--lake", required=True)
    parser.add_argument("--run-date", default=dt.date.today().isoformat())
    parser.add_argument("--tables")
    parser.add_argument("--user")
    parser.add_argument("--password-env")
    parser.add_argument("--batch-days", type=int)
    parser.add_argument("--template", action="store_true")
    parser.add_argument("--parallelism", type=int, default=4)
    parser.add_argument("--compact-after", type=int, default=1000)
    parser.add_argument("--state-documents")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tidemark-daily").getOrCreate()
    password = os.environ.get(args.password_env) if args.password_env else None
    runs = run_config(spark, read_configs(spark, args.configs), args.config_name, args.lake,
                      dt.date.fromisoformat(args.run_date), args.tables, args.user, password,
                      args.batch_days, args.template, args.parallelism, args.state_documents)
    manifest = f"{args.lake.rstrip('/')}/manifests/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    extract.manifest(spark, [r for r in runs if r.error is None]).write.parquet(manifest)
    print(f"manifest of every day: {manifest}")
    for r in runs:
        if r.error is None:
            rows = sum(b.row_count for b in r.batches)
            print(f"{r.source}.{r.table_name}: {rows} rows, watermark {r.watermark_before} -> {r.watermark_after}")
    compact_state(spark, args.lake, args.compact_after)
    failed = [r for r in runs if r.error is not None]
    for r in failed:
        print(f"FAILED {r.source}.{r.table_name}: {r.error!r}", file=sys.stderr)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
