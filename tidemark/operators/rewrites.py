"""Rewriting landed days from the lake itself, safe against a stop at any moment.

A purge or a compaction derives a day's new files from its old ones, so a crash
while they are swapped must not cost the only copy. New files are therefore
first written below ``<lake>/_rewrites``, where readers do not look. A small
``ready`` document then names the days, and only after that are they
overwritten. If the job stops before the document exists, the lake is as it
was; if it stops later, ``finish_rewrites`` repeats the overwrite, which changes
nothing when it had been done. Every job that writes to a lake calls it first.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import PARTITION_COLUMNS, as_date
from tidemark.operators.audit import lake_file_profile
from tidemark.operators.sinks import write_days
from tidemark.sources.files import list_names, read_text, write_text
from tidemark.sources.lake import read_lake

FOLDER = "_rewrites"
TASK = re.compile(r"part-(\d+)-")


def rewrite_days(rows: DataFrame, lake: str, days: list[dt.date]) -> None:
    """Replace ``days`` with ``rows``, which carry the partition columns and may come from the lake itself.

    The tasks of ``rows`` decide the files of each day.
    """
    if not days:
        return
    folder = f"{lake.rstrip('/')}/{FOLDER}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{folder}/rows")
    ready = {"days": [d.isoformat() for d in sorted(days)], "schema": rows.schema.jsonValue()}
    write_text(rows.sparkSession, f"{folder}/ready.json", json.dumps(ready))
    _swap(rows.sparkSession, lake, folder)


def _swap(spark: SparkSession, lake: str, folder: str) -> None:
    ready = json.loads(read_text(spark, f"{folder}/ready.json"))
    schema, days = T.StructType.fromJson(ready["schema"]), [as_date(d) for d in ready["days"]]
    staged = spark.read.schema(schema).parquet(f"{folder}/rows")
    # Rows that one task staged, as its number in the file names tells, are written by one task again.
    task = F.regexp_extract("_metadata.file_name", TASK.pattern, 1).cast("int")
    tasks = 1 + max((int(TASK.search(path)[1]) for path in staged.inputFiles()), default=0)
    write_days(staged.select("*", task.alias("_task")).repartitionById(tasks, "_task").drop("_task"), lake, days, rebalance=False, present=days)
    write_text(spark, f"{folder}/done.json", "{}")


def finish_rewrites(spark: SparkSession, lake: str) -> int:
    """Complete the rewrites that a stopped job left ready; return how many there were."""
    open_folders = []
    for name in list_names(spark, f"{lake.rstrip('/')}/{FOLDER}"):
        folder = f"{lake.rstrip('/')}/{FOLDER}/{name}"
        if {"ready.json", "done.json"} & set(list_names(spark, folder)) == {"ready.json"}:
            open_folders.append(folder)
    for folder in open_folders:
        _swap(spark, lake, folder)
    return len(open_folders)


def purge_keys(spark: SparkSession, lake: str, schema: T.StructType, key: str, gone: DataFrame) -> list[dt.date]:
    """Remove every landed row whose ``key`` is in ``gone``; return the days that were rewritten.

    Only the key column is read to find the days that hold such rows; all
    others keep their files. A second purge finds none. Null keys match nothing.
    """
    finish_rewrites(spark, lake)
    gone = gone.select(key).distinct()
    rows = read_lake(spark, lake, schema)
    found = rows.select(key, "extract_date").join(gone, key, "left_semi").select("extract_date").distinct().collect()
    days = sorted(as_date(r[0]) for r in found)
    if days:
        kept = rows.where(F.col("extract_date").isin(days)).join(gone, key, "left_anti")
        rewrite_days(kept.select(rows.columns).hint("rebalance", "extract_date"), lake, days)
    return days


def prune_superseded(spark: SparkSession, lake: str, schema: T.StructType, key: str, version: str, cursor: str,
                     cutoff: dt.datetime) -> list[dt.date]:
    """Of each key's rows with a ``cursor`` before ``cutoff``, keep only the newest version, once; return the days rewritten.

    The state as of any instant from ``cutoff`` on stays the same. Rows at or
    after it all stay, as do rows without a key or version. Only the three named
    columns are read to find the days that lose rows, so a second run finds none.
    """
    finish_rewrites(spark, lake)
    rows = read_lake(spark, lake, schema)
    columns, before = rows.columns, (F.col("extract_date") <= F.lit(cutoff.date())) & (F.col(cursor) < F.lit(cutoff).cast("timestamp_ntz"))
    versions = rows.where(before & F.col(key).isNotNull() & F.col(version).isNotNull())
    newest = versions.groupBy(key).agg(F.max(version).alias("_newest"))
    copies = versions.groupBy(key, version, "extract_date").agg(F.count("*").alias("_copies"))
    losing = copies.join(newest, key).where((F.col(version) < F.col("_newest")) | (F.col("_copies") > 1))
    days = sorted(as_date(r[0]) for r in losing.select("extract_date").distinct().collect())
    if days:
        touched = rows.where(F.col("extract_date").isin(days))
        comparable = F.coalesce(before & F.col(key).isNotNull() & F.col(version).isNotNull(), F.lit(False))
        last = touched.where(comparable).join(newest, key).where(F.col(version) == F.col("_newest"))
        kept = last.dropDuplicates([key, version, "extract_date"]).select(columns).union(touched.where(~comparable))
        rewrite_days(kept.hint("rebalance", "extract_date"), lake, days)
    return days


def compact_lake(spark: SparkSession, lake: str, schema: T.StructType, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of each day into as few as hold ``file_bytes`` each.

    Days that have no more files than they need are left alone, so a second run
    rewrites nothing. Returns extract_date, row_count, files_before, files_after.
    """
    finish_rewrites(spark, lake)
    before = lake_file_profile(spark, lake).select("extract_date", "row_count", F.col("files").alias("files_before"), "bytes").collect()
    wanted = {as_date(r["extract_date"]): -(-r["bytes"] // file_bytes) for r in before}
    many = sorted(d for d, n in ((as_date(r["extract_date"]), r["files_before"]) for r in before) if n > wanted[d])
    if many:
        ends = list(accumulate(wanted[d] for d in many))
        plan = spark.createDataFrame([(d, end - wanted[d], wanted[d]) for d, end in zip(many, ends)],
                                     "extract_date date, first_file long, files long")  # a row a day
        rows = read_lake(spark, lake, schema).where(F.col("extract_date").isin(many))
        columns = rows.columns
        # Rows are dealt to a day's files in turn, so that equal rows do not gather in one.
        dealt = rows.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(plan), "extract_date")
        file = F.col("first_file") + F.col("_row") % F.col("files")
        rewrite_days(dealt.repartitionById(ends[-1], file.cast("int")).select(columns), lake, many)
    after = lake_file_profile(spark, lake).select("extract_date", F.col("files").alias("files_after"))
    report = spark.createDataFrame([(r[0], r[1], r[2]) for r in before], "extract_date date, row_count long, files_before long")
    return report.join(after, "extract_date")
