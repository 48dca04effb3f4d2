"""Moving an old lake, one file per day, into the partitioned lake.

The old files lie below month-name folders, their columns are numbered instead
of named, some types are wider than the table's, and each lacks the last second
of its day. A day without rows has a file without columns.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import as_date, in_last_second
from tidemark.operators.rewrites import finish_rewrites
from tidemark.operators.sinks import land_days
from tidemark.sources.changing import files_by_schema


def old_days(spark: SparkSession, folder: str) -> DataFrame:
    """``extract_date`` of every day that has a file, with or without rows."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    return files.select(F.to_date(F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})\.parquet$", 1)).alias("extract_date")).distinct()


def old_rows(spark: SparkSession, folder: str, table: DataFrame) -> DataFrame:
    """The rows of the old files with the names and types of ``table``, whose columns they hold in order."""
    parts = [table.limit(0)]
    for paths in files_by_schema(spark, folder, whole_folders=False):
        part = spark.read.parquet(*paths)
        if len(part.columns) != len(table.columns):
            raise ValueError(f"{paths[0]} has {len(part.columns)} columns, the table has {len(table.columns)}")
        parts.append(part.select(*[F.col(f"`{old}`").cast(f.dataType).alias(f.name) for old, f in zip(part.columns, table.schema.fields)]))
    return reduce(DataFrame.union, parts)


def migrate_old_lake(spark: SparkSession, folder: str, table: DataFrame, cursor: str, lake: str) -> set[dt.date]:
    """Write the old files' rows, and the last second of their days from ``table``, into ``lake``.

    Old files are only read. Each day is replaced as a whole, so running the
    migration again adds nothing. Returns the days that hold rows.
    """
    finish_rewrites(spark, lake)
    days = [as_date(r[0]) for r in old_days(spark, folder).collect()]
    lost = table.where(in_last_second(F.col(cursor)) & F.to_date(cursor).isin(days))
    return land_days(old_rows(spark, folder, table).union(lost), cursor, lake)
