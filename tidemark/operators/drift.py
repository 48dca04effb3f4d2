"""Schema drift across landed days.

Day queries select every column, so a column added, dropped or retyped in
the source shows up only as a change between the files of different days.
The footers of the lake's files are read in parallel on the executors (one
small read per file, no data pages), and the per-day schemas are compared
with ordinary aggregates.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.files import open_store

FILE_SCHEMA_COLUMNS = "path string, extract_date date, column_name string, data_type string"

_DATE_RE = re.compile(r"extract_date=(\d{4}-\d{2}-\d{2})")


def _footers(batches):
    import pandas as pd
    import pyarrow.parquet as pq

    for batch in batches:
        out = []
        for path in batch["path"]:
            m = _DATE_RE.search(path)
            day = dt.date.fromisoformat(m.group(1)) if m else None
            fs, inner = open_store(path)
            with fs.open_input_file(inner) as fh:
                schema = pq.read_schema(fh)
            for f in schema:
                out.append((path, day, f.name, str(f.type)))
        yield pd.DataFrame(out, columns=["path", "extract_date", "column_name", "data_type"])


def file_schemas(spark: SparkSession, lake: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """One row per (file, column) of a lake, or of some of its days, with the column's Parquet type."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(lake).select("path"))
    day = F.to_date(F.regexp_extract("path", _DATE_RE.pattern, 1))
    if first is not None:
        files = files.where(day >= F.lit(first))
    if last is not None:
        files = files.where(day <= F.lit(last))
    return files.mapInPandas(_footers, FILE_SCHEMA_COLUMNS)


def drift_report(schemas: DataFrame) -> DataFrame:
    """Per column: the types seen, first and last day present, and how it changed.

    ``status`` is ``stable`` (present on every day with one type),
    ``added`` (absent on the first days), ``dropped`` (absent on the last
    days), ``intermittent`` (missing days in between) or ``retyped`` (more
    than one type); ``changed_on`` is the first day the column's type differs
    from its previous day's.
    """
    per_day = schemas.groupBy("column_name", "extract_date").agg(
        F.array_sort(F.collect_set("data_type")).alias("types"))
    w = Window.partitionBy("column_name").orderBy("extract_date")
    with_prev = per_day.withColumn("_prev", F.lag("types").over(w))
    lake_first, lake_last, lake_days = schemas.agg(
        F.min("extract_date"), F.max("extract_date"), F.countDistinct("extract_date")).first()
    col_stats = with_prev.groupBy("column_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("data_types"),
        F.min("extract_date").alias("first_day"),
        F.max("extract_date").alias("last_day"),
        F.count(F.lit(1)).alias("days_present"),
        F.min(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("types")),
                     F.col("extract_date"))).alias("changed_on"),
    )
    out = col_stats.withColumns({
        "lake_first": F.lit(lake_first).cast("date"),
        "lake_last": F.lit(lake_last).cast("date"),
        "lake_days": F.lit(lake_days or 0),
    })
    status = (F.when(F.size("data_types") > 1, "retyped")
              .when(F.col("first_day") > F.col("lake_first"), "added")
              .when(F.col("last_day") < F.col("lake_last"), "dropped")
              .when(F.col("days_present") < F.col("lake_days"), "intermittent")
              .otherwise("stable"))
    return out.select("column_name", "data_types", "first_day", "last_day",
                      F.col("days_present").cast("bigint"), F.col("lake_days").cast("bigint"),
                      status.alias("status"), "changed_on")
