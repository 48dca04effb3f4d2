"""The day-partitioned lake: layout, read-back and workspace folders.

A table's lake lives in its own folder, partitioned Hive-style by
``extract_year=/extract_month=/extract_date=`` so that Spark discovers the
partition columns and prunes days from a date filter without listing data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import PARTITION_COLUMNS

PARTITION_FIELDS = [
    T.StructField("extract_year", T.IntegerType()),
    T.StructField("extract_month", T.IntegerType()),
    T.StructField("extract_date", T.DateType()),
]


def table_path(root: str, source: str, table_name: str) -> str:
    return f"{root.rstrip('/')}/{source}/{table_name}"


def day_path(lake: str, day: dt.date) -> str:
    return f"{lake.rstrip('/')}/extract_year={day.year}/extract_month={day.month}/extract_date={day.isoformat()}"


def lake_schema(payload: T.StructType) -> T.StructType:
    return T.StructType(
        [f for f in payload.fields if f.name not in PARTITION_COLUMNS] + PARTITION_FIELDS
    )


def read_lake(spark: SparkSession, lake: str, schema: T.StructType | None = None,
              first: dt.date | None = None, last: dt.date | None = None,
              merge_schema: bool = True) -> DataFrame:
    """Read a lake folder as one table, pruned to ``first`` .. ``last`` when given.

    With a ``schema`` (of the payload columns) no file is opened to plan the
    read: a column that a day lacks reads as null, and one that Parquet can
    widen, such as int to bigint, reads in the wider type. A change that it
    cannot widen, such as int to string, fails when such a day is read.

    Without one the file schemas are merged, which reads every footer of the
    lake and raises if a column changed its type. ``merge_schema=False`` skips
    that for reads that need no payload columns, such as counts.

    A folder that does not exist yet reads as an empty table of ``schema``;
    without a schema it raises.
    """
    reader = spark.read.option("basePath", lake)
    try:
        if schema is not None:
            df = reader.schema(lake_schema(schema)).parquet(lake)
        else:
            df = reader.option("mergeSchema", "true" if merge_schema else "false").parquet(lake)
    except AnalysisException as err:
        if schema is None or "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        df = spark.createDataFrame([], lake_schema(schema))
    if first is not None:
        df = df.where(F.col("extract_date") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("extract_date") <= F.lit(last))
    return df


def lake_exists(spark: SparkSession, lake: str) -> bool:
    try:
        spark.read.option("basePath", lake).parquet(lake).schema
        return True
    except AnalysisException:
        return False


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's shared checkpoint directory.

    Jobs that build lakes, state or quarantine tables without being told where
    put them here. The directory comes from ``spark.checkpoint.dir`` (or the
    context's checkpoint directory), which a cluster points at shared storage.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    return f"{base.rstrip('/')}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
