"""Reading a lake whose columns came, went and changed their type, without rewriting a day.

Parquet readers fill in missing columns and widen numbers, but cannot turn an
integer into text. Here the files are grouped by the columns and types that they
really have. Each group is read as it was written, cast to the wanted types,
and the groups are united. The footers are read by the executors, and there are
as many groups as the table had different schemas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import PARTITION_COLUMNS
from tidemark.operators.drift import file_schemas
from tidemark.sources.lake import lake_schema

_WHOLE = ("tinyint", "smallint", "int", "bigint")


def files_by_schema(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None,
                    whole_folders: bool = True) -> list[list[str]]:
    """Paths of the Parquet files below ``root`` that have columns, grouped by their columns and types, oldest group first.

    ``first`` and ``last`` limit the days of a day-partitioned lake. Paths are
    folders where all their files belong to one group, unless ``whole_folders``
    is off because some folders also hold files without columns.
    """
    columns = file_schemas(spark, root, first, last)
    per_file = columns.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("column_name", "data_type"))).alias("columns"))
    per_file = per_file.select(F.xxhash64("columns").alias("kind"), "path", F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"))
    folders = per_file.groupBy("folder").agg(F.min("kind").alias("kind"), F.max("kind").alias("other"),
                                          F.collect_list(F.struct("kind", "path")).alias("files"))
    if not whole_folders:
        folders = folders.withColumn("other", F.lit(None))
    same = folders.where("kind = other").select("kind", F.col("folder").alias("path"))
    mixed = folders.where("NOT kind <=> other").select(F.explode("files").alias("file")).select("file.*")
    groups: dict[int, list[str]] = {}
    for row in same.union(mixed).orderBy("path").collect():
        groups.setdefault(row["kind"], []).append(row["path"])
    return list(groups.values())


def common_type(one: T.DataType, other: T.DataType) -> T.DataType:
    """A type that holds the values of both: the wider number, or text."""
    a, b = one.simpleString(), other.simpleString()
    if a == b:
        return one
    if a in _WHOLE and b in _WHOLE:
        return max(one, other, key=lambda t: _WHOLE.index(t.simpleString()))
    if {a, b} == {"float", "double"}:
        return T.DoubleType()
    if isinstance(one, T.DecimalType) and isinstance(other, T.DecimalType):
        scale = max(one.scale, other.scale)
        whole = max(one.precision - one.scale, other.precision - other.scale)
        if whole + scale <= 38:
            return T.DecimalType(whole + scale, scale)
    return T.StringType()


def common_schema(schemas: list[T.StructType]) -> T.StructType:
    """Every column of the schemas, in order of first appearance, each with a type that fits them all."""
    types: dict[str, T.DataType] = {}
    for field in (f for schema in schemas for f in schema.fields):
        types[field.name] = common_type(types[field.name], field.dataType) if field.name in types else field.dataType
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


def read_changing_lake(spark: SparkSession, lake: str, schema: T.StructType | None = None,
                       first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Read days of a lake as one table of ``schema`` (payload columns), whatever their files hold.

    A column that a day lacks is null there. Other values are cast; one that
    the wanted type cannot hold raises when it is read. Without a schema, every
    column that any of the days has is returned, with a type that fits them all.
    """
    parts = [spark.read.option("basePath", lake).parquet(*paths) for paths in files_by_schema(spark, lake, first, last)]
    if schema is None:
        schema = common_schema([T.StructType([f for f in p.schema.fields if f.name not in PARTITION_COLUMNS]) for p in parts])
    wanted = lake_schema(schema)
    united = spark.createDataFrame([], wanted)
    for part in parts:
        present = set(part.columns)
        united = united.union(part.select(*[
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in wanted.fields]))
    days = F.lit(True)
    if first is not None:
        days = days & (F.col("extract_date") >= F.lit(first))
    if last is not None:
        days = days & (F.col("extract_date") <= F.lit(last))
    return united.where(days)
