"""Structured Streaming counterparts of the daily batch jobs.

A table delivered as a stream of Parquet files is read with a declared schema
and processed with ``trigger(availableNow=True)``: each start lands everything
delivered since the previous start and stops. Progress lives in the query's
checkpoint, so a restart (or a lost executor) lands each file exactly once.

* ``land_stream`` appends rows to the day-partitioned lake. Late rows simply
  land under their own (earlier) day; nothing is held back by date.
* ``stream_day_counts`` keeps a running row count per cursor day in the state
  store and appends the days that changed in each micro-batch to a log.
* ``stream_latest`` appends each key's highest version in a micro-batch to a
  log, which is merged when read and, now and then, by ``merge_log``.

The log of counts is resolved by taking, per key, the entry of the latest batch; a batch
that is retried after a failure re-appends identical rows, which resolve to
the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import PARTITION_COLUMNS
from tidemark.operators.history import latest_per_key
from tidemark.operators.slices import with_partition_keys
from tidemark.sources.files import list_names, read_text, write_text


def read_stream(spark: SparkSession, inbox: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(inbox)


def land_stream(spark: SparkSession, inbox: str, schema: T.StructType, cursor: str, lake: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Land everything delivered since the last start into day partitions, then stop.

    Rows with a null cursor are not landed. The lake must be a folder of its
    own: the file sink keeps its commit log (``_spark_metadata``) there.
    """
    rows = read_stream(spark, inbox, schema, max_files_per_trigger)
    keyed = with_partition_keys(rows.where(F.col(cursor).isNotNull()), cursor)
    query = (keyed.writeStream.format("parquet")
             .option("path", lake)
             .option("checkpointLocation", checkpoint)
             .partitionBy(*PARTITION_COLUMNS)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _append_batches(log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log)
    return write


def stream_day_counts(spark: SparkSession, inbox: str, schema: T.StructType, cursor: str, log: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Update the running row count of every cursor day that received rows, then stop."""
    rows = read_stream(spark, inbox, schema, max_files_per_trigger)
    counts = (rows.where(F.col(cursor).isNotNull())
              .groupBy(F.to_date(cursor).alias("extract_date"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_append_batches(log))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def day_counts(spark: SparkSession, log: str) -> DataFrame:
    """The latest count of every day from the update log."""
    entries = spark.read.parquet(log)
    return entries.groupBy("extract_date").agg(
        F.max_by("row_count", "batch_id").cast("bigint").alias("row_count"))


def stream_latest(spark: SparkSession, inbox: str, schema: T.StructType, key: str, version: str, log: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Log each key's highest-version row of every batch, then stop.

    No state is kept between batches, so memory does not grow with the number
    of keys; ``latest_rows`` merges the log. A batch that is retried replaces
    its own entries.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, key, version).write.mode("overwrite").parquet(f"{log}/changes/batch_id={batch_id}")

    query = (read_stream(spark, inbox, schema, max_files_per_trigger).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _merged_through(spark: SparkSession, log: str) -> int:
    """The last batch that the log's current base holds; -1 without a base."""
    return int(read_text(spark, f"{log}/merged.txt") or -1)


def latest_rows(spark: SparkSession, log: str, schema: T.StructType, key: str, version: str) -> DataFrame:
    """The current row of every key: the one with the highest version in the base and the changes after it."""
    through, columns = _merged_through(spark, log), schema.names
    logged = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(logged).parquet(f"{log}/changes").where(F.col("batch_id") > through).select(*columns)
    if through >= 0:
        rows = rows.union(spark.read.schema(schema).parquet(f"{log}/bases/through={through}"))
    return latest_per_key(rows, key, version)


def merge_log(spark: SparkSession, log: str, schema: T.StructType, key: str, version: str) -> int:
    """Merge the changes so far into a new base, so that later reads open only that and what follows.

    Returns the last batch it holds. Readers turn to the base only once it is
    complete, and a merge that was stopped can be repeated.
    """
    through = max((int(name.partition("=")[2]) for name in list_names(spark, f"{log}/changes") if "=" in name), default=-1)
    if through > _merged_through(spark, log):
        latest_rows(spark, log, schema, key, version).write.mode("overwrite").parquet(f"{log}/bases/through={through}")
        write_text(spark, f"{log}/merged.txt", str(through))
    return through
