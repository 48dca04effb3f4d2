"""tidemark: incremental, day-partitioned ingestion on Apache Spark.

Tables are sliced into calendar days by a cursor timestamp, landed as
Parquet partitions (extract_year / extract_month / extract_date) and
tracked by a per-table watermark: the last day known to be fully landed.
Every operator takes and returns Spark DataFrames, so the same code serves
JDBC sources, Parquet folders and any DataFrame a caller builds.
"""

__version__ = "0.1.0"
