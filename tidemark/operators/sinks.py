"""The daily Parquet sink and day replacement.

Rows are written by the executors straight into day partitions; nothing
passes through the driver. Writes use dynamic partition overwrite, so
rewriting a set of days replaces exactly those days and leaves every other
partition of the lake as it was. A day whose new result is empty is cleared
by overwriting its folder with a typed zero-row frame, since a dynamic
overwrite only touches partitions that receive rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.functions.dates import PARTITION_COLUMNS, as_date
from tidemark.operators.slices import with_partition_keys
from tidemark.sources.lake import day_path, lake_exists


class PartitionColumnClash(ValueError):
    pass


def check_payload(df: DataFrame) -> None:
    """Reject payload columns that collide with the partition column names."""
    clash = [c for c in df.columns if c.lower() in PARTITION_COLUMNS]
    if clash:
        raise PartitionColumnClash(f"payload columns clash with partition columns: {clash}")


def write_days(rows: DataFrame, lake: str, days=None, rebalance: bool = True,
               present: list[dt.date] | None = None) -> set[dt.date]:
    """Write rows that already carry the partition columns; return the days that got rows.

    ``days`` names the days this write is responsible for: a list of dates or
    a ``(first, last)`` range. Those that receive no rows but already exist in
    the lake are cleared, so a day that became empty keeps no stale rows.
    ``present`` (the lake's existing days, when the caller already listed
    them) saves listing the lake again.

    The ``rebalance`` hint lets adaptive execution split a heavy day over
    several files and merge light days, instead of every input split writing a
    small file into every day it touches. The set of written days is observed
    during the write itself (a set union, so a retried task cannot inflate it).
    """
    obs = Observation(f"written_days_{uuid.uuid4().hex}")
    out = rows.hint("rebalance", "extract_date") if rebalance else rows
    out = out.observe(obs, F.collect_set("extract_date").alias("days"))
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(lake))
    written = {as_date(d) for d in (obs.get.get("days") or [])}
    if days and present is None:
        clear_days(rows, lake, days, keep=written)
    elif days and present:
        if isinstance(days, tuple) and len(days) == 2:
            first, last = as_date(days[0]), as_date(days[1])
            stale = [d for d in present if first <= d <= last and d not in written]
        else:
            wanted = {as_date(d) for d in days}
            stale = [d for d in present if d in wanted and d not in written]
        if stale:
            clear_days(rows, lake, stale)
    return written


def clear_days(rows: DataFrame, lake: str, days, keep=frozenset()) -> list[dt.date]:
    """Empty the existing partitions among ``days`` (list or ``(first, last)``), except ``keep``.

    Only partition values are read to find which days exist. Each cleared day's
    folder is overwritten with a typed zero-row file.
    """
    spark = rows.sparkSession
    if not lake_exists(spark, lake):
        return []
    if isinstance(days, tuple) and len(days) == 2:
        first, last = as_date(days[0]), as_date(days[1])
        wanted = None
    else:
        wanted = {as_date(d) for d in days}
        first, last = min(wanted), max(wanted)
    present = spark.read.option("basePath", lake).parquet(lake).where(
        (F.col("extract_date") >= F.lit(first)) & (F.col("extract_date") <= F.lit(last))
    ).select("extract_date").distinct().collect()
    stale = sorted(
        d for d in (as_date(r[0]) for r in present)
        if d not in keep and (wanted is None or d in wanted)
    )
    empty = rows.drop(*PARTITION_COLUMNS).where(F.lit(False))
    for d in stale:
        empty.coalesce(1).write.mode("overwrite").parquet(day_path(lake, d))
    return stale


def land_days(df: DataFrame, cursor: str, lake: str, days: list[dt.date] | None = None,
              rebalance: bool = True) -> set[dt.date]:
    """Partition rows by the date of ``cursor`` and write them (daily sink)."""
    check_payload(df)
    return write_days(with_partition_keys(df.where(F.col(cursor).isNotNull()), cursor), lake, days, rebalance)


def replace_days(new_rows: DataFrame, day_col: str, lake: str, days: list[dt.date]) -> set[dt.date]:
    """Replace exactly ``days`` of the lake with ``new_rows``.

    ``new_rows`` holds payload columns and ``day_col`` (a cursor or date) that
    assigns each row to its day; rows outside ``days`` are ignored. A named day
    without new rows is cleared.
    """
    payload = new_rows.drop(*[c for c in PARTITION_COLUMNS if c != day_col])
    wanted = sorted({as_date(d) for d in days})
    keyed = with_partition_keys(payload, day_col).where(
        F.col("extract_date").isin([F.lit(d) for d in wanted])
    )
    return write_days(keyed, lake, wanted)
