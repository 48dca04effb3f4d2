"""Day slices of a source table and the day keys derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dates


def day_slice(df: DataFrame, cursor: str, day, drop_last_second: bool = False) -> DataFrame:
    """All columns of the rows whose cursor falls on ``day``.

    Rows at exactly midnight belong to the day they start; null cursors are
    never selected; repeated rows are all kept. ``drop_last_second`` gives the
    legacy slice that stopped at ``23:59:59``.
    """
    d = dates.as_date(day)
    return df.where(dates.day_window(F.col(cursor), dates.cursor_type(df, cursor), d, d, drop_last_second))


def days_slice(df: DataFrame, cursor: str, first, last, drop_last_second: bool = False) -> DataFrame:
    """Rows of every day from ``first`` to ``last`` in one range predicate.

    With ``drop_last_second`` each day loses its final second, as the legacy
    per-day query did.
    """
    lo, hi = dates.as_date(first), dates.as_date(last)
    c = F.col(cursor)
    rows = df.where(dates.day_window(c, dates.cursor_type(df, cursor), lo, hi))
    if drop_last_second:
        rows = rows.where(~dates.in_last_second(c))
    return rows


def rows_since_watermark(df: DataFrame, cursor: str, watermark, run_date,
                         drop_last_second: bool = False) -> DataFrame:
    """Rows of the finished days after the watermark; ``run_date`` itself is held back.

    One range predicate with literal bounds, ``watermark + 1 day <= cursor < run_date``,
    so the scan reads only the pending range. Empty when caught up.
    """
    first = dates.as_date(watermark) + dt.timedelta(days=1)
    last = dates.as_date(run_date) - dt.timedelta(days=1)
    if first > last:
        return df.where(F.lit(False))
    return days_slice(df, cursor, first, last, drop_last_second)


def with_partition_keys(df: DataFrame, day: str | F.Column) -> DataFrame:
    """Add ``extract_year``, ``extract_month`` and ``extract_date`` from a cursor or date."""
    col = F.col(day) if isinstance(day, str) else day
    return df.withColumns(dates.partition_columns(F.to_date(col)))


def partition_keys(df: DataFrame, cursor: str, source: str, table_name: str) -> DataFrame:
    """One row per distinct cursor date: date, year, month, month name and legacy object key."""
    days = df.select(F.to_date(cursor).alias("extract_date")).where("extract_date IS NOT NULL").distinct()
    d = F.col("extract_date")
    return days.select(
        d,
        F.year(d).cast("int").alias("extract_year"),
        F.month(d).cast("int").alias("extract_month"),
        dates.month_name(d).alias("month_name"),
        dates.legacy_object_key(source, table_name, d).alias("object_key"),
    )


def pending_days(state: DataFrame, run_date) -> DataFrame:
    """Expand each ``(source, table_name, last_processed_date)`` into the days still to load.

    One row per day with ``last_processed_date < extract_date < run_date``; a
    watermark on or after ``run_date - 1`` (including one in the future) and a
    null watermark yield nothing.
    """
    last = dates.as_date(run_date) - dt.timedelta(days=1)
    return state.where(F.col("last_processed_date").isNotNull()).select(
        "source", "table_name",
        F.explode(dates.calendar(F.date_add("last_processed_date", 1), F.lit(last))).alias("extract_date"),
    )


def backlog(state: DataFrame, run_date) -> DataFrame:
    """Per table with a watermark: number of pending days, first and last pending day."""
    last = F.lit(dates.as_date(run_date) - dt.timedelta(days=1))
    first = F.date_add("last_processed_date", 1)
    n = F.greatest(F.datediff(last, first) + 1, F.lit(0)).cast("int")
    return state.where(F.col("last_processed_date").isNotNull()).select(
        "source", "table_name",
        n.alias("pending_days"),
        F.when(n > 0, first).alias("first_pending"),
        F.when(n > 0, last).alias("last_pending"),
    )


def calendar_frame(spark: SparkSession, first, last, name: str = "extract_date") -> DataFrame:
    """A one-column frame of every date from ``first`` to ``last``."""
    return spark.range(1).select(
        F.explode(dates.calendar(dates.as_date(first), dates.as_date(last))).alias(name)
    )
