"""Calendar-day expressions.

A row belongs to day ``d`` when ``d 00:00:00 <= cursor < (d + 1 day) 00:00:00``.
Bounds are built as literals of the cursor's own type, so Catalyst folds them
into constants and the comparison reaches the Parquet or JDBC scan as a pushed
filter instead of being evaluated on every row after a cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMNS = ("extract_year", "extract_month", "extract_date")

# English month names, as the legacy object keys spell them.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def as_date(value) -> dt.date | None:
    """Accept a date, a datetime or an ISO ``yyyy-MM-dd`` string."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every date from ``first`` to ``last`` inclusive; empty when first > last."""
    n = (last - first).days + 1
    return [first + dt.timedelta(days=i) for i in range(max(n, 0))]


def cursor_type(df: DataFrame, cursor: str) -> T.DataType:
    return df.schema[cursor].dataType


def instant(value: dt.date | dt.datetime, dtype: T.DataType) -> Column:
    """A literal instant typed like the cursor column.

    ``timestamp_ntz`` cursors compare with a zone-less literal, ``timestamp``
    cursors with the same wall-clock time in the session zone, and ``date``
    cursors with a date.
    """
    if isinstance(dtype, T.DateType):
        return F.lit(as_date(value))
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    else:
        text = f"{value.isoformat()} 00:00:00"
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(text).cast(T.TimestampNTZType())
    return F.lit(text).cast(T.TimestampType())


def day_window(cursor: Column, dtype: T.DataType, first: dt.date, last: dt.date,
               drop_last_second: bool = False) -> Column:
    """Predicate selecting the rows whose cursor falls on ``first`` .. ``last``.

    ``drop_last_second`` reproduces the legacy day query whose upper bound was
    ``23:59:59`` of the last day, losing that day's final second.
    """
    lo = instant(first, dtype)
    if drop_last_second:
        hi = instant(dt.datetime.combine(last, dt.time(23, 59, 59)), dtype)
    else:
        hi = instant(last + dt.timedelta(days=1), dtype)
    return (cursor >= lo) & (cursor < hi)


def day_of(cursor: Column) -> Column:
    """Calendar date of a cursor value (null stays null)."""
    return F.to_date(cursor)


def in_last_second(cursor: Column) -> Column:
    """True for cursors in ``[d 23:59:59, d + 1 day)``."""
    return (F.hour(cursor) == 23) & (F.minute(cursor) == 59) & (F.floor(F.second(cursor)) == 59)


def month_name(day: Column) -> Column:
    return F.date_format(day, "MMMM")


def legacy_object_key(source: str | Column, table: str | Column, day: Column) -> Column:
    """``{source}/{table}/Year_{yyyy}/{MonthName}_{yyyy}/{yyyy-MM-dd}.parquet``."""
    src = F.lit(source) if isinstance(source, str) else source
    tbl = F.lit(table) if isinstance(table, str) else table
    return F.format_string(
        "%s/%s/Year_%s/%s_%s/%s.parquet",
        src, tbl, F.date_format(day, "yyyy"), month_name(day),
        F.date_format(day, "yyyy"), F.date_format(day, "yyyy-MM-dd"),
    )


def partition_columns(day: Column) -> dict[str, Column]:
    """The three lake partition columns derived from a date column."""
    return {
        "extract_year": F.year(day).cast("int"),
        "extract_month": F.month(day).cast("int"),
        "extract_date": day.cast("date"),
    }


def calendar(first: dt.date | Column, last: dt.date | Column, name: str = "extract_date") -> Column:
    """Explode-able array of every date from ``first`` to ``last``; empty when first > last.

    ``sequence`` counts backwards when start is after stop, so the guard is
    needed for caught-up or ahead-of-time watermarks.
    """
    lo = F.lit(first) if isinstance(first, dt.date) else first
    hi = F.lit(last) if isinstance(last, dt.date) else last
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def stretches(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every run of consecutive days among sorted distinct ``days``."""
    starts = [d for i, d in enumerate(days) if i == 0 or d - days[i - 1] > dt.timedelta(days=1)]
    ends = [d for i, d in enumerate(days) if i == len(days) - 1 or days[i + 1] - d > dt.timedelta(days=1)]
    return list(zip(starts, ends))
