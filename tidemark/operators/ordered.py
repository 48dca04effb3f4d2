"""Ordered per-key scans that stay parallel when one key holds many rows.

A window partitioned by a key alone sends every row of that key to one task,
so a key holding a third of a table would run as one task. Here the rows of
each key are cut into consecutive ranges of the ordering value (a fixed width,
so no statistics pass is needed), and the window runs per ``(key, range)``.
A second window over one summary row per ``(key, range)`` (a partial
aggregate) computes what each range needs from the ranges around it, and that
value enters the range's window as one extra row. A key with many rows is
spread over as many tasks as it has ranges, while the carry step handles one
row per range.

The result equals the plain per-key window: the ranges are consecutive and
non-overlapping in the ordering, and ties in the ordering always share a
range because the range is a function of the leading ordering value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_range"
_CARRY = "_carry"


def fixed_ranges(value: Column, width: int) -> Column:
    """Range number of an integral ordering value: ``floor(value / width)``."""
    return F.floor(value / F.lit(width)).cast("bigint")


def minute_ranges(ts: Column, minutes: int) -> Column:
    """Range number of a zone-less timestamp in spans of ``minutes``.

    Minutes are counted from a fixed origin by plain arithmetic, so the range
    number never goes backwards (no time-zone gaps or repeats).
    """
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MINUTE", origin, ts.cast("timestamp_ntz")) / F.lit(minutes)).cast("bigint")


def lead_by_key(df: DataFrame, key: str, order: list[str], value: str, ranges: Column, out: str,
                with_copies: DataFrame | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` in ``order`` (null for the last row).

    ``order`` must not tie within a key. ``ranges`` maps a row to its range
    and must not decrease along ``order``. ``with_copies`` may hold the same
    rows before exact repeats were removed: the first value of every range is
    then a partial aggregate over it, read once more instead of repeating the
    de-duplication of ``df``.
    """
    ranged = df.withColumn(_RANGE, ranges)
    summary = ranged if with_copies is None else with_copies.withColumn(_RANGE, ranges)
    firsts = summary.groupBy(key, _RANGE).agg(
        F.min_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_first"))
    # One extra row per (key, range) that sorts after the range's rows and
    # carries the first value of the key's next range.
    carry = firsts.select(
        key, _RANGE, F.lead("_first").over(Window.partitionBy(key).orderBy(_RANGE)).alias(value),
        F.lit(True).alias(_CARRY))
    rows = ranged.withColumn(_CARRY, F.lit(False)).unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(key, _RANGE).orderBy(_CARRY, *order)
    return (rows.withColumn(out, F.lead(value).over(w))
            .where(~F.col(_CARRY)).select(*df.columns, out))


def running_max_by_key(df: DataFrame, key: str, order: list[str], value: str, ranges: Column,
                       out: str, with_copies: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` of the key's rows up to and including this one in ``order``.

    Rows tied in ``order`` are taken in an arbitrary but consistent order, as
    in a ``ROWS`` frame. ``ranges`` must not decrease along ``order``.
    ``with_copies`` may hold the same rows with exact repeats (a maximum does
    not change with repeats); the range maxima are then a partial aggregate
    over it.
    """
    return _running(F.max, df, key, order, value, ranges, out, df if with_copies is None else with_copies)


def running_sum_by_key(df: DataFrame, key: str, order: list[str], value: str, ranges: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one in ``order``.

    ``order`` must not tie within a key, and ``ranges`` must not decrease along it.
    """
    return _running(F.sum, df, key, order, value, ranges, out, df)


def _running(combine: Callable[[str], Column], df: DataFrame, key: str, order: list[str], value: str, ranges: Column,
             out: str, summary: DataFrame) -> DataFrame:
    ranged = df.withColumn(_RANGE, ranges)
    per_range = summary.withColumn(_RANGE, ranges).groupBy(key, _RANGE).agg(combine(value).alias("_of_range"))
    # One extra row per (key, range) that sorts before the range's rows and
    # carries what the key's earlier ranges come to.
    before = Window.partitionBy(key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(key, _RANGE, combine("_of_range").over(before).alias(value),
                             F.lit(True).alias(_CARRY))
    rows = ranged.withColumn(_CARRY, F.lit(False)).unionByName(carry, allowMissingColumns=True)
    w = (Window.partitionBy(key, _RANGE).orderBy(F.col(_CARRY).desc(), *order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn(out, combine(value).over(w))
            .where(~F.col(_CARRY)).select(*df.columns, out))
