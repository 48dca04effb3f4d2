"""Splitting a read into ranges of a cursor that hold about as many rows each.

Ranges of equal length leave one reader with nearly everything when a stray 1900
date stretches the table's history, or one month is crowded. Here rows are
counted per day, and only days that are too full for one range are counted again
by the hour, minute and so on. The counts that reach the caller are bounded by
the days of the history and the number of ranges.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)
# Microseconds of a day, hour, minute, second, millisecond and microsecond.
UNITS = (86_400_000_000, 3_600_000_000, 60_000_000, 1_000_000, 1_000, 1)


def pack(cells: list[tuple], end, parts: int) -> list[tuple]:
    """Join ``(start, rows)`` cells, in order, to at most ``parts`` ranges ``(lower, upper, rows)``.

    A cell that would overfill a range starts one of its own.
    """
    total, share = sum(n for _, n in cells), 1.0
    while True:
        most, ranges = share * total / max(parts, 1), []
        for start, n in cells:
            if ranges and ranges[-1][1] + n <= most:
                ranges[-1][1] += n
            else:
                ranges.append([start, n])
        if len(ranges) <= max(parts, 1):
            uppers = [start for start, _ in ranges[1:]] + [end]
            return [(start, upper, n) for (start, n), upper in zip(ranges, uppers)]
        share *= 1.1


def balanced_ranges(df: DataFrame, cursor: str, before: dt.datetime, parts: int) -> list[tuple[dt.datetime, dt.datetime, int]]:
    """At most ``parts`` ranges of ``cursor`` that together hold every row with a cursor below ``before``.

    Lower bounds are included, upper ones are not. None holds much more than its
    share, unless all its rows have the same cursor. Null cursors are left out.
    """
    origin = F.lit(EPOCH.isoformat(sep=" ")).cast("timestamp_ntz")
    rows = df.select(F.col(cursor).cast("timestamp_ntz").alias("at")).where(F.col("at") < F.lit(before.isoformat(sep=" ")).cast("timestamp_ntz"))
    rows = rows.select(F.timestamp_diff("MICROSECOND", origin, F.col("at")).alias("at"))
    cells: dict[int, int] = {}
    full, total = None, 0
    for coarse, unit in zip((None, *UNITS), UNITS):
        some = rows if full is None else rows.where((F.col("at") - F.pmod("at", F.lit(coarse))).isin(full))
        counts = {r[0]: r[1] for r in some.groupBy((F.col("at") - F.pmod("at", F.lit(unit))).alias("cell")).count().collect()}
        for start in full or ():
            del cells[start]
        cells |= counts
        total = total or sum(cells.values())
        full = [start for start, n in counts.items() if n > total / parts / 4]
        if not full:
            break
    return pack([(EPOCH + dt.timedelta(microseconds=at), n) for at, n in sorted(cells.items())], before, parts)


def read_ranges(df: DataFrame, cursor: str, ranges: list[tuple]) -> DataFrame:
    """The rows of every range with its ``range_no``, each range a scan of its own with bounds that reach the source."""
    kind = df.schema[cursor].dataType
    bound = lambda at: F.lit(at.isoformat(sep=" ")).cast(kind)
    return reduce(DataFrame.union, [
        df.where((F.col(cursor) >= bound(lower)) & (F.col(cursor) < bound(upper))).withColumn("range_no", F.lit(i))
        for i, (lower, upper, *_) in enumerate(ranges, 1)], df.withColumn("range_no", F.lit(0)).limit(0))
