"""Comparing a landed table with its source, row by row, at the price of the rows that differ.

Equal row counts hide deletes that inserts make up for, and edits that leave the
cursor alone. Here both sides are first summed up: a count and the sum of row
hashes for every day and range of keys. Only ranges whose sums differ are
opened, and their rows are joined by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import fixed_ranges


def _sums(rows: DataFrame, side: str) -> DataFrame:
    digest = F.xxhash64(*[c for c in rows.columns if c not in ("_day", "_span")]).cast("decimal(38,0)")
    return rows.groupBy("_day", "_span").agg(F.count("*").alias(f"{side}_rows"), F.sum(digest).alias(f"{side}_sum"))


def differing_ranges(lake: DataFrame, source: DataFrame) -> DataFrame:
    """``_day`` and ``_span`` of the ranges whose rows are not the same on both sides."""
    both = _sums(lake, "lake").join(_sums(source, "source"), ["_day", "_span"], "full")
    same = F.col("lake_rows").eqNullSafe(F.col("source_rows")) & F.col("lake_sum").eqNullSafe(F.col("source_sum"))
    return both.where(~same).select("_day", "_span")


def lake_source_diff(lake: DataFrame, source: DataFrame, key: str, cursor: str, keys_per_range: int = 10_000) -> DataFrame:
    """One row per ``key`` on which the two differ: key, extract_date, difference, changed_columns.

    ``difference`` is ``deleted`` (only in the lake), ``missing`` (only in the
    source) or ``changed``; then ``changed_columns`` names the unequal columns,
    in the source's order. Two nulls are equal. Rows without a cursor take no
    part, as they are never landed. Keys are whole numbers and unique on each
    side, apart from exact copies, which count once.
    """
    columns = source.columns
    keyed = []
    for side in (lake, source):
        rows = side.select(*columns).where(F.col(cursor).isNotNull())
        keyed.append(rows.withColumns({"_day": F.to_date(cursor), "_span": fixed_ranges(F.col(key), keys_per_range)}))
    open_ranges = differing_ranges(*keyed)
    left, right = (rows.join(open_ranges, ["_day", "_span"], "left_semi").select(
        F.col(key).alias("_key"), "_day", F.struct(*columns).alias(name)).distinct() for rows, name in zip(keyed, ("old", "new")))
    both = left.withColumnRenamed("_day", "old_day").join(right.withColumnRenamed("_day", "new_day"), "_key", "full")
    unequal = F.array_compact(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]))
    difference = (F.when(F.col("new").isNull(), "deleted").when(F.col("old").isNull(), "missing")
                  .when(F.size(unequal) > 0, "changed"))
    return both.select(F.col("_key").alias(key), F.coalesce("new_day", "old_day").alias("extract_date"),
                       difference.alias("difference"),
                       F.when(difference == "changed", F.array_join(unequal, ",")).alias("changed_columns")).where("difference IS NOT NULL")
