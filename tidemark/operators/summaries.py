"""Daily summaries of a mutable table that are refreshed, not rebuilt.

What each key adds to the summary is kept by day, beside the summary itself.
When new revisions arrive, the days that they enter or leave are found from the
keys alone; those days are recomputed and all others keep their files.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import as_date
from tidemark.operators.history import latest_per_key
from tidemark.operators.rewrites import finish_rewrites, rewrite_days
from tidemark.operators.sinks import write_days
from tidemark.operators.slices import with_partition_keys
from tidemark.sources.files import read_text, write_text
from tidemark.sources.lake import read_lake


class DailySummary:
    """Counts and sums per day and group, in which each key counts once, by its highest version.

    ``schema`` describes one revision: ``key``, ``version``, ``day`` (a date),
    the ``groups`` and the whole numbers to add up. Revisions without a day
    take no part.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, version: str, day: str, groups: list[str]):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.version, self.day, self.groups = key, version, day, groups
        self.sums = [c for c in schema.names if c not in (key, version, day, *groups)]

    def _parts(self, days: list[dt.date] | None = None) -> DataFrame:
        rows = read_lake(self.spark, f"{self.root}/parts", self.schema)
        return rows if days is None else rows.where(F.col("extract_date").isin(days))

    def _unfinished(self) -> list[dt.date]:
        return [as_date(d) for d in json.loads(read_text(self.spark, f"{self.root}/touched.json") or "[]")]

    def refresh(self, revisions: DataFrame) -> list[dt.date]:
        """Take in new revisions, in any order and as often as they come; return the days that were recomputed.

        The touched days are noted first, so the next refresh also covers those
        of one that was stopped.
        """
        finish_rewrites(self.spark, f"{self.root}/parts")
        rows = revisions.select(*self.schema.names).where(F.col(self.day).isNotNull())
        newest = latest_per_key(rows, self.key, self.version)
        before = self._parts().select(self.key, "extract_date").join(newest.select(self.key), self.key, "left_semi")
        touched = before.select("extract_date").union(newest.select(self.day)).distinct().collect()
        days = sorted({as_date(r[0]) for r in touched} | set(self._unfinished()))
        if not days:
            return []
        write_text(self.spark, f"{self.root}/touched.json", json.dumps([d.isoformat() for d in days]))
        current = latest_per_key(self._parts(days).select(*self.schema.names).union(newest), self.key, self.version)
        rewrite_days(with_partition_keys(current, self.day).hint("rebalance", "extract_date"), f"{self.root}/parts", days)
        summed = self._parts(days).groupBy(self.day, *self.groups).agg(
            F.count("*").alias("keys"), *[F.sum(c).cast("long").alias(c) for c in self.sums])
        write_days(with_partition_keys(summed, self.day), f"{self.root}/summary", days)
        write_text(self.spark, f"{self.root}/touched.json", "[]")
        return days

    def read(self) -> DataFrame:
        """The summary: the day, the groups, ``keys`` (how many) and the sums."""
        whole = {f.name: f for f in self.schema.fields}
        schema = T.StructType([whole[c] for c in (self.day, *self.groups)] + [T.StructField(c, T.LongType()) for c in ("keys", *self.sums)])
        return read_lake(self.spark, f"{self.root}/summary", schema).select(*schema.names)
