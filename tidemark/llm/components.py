"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; partial sums keep nodes with many links cheap."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest node) of every node in the links ``a``, ``b``.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then does the same with its smaller
    neighbours. Every component ends as a star around its smallest node, after
    a number of rounds that grows with the logarithm of its size.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _nearest(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(small.union(low.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
