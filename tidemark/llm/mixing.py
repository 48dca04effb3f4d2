"""Mixing: take words from each source up to a target, by hash threshold.

A document's place in its source is a hash of its id, so "the documents below
a threshold" is a random sample, and the sample for a larger budget contains
the one for a smaller budget. The threshold is found from histograms: words per
source and hash bucket show in which bucket the budget ends, and only that
bucket is split further. Nothing is sorted, and a last filter takes the sample.

A target above the size of its source repeats all its documents. The document
on which a budget ends is taken in part: its first words (documents with equal
ids share the remainder by size). Null texts have no words and are not taken;
null is a source of its own, and sources without words get nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import saved, table

BITS, STEP = 60, 12
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Runs of characters other than white space (\\x20 and \\x09-\\x0D); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and the excess is shared out again."""
    shares, open_ = {}, {k for k, size in sizes.items() if size > 0}
    for k in sizes.keys() - open_:
        shares[k] = 0.0
    while open_:
        left, weight = total - sum(shares.values()), sum(weights[k] for k in sorted(open_, key=_by_name))
        full = {k for k in open_ if left * weights[k] / weight >= most * sizes[k]}
        if not full:
            return shares | {k: left * weights[k] / weight for k in open_}
        shares |= {k: most * sizes[k] for k in full}
        open_ -= full
    return shares


def _by_name(source) -> tuple:
    return source is None, source or ""


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0, whole: bool = False) -> DataFrame:
    """Per document its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``.

    With ``whole``, each row also holds the document it came from, as a struct
    ``document``: thresholds apply to any scan of the documents, without a join.

    The sources in order of their names, null last, weigh ``weights`` in turn.
    The mix aims at ``share`` times all words and repeats no source more than
    ``most`` times. One row per source and step reaches the driver.
    """
    spark = docs.sparkSession
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("mix")), 64 - BITS)
    columns = ["doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")]
    sized = saved(docs.select(*columns), "sized")
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    in_turn = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=_by_name))}
    targets = share_out(sizes, in_turn, share * sum(sizes.values()), most)
    plan = {}
    for source, size in sizes.items():
        copies, rest = divmod(round(targets[source]), size) if size else (0, 0)
        plan[source] = {"copies": copies, "start": 0, "rest": rest, "edge": size, "docs": None}

    schema = "source string, source_size long, target double, copies long, start long, rest long, edge long"
    bits = BITS

    def planned() -> DataFrame:
        rows = [(s, sizes[s], targets[s], p["copies"], p["start"], p["rest"], p["edge"]) for s, p in plan.items()]
        return F.broadcast(spark.createDataFrame(rows, schema).withColumnRenamed("source", "planned"))

    while bits > 0 and any(p["rest"] and p["docs"] != 1 for p in plan.values()):
        bits -= STEP
        width = 1 << bits
        inside = sized.join(planned(), F.col("source").eqNullSafe(F.col("planned"))).where(
            (F.col("rest") > 0) & (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + width * (1 << STEP)))
        buckets = inside.groupBy("source", "rest", F.shiftright("place", bits).alias("bucket")).agg(
            F.sum("size").alias("words"), F.sum((F.col("size") > 0).cast("long")).alias("docs"))
        running = F.expr("sum(words) over (partition by source order by bucket)")
        crossing = buckets.withColumn("through", running).where("through > rest and through - words <= rest")
        for r in crossing.collect():
            plan[r["source"]] |= {"start": r["bucket"] * width, "rest": r["rest"] - (r["through"] - r["words"]),
                                  "edge": r["words"], "docs": r["docs"]}
    width = 1 << bits
    on_edge = (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + width)
    part = F.when(F.col("place") < F.col("start"), F.col("size")).when(
        on_edge & (F.col("rest") > 0), F.expr("size * rest div greatest(edge, 1)")).otherwise(0)
    rows = docs.select(*columns, F.struct("*").alias("document")) if whole else sized
    mixed = rows.join(planned(), F.col("source").eqNullSafe(F.col("planned")))
    return mixed.select("doc_id", *["document"] * whole, "size", "source_size", "target", (F.col("copies") * F.col("size") + part).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words."""
    return mix(table(spark, tables_dir, "documents"))
