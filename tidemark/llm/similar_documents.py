"""Similar documents: an exact Jaccard join on word n-grams, and its connected groups.

Two documents link when their sets of n-grams overlap by at least
``per_cent``. Candidates come from rare-first prefixes: if two sets are that
similar, the rarest few n-grams of each must share one. Length, position and a
sketch of the rest rule out most candidates before any set is fetched; each
remaining pair is verified once on the full sets.

Groups of near copies can be huge, so their pairs are never listed. Equal sets
are one node from the start. In a first round each n-gram only links its
documents to the one that stands closest to the group's common text. What is
then already connected needs no further test: the second round looks only at
pairs whose sides are still apart, which is what makes the result exact.

Null, empty and blank texts have an empty set and link with nothing. Repeated
rows come back as often as they came in.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import portions, saved, table
from tidemark.llm.components import connect
from tidemark.llm.shingles import WordHasher, hashed_counts, shingle_set

COUNT_BUCKETS = 1 << 20
SKETCH_WORDS = 8
PLACES = 1 << 18


def prefix_length(size: int, per_cent: int) -> int:
    """How many of its rarest n-grams a set must offer so that no similar set can miss them all."""
    return size - -(-per_cent * size // 100) + 1


def signature(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _profiles(words: int, per_cent: int, counts: np.ndarray):
    """A column function: size, signature, rare-first prefix and parity sketch of a text's set."""

    def row(found: np.ndarray) -> tuple:
        if not len(found):
            return 0, b"", [], []
        rare_first = np.lexsort((found, counts[(found % np.uint64(len(counts))).astype(np.int64)]))
        prefix = found[rare_first[: prefix_length(len(found), per_cent)]]
        parity = np.bincount((found >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
        sketch = np.packbits(parity.astype(np.uint8)).view(np.int64)
        return len(found), signature(found), prefix.view(np.int64), sketch

    @F.pandas_udf("size int, signature binary, prefix array<long>, sketch array<long>")
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = WordHasher()
        for texts in batches:
            yield pd.DataFrame([row(shingle_set(w, words)) for part in portions(texts) for w in of(part)], columns=["size", "signature", "prefix", "sketch"])

    return profile


def _needed(a: Column, b: Column, per_cent: int) -> Column:
    """The smallest overlap of two sets of these sizes that links them."""
    return F.ceil(per_cent * (a + b) / F.lit(100 + per_cent) - 1e-9)


def _possible(a: Column, a_at: Column, b: Column, b_at: Column, per_cent: int) -> Column:
    """Length and position filter for two sets whose first common n-gram stands at these places."""
    return F.least(a - a_at, b - b_at) >= _needed(a, b, per_cent)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, per_cent: int) -> DataFrame:
    """The distinct pairs (``a``, ``b``) whose full sets are similar enough."""
    side = nodes.select("node", "size", "sketch", "first_id", "signature")
    a = side.select(*[F.col(c).alias(f"a_{c}") for c in side.columns])
    b = side.select(*[F.col(c).alias(f"b_{c}") for c in side.columns])
    both = pairs.distinct().join(a, F.col("a") == F.col("a_node")).join(b, F.col("b") == F.col("b_node"))
    apart = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    spare = F.col("a_size") + F.col("b_size") - 2 * _needed(F.col("a_size"), F.col("b_size"), per_cent)
    close = saved(both.where(apart <= spare).select("a", "b", "a_size", "b_size", "a_first_id", "b_first_id",
                                                    "a_signature", "b_signature"), "candidate-pairs")

    @F.pandas_udf("array<long>")
    def full_set(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        of = WordHasher()
        for texts, signatures in batches:
            sets = (shingle_set(w, words) for part in portions(texts) for w in of(part))
            yield pd.Series([s.view(np.int64) if signature(s) == wanted else None for s, wanted in zip(sets, signatures)])

    # Called deterministic, it would run once for the filter below and again for its result.
    full_set = full_set.asNondeterministic()
    wanted = close.select(F.explode(F.array(*[F.struct(F.col(s).alias("node"), F.col(f"{s}_first_id").alias("doc_id"),
                                                       F.col(f"{s}_signature").alias("signature")) for s in "ab"])).alias("w"))
    wanted = wanted.select("w.*").distinct()
    # Most documents are in no pair. A table of at most PLACES numbers keeps their texts where they are.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)).alias("place")
    texts = docs.select("doc_id", "text", place).join(F.broadcast(wanted.select(place).distinct()), "place", "left_semi")
    texts = texts.select("doc_id", "text").join(wanted, "doc_id")
    # Other documents of that id, if ids repeat, have another signature.
    sets = texts.select("node", full_set("text", "signature").alias("shingles")).where("shingles is not null")
    sets = saved(sets.dropDuplicates(["node"]), "shingle-sets")
    overlap = F.size(F.array_intersect("a_set", "b_set"))
    return (close.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b")
            .where(overlap >= _needed(F.col("a_size"), F.col("b_size"), per_cent)).select("a", "b"))


def similar_groups(docs: DataFrame, words: int = 5, per_cent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest doc_id of the group) of every document."""
    docs = docs.select("doc_id", "text")
    of = WordHasher()
    counts = hashed_counts(docs, lambda texts: [shingle_set(w, words) for w in of(texts)], COUNT_BUCKETS)
    profile = _profiles(words, per_cent, counts)
    rows = saved(docs.select("doc_id", profile("text").alias("p")).select("doc_id", "p.*"), "profiles")
    sets = rows.where("size > 0").groupBy("signature").agg(
        F.min("doc_id").alias("first_id"), F.first("size").alias("size"),
        F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch"))
    nodes = saved(sets.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    entries = nodes.select("node", "size", F.posexplode("prefix").alias("at", "gram"))
    place = F.col("at").cast("long") * (1 << 31) + F.col("size")
    heads = entries.groupBy("gram").agg(F.min_by("node", place).alias("head"), F.min(place).alias("place"),
                                        F.count("*").alias("n")).where("n > 1")
    heads = heads.select("gram", "head", F.expr(f"int(place div {1 << 31})").alias("head_at"),
                         F.expr(f"int(place % {1 << 31})").alias("head_size"))
    shared = saved(entries.join(heads, "gram"), "shared-grams")
    near = _possible(F.col("size"), F.col("at"), F.col("head_size"), F.col("head_at"), per_cent)
    first = shared.where((F.col("node") != F.col("head")) & near).select(
        F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b"))
    links = saved(_verified(first, nodes, docs, words, per_cent), "links")
    groups = connect(links)

    labelled = shared.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    head_groups = groups.select(F.col("node").alias("head"), F.col("group").alias("head_group"))
    labelled = labelled.join(head_groups, "head", "left").withColumn("head_group", F.coalesce("head_group", "head"))
    outside = labelled.where("group != head_group")
    left, right = outside.alias("x"), labelled.select("gram", "node", "size", "at", "group", "head_group").alias("y")
    second = left.join(right, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") != F.col("y.group"))
                       & ((F.col("y.group") == F.col("y.head_group")) | (F.col("x.node") < F.col("y.node")))
                       & _possible(F.col("x.size"), F.col("x.at"), F.col("y.size"), F.col("y.at"), per_cent))
    second = second.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    second = second.distinct().join(first.distinct(), ["a", "b"], "left_anti")
    more = saved(_verified(second, nodes, docs, words, per_cent), "links")
    groups = connect(links.union(more))

    placed = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = placed.groupBy("group").agg(F.min("first_id").alias("component_id"))
    of_set = placed.join(smallest, "group").select("signature", "component_id")
    return rows.join(of_set, "signature", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of 4-word n-grams are at least 85 % alike."""
    return similar_groups(table(spark, tables_dir, "documents"), words=4, per_cent=85)
