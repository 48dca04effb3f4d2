"""The trie of conversation prefixes: which turns many conversations share, and what sharing them saves.

Each distinct sequence of first turns is a node. An Euler tour enters and
leaves every node once; summed along the tour, the entries give the leaves
and savings of any subtree as the difference between its two ends.

Turns are taken in order of ``turn``, null first; ties go by role, then by the
first 100 characters of the text, then by a hash of it. Null roles and texts
count as empty. Repeated rows are turns of their own. A conversation may hold
any share of all turns: its turns are numbered and hashed in ranges. An empty
table gives no nodes; rows without a conversation are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved
from tidemark.llm.list_ranking import sums_to_end
from tidemark.operators.ordered import fixed_ranges, lead_by_key

TURNS_PER_RANGE = 4096
NODES_PER_RANGE = 1 << 16


def _running(rows: DataFrame, span: str, order: list, values: list[str]) -> DataFrame:
    """Add ``<value>_sum``: the sum of each value over the conversation up to this row, from sums by range."""
    sums = rows.groupBy("conv_id", span).agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy("conv_id").orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select("conv_id", span, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_base") for v in values])
    within = Window.partitionBy("conv_id", span).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    added = rows.withColumns({f"{v}_sum": F.sum(v).over(within) for v in values}).join(base, ["conv_id", span])
    return added.select(*rows.columns, *[(F.col(f"{v}_sum") + F.col(f"{v}_base")).alias(f"{v}_sum") for v in values])


def numbered(conversations: DataFrame) -> DataFrame:
    """conv_id, position (from 0), role and text of every turn."""
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(fixed_ranges(F.col("turn"), TURNS_PER_RANGE), F.lit(-(1 << 62))).alias("span"), F.lit(1).alias("one"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 100), F.xxhash64("text")]
    return _running(turns, "span", order, ["one"]).select("conv_id", (F.col("one_sum") - 1).alias("position"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth, with a hash of the first so many turns and of one fewer.

    The hash of a sequence is a pair of sums over hashes of its turns and their
    positions, so it can be summed up in ranges.
    """
    hashes = [F.xxhash64(F.lit(seed), "position", "role", "text").cast("decimal(38,0)").alias(name)
              for seed, name in ((1, "one"), (2, "two"))]
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("long")
    rows = turns.where(F.col("position").isNotNull()).select(
        "conv_id", "position", *hashes, words.alias("words"), fixed_ranges(F.col("position"), TURNS_PER_RANGE).alias("span"))
    summed = _running(rows, "span", ["position"], ["one", "two"])
    return summed.select(
        "conv_id", (F.col("position") + 1).alias("depth"), "words", F.struct("one_sum", "two_sum").alias("prefix"),
        F.struct((F.col("one_sum") - F.col("one")).alias("one_sum"), (F.col("two_sum") - F.col("two")).alias("two_sum")).alias("shorter"))


def _ends_digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, joined by commas; a node's rows follow each other in order, however many they are."""
    node, digest = None, None
    for frame in frames:
        done = []
        for key, ids in zip(frame["node"], frame["ids"]):
            if key != node:
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour: 2 * node enters it, 2 * node + 1 leaves it."""
    inner = nodes.where(F.col("parent").isNotNull())
    siblings = lead_by_key(inner.select("parent", "node"), "parent", ["node"], "node",
                           fixed_ranges(F.col("node"), NODES_PER_RANGE), "sibling")
    leave = F.when(F.col("sibling").isNotNull(), 2 * F.col("sibling")).otherwise(2 * F.col("parent") + 1)
    none = F.lit(0).cast("long")
    leaving = siblings.select((2 * F.col("node") + 1).alias("item"), leave.alias("after"), none.alias("leaves"), none.alias("saved"))
    root = nodes.where(F.col("parent").isNull()).select(
        (2 * F.col("node") + 1).alias("item"), F.lit(-1).cast("long").alias("after"), none.alias("leaves"), none.alias("saved"))
    entering = nodes.select(
        (2 * F.col("node")).alias("item"), F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("after"),
        F.col("first_child").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    return entering.union(leaving).union(root)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every node of the trie of ``turns`` (conv_id, position from 0, role, text), as ``numbered`` returns them.

    A row without a position stands for a conversation without turns. Returns
    conv_id (the smallest one that starts with the node's turns), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (both over
    the subtree) and ends_sha256 of the ids that end at the node.
    """
    prefixes = saved(_prefixes(turns), "prefixes")
    nothing = F.struct(F.lit(0).cast("decimal(38,0)").alias("one_sum"), F.lit(0).cast("decimal(38,0)").alias("two_sum"))
    key = ["depth", "prefix.one_sum", "prefix.two_sum"]

    # Nodes in order of conversation and depth get increasing numbers, so neighbours in the tour are mostly near.
    lengths = turns.groupBy("conv_id").agg(F.coalesce(F.max("position") + 1, F.lit(0)).cast("long").alias("depth"))
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), nothing.alias("prefix"), F.lit(None).cast(prefixes.schema["shorter"].dataType).alias("shorter"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    inner = prefixes.groupBy(*key).agg(
        F.max("shorter.one_sum").alias("one_before"), F.max("shorter.two_sum").alias("two_before"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")).select(
        "depth", F.struct("one_sum", "two_sum").alias("prefix"),
        F.struct(F.col("one_before").alias("one_sum"), F.col("two_before").alias("two_sum")).alias("shorter"),
        "conv_id", "n_convs", "words")
    nodes = saved(inner.union(root).repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
                  .withColumn("node", F.monotonically_increasing_id()), "nodes")

    parents = nodes.select(F.col("prefix").alias("shorter"), (F.col("depth") + 1).alias("depth"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = saved(nodes.drop("prefix").join(parents, ["depth", "shorter"], "left").drop("shorter"), "linked")
    children = linked.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        F.min("node").alias("first_child"), F.count("*").alias("n_children"))
    linked = saved(linked.join(children, "node", "left"), "family")

    sums = sums_to_end(_tour(linked), ["leaves", "saved"])
    sign = F.when(F.col("item") % 2 == 0, 1).otherwise(-1)
    subtrees = sums.groupBy(F.floor(F.col("item") / 2).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))

    last = prefixes.select("conv_id", "depth", "prefix").union(
        lengths.where("depth = 0").select("conv_id", "depth", nothing.alias("prefix")))
    ends = (last.join(lengths, ["conv_id", "depth"]).join(nodes.select("depth", "prefix", "node"), ["depth", "prefix"])
            .groupBy("node", fixed_ranges(F.col("conv_id"), TURNS_PER_RANGE).alias("span"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "span").select("node", "ids")
            .mapInPandas(_ends_digests, "node long, ends_sha256 string"))
    return linked.join(subtrees, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
