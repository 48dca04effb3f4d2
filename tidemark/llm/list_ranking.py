"""Sums along linked lists that are spread over many tasks.

A list is a table of items that each name the next one. Walking it link by link
would take as many steps as it has items. Instead each task first joins up the
stretches that lie within its own rows, so that only the first item of every
stretch stays in play. While that leaves more than one task should hold, items
pair up with their successors by the toss of a coin, which takes out about a
quarter of them a time. The short list that remains is summed at once, and the
items that left it get their sums back in reverse order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def follow(items: np.ndarray, after: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow each item to the end of its stretch, which is the last of these items that can be reached.

    Returns what comes after the stretch (-1: nothing), the sums from the item
    to its end, and whether no other of these items leads to it. Jumps double
    in length, so a stretch of n items takes log2(n) steps.
    """
    order = np.argsort(items)
    at = np.minimum(np.searchsorted(items, after, sorter=order), len(items) - 1)
    jump = np.where(items[order[at]] == after, order[at], -1)
    first = np.ones(len(items), bool)
    first[jump[jump >= 0]] = False
    after, sums = after.copy(), sums.copy()
    while (on := np.flatnonzero(jump >= 0)).size:
        to = jump[on]
        sums[on] += sums[to]
        after[on], jump[on] = after[to], jump[to]
    return after, sums, first


def _blocks(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at least so many, but for the last."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= rows:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if size:
        yield pd.concat(held, ignore_index=True)


def _follow_frames(frames: Iterator[pd.DataFrame], values: list[str], rows: int) -> Iterator[pd.DataFrame]:
    for frame in _blocks(frames, rows):
        after, sums, first = follow(frame["item"].to_numpy(), frame["after"].to_numpy(), frame[values].to_numpy(np.int64))
        yield pd.DataFrame({"item": frame["item"], "after": after, **dict(zip(values, sums.T)), "first": first})


def _heads(item: Column, toss: int) -> Column:
    return F.pmod(F.xxhash64(item, F.lit(toss)), F.lit(2)) == 0


def _skip_successors(links: DataFrame, values: list[str], toss: int) -> DataFrame:
    """Let each item that tossed heads take over its successor, if that tossed tails; those are no longer ``first``."""
    tails = links.where(~_heads(F.col("item"), toss)).select(
        F.col("item").alias("after"), F.col("after").alias("beyond"), *[F.col(v).alias(f"{v}_of_next") for v in values])
    heads = links.where(_heads(F.col("item"), toss)).join(tails, "after", "left")
    taken = F.col("beyond").isNotNull()
    kept = heads.select("item", F.coalesce("beyond", "after").alias("after"),
                        *[(F.col(v) + F.coalesce(f"{v}_of_next", F.lit(0))).alias(v) for v in values], F.lit(True).alias("first"))
    gone = heads.where(taken).select(F.col("after").alias("item"), F.lit(True).alias("gone"))
    rest = links.where(~_heads(F.col("item"), toss)).join(gone, "item", "left")
    return kept.union(rest.select("item", "after", *values, F.col("gone").isNull().alias("first")))


def sums_to_end(links: DataFrame, values: list[str], block_rows: int = 100_000, most: int = 100_000) -> DataFrame:
    """``item`` and, for each of ``values``, its sum from the item to the end of its list, itself included.

    ``links`` has long columns item (unique), after (the next item, -1: none)
    and the values. Items whose numbers are near each other share a task, which
    works on ``block_rows`` at a time; the fewer links lead elsewhere, the faster
    the list shrinks. A list of at most ``most`` items is summed in one task.
    """
    schema = ", ".join(f"{c} long" for c in ["item", "after", *values]) + ", first boolean"
    step = partial(_follow_frames, values=values, rows=block_rows)
    levels = [saved(links.select("item", "after", *values).repartitionByRange("item").sortWithinPartitions("item")
                    .mapInPandas(step, schema), "stretches")]
    while True:
        heads = levels[-1].where("first").drop("first")
        if heads.count() <= most:
            break
        levels.append(saved(_skip_successors(heads, values, len(levels)), "stretches"))
    last = partial(_follow_frames, values=values, rows=most + 1)
    found = heads.coalesce(1).mapInPandas(last, schema).select("item", *values)
    for level in reversed(levels):
        beyond = found.select(F.col("item").alias("after"), *[F.col(v).alias(f"{v}_beyond") for v in values])
        inner = level.where("not first").join(beyond, "after", "left").select(
            "item", *[(F.col(v) + F.coalesce(f"{v}_beyond", F.lit(0))).alias(v) for v in values])
        found = found.union(inner)
    return found
