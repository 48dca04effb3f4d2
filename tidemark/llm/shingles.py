"""Word and shingle hashes of whole texts, and hashed counts of them over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidemark.llm.common import portions, text_batches

COUNT_BLOCK = 1 << 14
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHasher:
    """64-bit hashes of the words of many texts at once.

    A-Z count as a-z. Words are what lies between white space (\\x20 and
    \\x09-\\x0D) or, with ``alphanumeric``, runs of ASCII letters, digits and all
    characters beyond ASCII. A word's hash is a polynomial in its bytes, so one
    running sum over all bytes gives every word's as a difference.
    """

    def __init__(self, alphanumeric: bool = False, chunk: int = 1 << 19):
        byte = np.arange(256)
        small = np.where((byte >= 0x41) & (byte <= 0x5A), byte + 0x20, byte)
        letters = (small >= 0x61) & (small <= 0x7A) | (byte >= 0x30) & (byte <= 0x39) | (byte >= 0x80)
        self.inside = letters if alphanumeric else (byte != 0x20) & ((byte < 0x09) | (byte > 0x0D))
        values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.values, self.chunk = values[small] * self.inside, chunk
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _hash(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word starts, its hash, and that of its last three bytes."""
        if len(data) > len(self.powers):
            self.powers = np.cumprod(np.full(len(data), MULTIPLIER))
            self.inverses = np.cumprod(np.full(len(data), np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))))
        edges = np.flatnonzero(np.diff(self.inside[data], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.powers[: len(data)])])
        tails = np.maximum(starts, ends - 3)
        return starts, *(mixed((sums[ends] - sums[at]) * self.inverses[at]) for at in (starts, tails))

    def words(self, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all words in order, of their last three bytes, and each text's number of words."""
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        found, at = [], 0
        while at < len(data):
            end = at + self.chunk
            while end < len(data) and self.inside[data[end - 1]]:  # never cut a word
                end += 1
            starts, *hashes = self._hash(data[at:end])
            found.append((starts + at, *hashes))
            at = end
        starts, hashes, tails = (np.concatenate(x) for x in zip(*found))
        bounds = np.cumsum([len(p) + 1 for p in parts])
        return hashes, tails, np.diff(np.searchsorted(starts, bounds), prepend=0)

    def __call__(self, texts) -> list[np.ndarray]:
        """The word hashes of each text."""
        hashes, _, sizes = self.words(texts)
        return np.split(hashes, np.cumsum(sizes)[:-1])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread what distinguishes two hashes over all bits."""
    x = (x ^ x >> np.uint64(32)) * MULTIPLIER
    return x ^ x >> np.uint64(29)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, in order; none if there are fewer words."""
    n = len(words) - size + 1
    if n < 1:
        return words[:0]
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found = (found ^ words[i : i + n]) * MULTIPLIER
        found ^= found >> np.uint64(29)
    return found


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles in order of their hashes; of fewer words than ``size``, the whole sequence is the only one."""
    return np.unique(shingles(words, min(size, len(words)))) if len(words) else words


def hashed_counts(docs: DataFrame, hashes: Callable[[pd.Series], list[np.ndarray]], buckets: int) -> np.ndarray:
    """How often each hash bucket occurs in the ``text`` of all documents.

    The table has ``buckets`` entries whatever the corpus holds. Each task adds
    up its own and sends it on in blocks; neighbouring partitions share a task,
    so that the number of tables follows the cores and not the files.
    """
    spark = docs.sparkSession
    text_batches(spark)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for texts in (part for batch in batches for part in portions(batch["text"])):
            found = hashes(texts)
            total += np.bincount((np.concatenate(found) % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        blocks = {i: total[i : i + COUNT_BLOCK] for i in range(0, buckets, COUNT_BLOCK)}
        yield pd.DataFrame({"block": list(blocks), "counts": [b.tobytes() for b in blocks.values()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in parts["counts"])
        return pd.DataFrame({"block": parts["block"][:1], "counts": [total.tobytes()]})

    schema = "block long, counts binary"
    tables = docs.select("text").coalesce(4 * spark.sparkContext.defaultParallelism).mapInPandas(count, schema)
    counts = np.zeros(buckets, np.int64)
    for row in tables.groupBy("block").applyInPandas(add, schema).collect():
        counts[row["block"] : row["block"] + COUNT_BLOCK] = np.frombuffer(row["counts"], np.int64)
    return counts
