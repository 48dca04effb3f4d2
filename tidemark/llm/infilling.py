"""Fill-in-the-middle: cut a text in three and put the middle last, so that a model learns to fill gaps.

Cuts are given in code points, while texts are stored as UTF-8. A learned index
turns one into the other: straight segments map the rank of a code point to its
byte offset with a bounded error, and a stored byte a rank makes that exact. It
takes one byte a code point instead of the eight of a plain table of offsets.

Null texts count as empty. Empty texts, and those that already hold one of the
marks, stay plain. Repeated rows are each handled alike, as the cuts follow
from the id alone; a null id counts as ''. An empty table gives no rows. Very
long texts are indexed in blocks, so they take little more memory than their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import portions, table, text_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class RankIndex:
    """Increasing offsets by rank: a few straight segments and one signed byte a rank."""

    def __init__(self, error: int = 126):
        self.error, self.size = error, 0
        self.ranks, self.offsets, self.slopes, self.residuals = [], [], [], []

    def extend(self, offsets: np.ndarray) -> None:
        """Add the offsets of the next ranks, starting a new segment wherever one line cannot reach them all."""
        start = 0
        while start < len(offsets):
            slope, length = self._segment(offsets[start:])
            predicted = np.rint(slope * np.arange(length)).astype(np.int64) + offsets[start]
            self.ranks.append(self.size)
            self.offsets.append(int(offsets[start]))
            self.slopes.append(slope)
            self.residuals.append((offsets[start : start + length] - predicted).astype(np.int8))
            self.size += length
            start += length

    def _segment(self, offsets: np.ndarray) -> tuple[float, int]:
        """The slope of the longest line from the first offset that misses no later one by more than the error."""
        low, high, done, step = 0.0, np.inf, 1, 1024
        while done < len(offsets):
            rise = offsets[done : done + step] - offsets[0]
            run = np.arange(done, done + len(rise))
            lows = np.maximum(np.maximum.accumulate((rise - self.error) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + self.error) / run), high)
            fits = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(rise)
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            done += fits
            if fits < len(rise):
                break
            step *= 2
        return (low + high) / 2 if done > 1 else 0.0, done

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of some ranks: each is predicted by its segment, then put right."""
        if isinstance(self.residuals, list):
            self.residuals = np.concatenate(self.residuals)
            self.ranks, self.offsets, self.slopes = map(np.array, (self.ranks, self.offsets, self.slopes))
        at = np.searchsorted(self.ranks, ranks, "right") - 1
        predicted = np.rint(self.slopes[at] * (ranks - self.ranks[at])).astype(np.int64) + self.offsets[at]
        return predicted + self.residuals[ranks]


def index_text(data: bytes, block: int = 1 << 20) -> RankIndex:
    """Index where each code point of UTF-8 text starts, and where the text ends."""
    index, units = RankIndex(), np.frombuffer(data, np.uint8)
    for at in range(0, len(units), block):
        index.extend(np.flatnonzero((units[at : at + block] & 0xC0) != 0x80) + at)
    index.extend(np.array([len(units)]))
    return index


@F.pandas_udf(T.StringType())
def _arranged(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Texts cut after ``first`` and ``second`` code points, put in the order of their form."""
    for texts, forms, firsts, seconds in batches:
        out = texts.copy()
        for part in portions(texts[forms != "plain"]):
            if part.empty:
                continue
            data = "".join(part).encode()
            index = index_text(data)
            ends = np.cumsum([len(t) for t in part])
            starts = np.concatenate([[0], ends[:-1]])
            cuts = np.stack([starts, starts + firsts[part.index], starts + seconds[part.index], ends], axis=1)
            for row, (a, b, c, d) in zip(part.index, index[cuts.astype(np.int64).ravel()].reshape(-1, 4).tolist()):
                prefix, middle, suffix = data[a:b].decode(), data[b:c].decode(), data[c:d].decode()
                if forms[row] == "psm":
                    out[row] = f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
                else:
                    out[row] = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        yield out


def fill_in_middle(docs: DataFrame, seed: str = "1", per_cent: int = 90, suffix_first_per_cent: int = 20) -> DataFrame:
    """Rearrange ``per_cent`` of the texts: prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).

    Both cuts, and whether and how a text is rearranged, follow from a hash of
    the seed and the id, so reruns agree. Returns doc_id, n (code points),
    form, prefix_chars, middle_chars (null if plain) and output.
    """
    text_batches(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
            .withColumn("n", F.char_length("text").cast("long")))
    one, other = (number[i] % (F.col("n") + 1) for i in (0, 1))
    rows = rows.select(
        "doc_id", "text", "n", F.least(one, other).alias("first"), F.greatest(one, other).alias("second"),
        F.when((F.col("n") == 0) | marked | (number[2] % 100 >= per_cent), "plain")
        .when(number[3] % 100 < suffix_first_per_cent, "spm").otherwise("psm").alias("form"))
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
        F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"),
        _arranged("text", "form", "first", "second").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an output and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document; return the digests of the outputs and of the texts rebuilt from them."""
    made = fill_in_middle(table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
