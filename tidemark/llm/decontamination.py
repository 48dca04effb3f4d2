"""Benchmark decontamination: find every passage of a benchmark item in the documents.

An item is cut into windows of ``window`` consecutive words; an item with fewer
words is one window. A document that holds a window holds all its shingles, so
the rarest one is all that needs to be joined:

1. Documents are reduced to the stretches in which as many shingles of the
   benchmark follow each other as the shortest window has. A bit table of
   bounded size tells them; what it lets through by chance fails later.
2. The shingles of these stretches are counted, which ranks them by rarity.
   Windows with a shingle that occurs nowhere are done.
3. Each other window joins the stretches on its rarest shingle. The shingle's
   place says where the window would start, and the words there are compared.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased. Items and documents without words (null, empty, only
punctuation) match nothing. Items that share an id count once; a null id reads
as the empty string. Equal texts are searched once, and each row is returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import portions, saved, table, text_batches
from tidemark.llm.shingles import WordHasher, hashed_counts, shingles

SHINGLE = 5


def text_key() -> Column:
    """Equal texts have equal keys; a null text counts as an empty one."""
    return F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct (``item``, ``words``): every window of every item, as word hashes."""

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
    def cut(texts: pd.Series) -> pd.Series:
        of = WordHasher(alphanumeric=True)
        found = [w.view(np.int64) for w in of(texts)]
        return pd.Series([[w[i : i + window] for i in range(max(len(w) - window, 0) + 1)] if len(w) else [] for w in found])

    item = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    return items.select(item.alias("item"), F.explode(cut("text")).alias("words")).distinct()


@F.pandas_udf(T.LongType())
def _word_count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    of = WordHasher(alphanumeric=True)
    for texts in batches:
        yield pd.Series(np.concatenate([of.words(part)[2] for part in portions(texts)]))


def shared_stretches(words: np.ndarray, doc: np.ndarray, known: np.ndarray, runs: dict[int, int]) -> list[tuple[int, int]]:
    """Where (start, end) shingles marked in ``known`` follow each other often enough, never beyond a document.

    ``doc`` numbers the document of each word; ``runs`` says for each size of
    shingle how many must follow each other.
    """
    depth = np.zeros(len(words) + 1, np.int64)
    for size, run in runs.items():
        grams = shingles(words, size)
        if len(grams):
            hit = known[(grams % np.uint64(len(known))).astype(np.int64)] & (doc[: len(grams)] == doc[size - 1 :])
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
            starts, ends = edges[::2], edges[1::2]
            enough = ends - starts >= run
            np.add.at(depth, starts[enough], 1)
            np.add.at(depth, ends[enough] + size - 1, -1)
    owner = np.where(np.cumsum(depth[:-1]) > 0, doc + 1, 0)
    edges = np.flatnonzero(np.diff(owner, prepend=0, append=0))
    return [(a, b) for a, b in zip(edges.tolist(), edges[1:].tolist()) if owner[a]]


def _stretches(known: np.ndarray, runs: dict[int, int]):
    """A column function: the stretches of a text that may hold windows, with the hashes of their words."""

    @F.pandas_udf("array<struct<at int, words array<long>>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = WordHasher(alphanumeric=True)
        for texts in batches:
            found: list[list] = []
            for part in portions(texts):
                words, _, sizes = of.words(part)
                first, doc = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(part)), sizes)
                found += (mine := [[] for _ in range(len(part))])
                for start, end in shared_stretches(words, doc, known, runs):
                    mine[doc[start]].append({"at": int(start - first[doc[start]]), "words": words[start:end].view(np.int64)})
            yield pd.Series(found, dtype=object)

    return find.asNondeterministic()  # otherwise it runs once more to filter out empty results


def _shingled(rows: DataFrame, size: int, window: int) -> DataFrame:
    """Every shingle of ``words``: its hash ``gram``, its ``place``, and the words ``around`` it, ``before`` of them ahead of it."""
    before = f"least(i, {window - size})"
    each = F.expr(f"""transform(sequence(0, size(words) - {size}), i -> struct(
        xxhash64(slice(words, i + 1, {size})) AS gram, i AS place, {before} AS before,
        slice(words, i + 1 - {before}, {2 * window - size}) AS around))""")
    others = [c for c in rows.columns if c != "words"]
    return rows.where(F.size("words") >= size).select(*others, F.explode(each).alias("g")).select(*others, "g.*")


def _hits(docs: DataFrame, items: DataFrame, windows: DataFrame, window: int, most_buckets: int) -> DataFrame:
    """``key`` of a text, ``begin``, ``end`` and ``window`` of every window found in it. ``windows``: window, words."""
    lengths = {r["n"]: r["count"] for r in windows.groupBy(F.size("words").alias("n")).count().collect()}
    runs: dict[int, int] = {}
    for n in lengths:
        size = min(SHINGLE, n)
        runs[size] = min(runs.get(size, n), n - size + 1)
    buckets = min(most_buckets, 1 << (64 * sum(lengths.values()) + 1).bit_length())
    of = WordHasher(alphanumeric=True)
    known = hashed_counts(items, lambda texts: [shingles(w, min(SHINGLE, len(w))) if len(w) else w for w in of(texts)], buckets) > 0

    found = docs.select(text_key().alias("key"), _stretches(known, runs)("text").alias("s")).where(F.size("s") > 0)
    found = found.groupBy("key").agg(F.first("s").alias("s")).select("key", F.explode("s").alias("s"))
    stretches = saved(found.select("key", "s.at", "s.words"), "stretches")

    hits = []
    for size in runs:
        grams = _shingled(stretches, size, window)
        own = windows.where(F.least(F.size("words"), F.lit(SHINGLE)) == size)
        counted = _shingled(own, size, window).select("window", "gram", "place").join(grams.groupBy("gram").count(), "gram")
        rarest = counted.groupBy("window").agg(F.count("*").alias("present"), F.min(F.struct("count", "gram", "place")).alias("r"))
        # A small table by the size of its files, so Spark broadcasts it; a large one is joined by sorting.
        prefixes = saved(own.join(rarest, "window").where(F.col("present") == F.size("words") - size + 1).select(
            "window", "words", "r.gram", F.col("r.place").alias("ahead")), "prefixes")
        same = F.when(F.col("before") >= F.col("ahead"),
                      F.slice("around", F.col("before") - F.col("ahead") + 1, F.size("words")) == F.col("words"))
        begin = F.col("at") + F.col("place") - F.col("ahead")
        hits.append(grams.join(prefixes, "gram").where(same).select(
            "key", begin.alias("begin"), (begin + F.size("words")).alias("end"), "window"))
    return saved(reduce(DataFrame.union, hits), "hits")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_buckets: int = 1 << 24) -> DataFrame:
    """Each document as a struct ``document``, with ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` lists where each hit stretch of words starts and ends, in turn.
    ``most_buckets`` bounds the bit table that picks stretches of documents; a
    benchmark too large for it lets more stretches through to the join.
    """
    text_batches(docs.sparkSession)
    documents = docs.select(F.struct("*").alias("document"), text_key().alias("key"), _word_count("text").alias("n_words"))
    nothing = F.array().cast("array<int>"), F.array().cast("array<string>")
    of_items = saved(item_windows(items, window), "item-windows")
    windows = saved(of_items.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "windows")
    if windows.isEmpty():
        return documents.select("document", "n_words", F.lit(0).cast("long").alias("n_hit"), nothing[0].alias("spans"), nothing[1].alias("items"))
    hits = _hits(docs.select("text"), items, windows, window, most_buckets)

    in_order = Window.partitionBy("key").orderBy("begin")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.groupBy("key", "begin").agg(F.max("end").alias("end")).withColumn("new", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int"))
    spans = spans.withColumn("span", F.sum("new").over(in_order)).groupBy("key", "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    spans = spans.groupBy("key").agg(F.sum(F.col("end") - F.col("begin")).alias("n_hit"),
                                     F.flatten(F.array_sort(F.collect_list(F.array("begin", "end")))).alias("spans"))
    names = hits.select("key", "window").distinct().join(windows, "window").join(of_items, "words")
    names = names.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = saved(spans.join(names, "key"), "texts-with-passages")
    return documents.join(found, "key", "left").select(
        "document", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", nothing[0]).alias("spans"), F.coalesce("items", nothing[1]).alias("items"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the words that belong to a benchmark passage, and a digest of the items found."""
    found = find_passages(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
