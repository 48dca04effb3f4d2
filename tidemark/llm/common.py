"""Helpers shared by the text operators: fixed splits, bounded samples, saved tables, word caches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.lake import workspace

LONG_HASH = 1 << 31


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key, written as text, leaves ``fold`` when divided by ``folds``. Null counts as ''."""
    text = F.coalesce(key.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that every executor can reach, so a lost
    executor repeats only its own tasks.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` documents at a time to Python in this session.

    The default of 10,000 suits numbers; whole texts of that many documents
    would fill the memory of a worker. A smaller setting stays as it is.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def class_sample(labelled: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About ``per_class`` keys of each value of ``label`` (all, if there are fewer), chosen by hash.

    Rows whose key or label is null are left out and each key comes once, with
    its largest label. Nothing is sorted: the share of a class to keep follows
    from its count.
    """
    keyed = labelled.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
    sizes = keyed.groupBy(label).agg((F.lit(per_class * float(LONG_HASH)) / F.count("*")).alias("_below"))
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(LONG_HASH)) < F.col("_below")
    return keyed.join(sizes, label).where(chosen).select(key, label)


def sampled_texts(docs: DataFrame, sample: DataFrame, key: str = "doc_id") -> DataFrame:
    """The sampled keys with their labels and one whole text each.

    The sample's size is bounded by its parameter, not by the corpus, so it is
    broadcast and the texts of all other documents stay where they are.
    """
    label = next(c for c in sample.columns if c != key)
    text_batches(docs.sparkSession)
    texts = docs.select(key, "text").join(F.broadcast(sample), key)
    return texts.groupBy(key, label).agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))


class WordCache(dict):
    """Word to value, computed on first sight; emptied whenever it holds ``limit`` words."""

    def __init__(self, value: Callable, limit: int = 250_000):
        super().__init__()
        self.value, self.limit = value, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = self.value(word)
        return found


def portions(texts: pd.Series, characters: int = 250_000) -> Iterator[pd.Series]:
    """Consecutive parts of a batch of about so many characters, or one longer text, to bound what its arrays take."""
    sizes = np.array([len(t) if t is not None else 0 for t in texts], np.int64)
    part = (np.cumsum(sizes) - sizes) // characters
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.iloc[start:end]
