"""Language-model scores: a hashed maximum-entropy model with a class-factored softmax.

``P(word | context) = P(class | context) * P(word | class, context)``. A word's
class comes from its last letters. Within a class, the commonest words are
dealt into groups, and a word is found by two more choices: its group, then the
word. Each choice is a softmax over hashed features of the context: the previous
word, the one before it (a skip feature) and the pair of both. It starts from
the training counts, so a context that taught nothing leaves them as they are.

All other words of a class form one group, in which they follow their counts.
One count is kept there for all unseen words, so that every distribution sums
to one.

The counts cover every training text. The feature weights are fitted on all of
them too: in each round every task walks through its share of the documents by
gradient steps from the common weights, and the results are averaged.

A text is its words, cut at white space with A-Z lower-cased, and one end mark.
A null text is an empty one: the end mark alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import in_fold, portions, saved, table, text_batches
from tidemark.llm.shingles import WordHasher

CLASSES = 32
ROWS = 1 << 15
FEATURES = 3
END = 0  # the end mark: class 0, which no word has
BATCH = 16384
MIX = np.uint64(0x9E3779B97F4A7C15)


class Tokens:
    """Texts as one array of token ids and the position behind each text's end mark.

    An id is a hash of the word that holds its class, 1 to 31, in the lowest five bits.
    """

    def __init__(self):
        self.of = WordHasher()

    def __call__(self, texts) -> tuple[np.ndarray, np.ndarray]:
        hashes, tails, sizes = self.of.words(texts)
        classes = tails % np.uint64(CLASSES - 1) + np.uint64(1)
        ids = hashes // np.uint64(CLASSES) * np.uint64(CLASSES) + classes
        return np.insert(ids, np.cumsum(sizes), END), np.cumsum(sizes + 1)


def context_keys(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the features of each token's context; a text starts after two end marks."""
    one = np.concatenate([[np.uint64(END)], tokens[:-1]]) if len(tokens) else tokens
    one[ends[:-1]] = END
    two = np.concatenate([[np.uint64(END)], one[:-1]]) if len(tokens) else tokens
    two[ends[:-1]] = END
    return np.stack([one * MIX, (two + np.uint64(1)) * MIX, (one * MIX ^ two) * MIX])


@dataclass
class WordTree:
    """The choices that lead to a word: its class, its group in the class, the word in its group.

    Choice 0 is the class, choice ``1 + c`` the group in class ``c``, and
    ``CLASSES * (1 + c) + g`` the word in group ``g``. Group 0 holds the words
    that have no choice of their own. ``start`` has the log counts of all
    branches of each choice, ``words`` the words with an own choice in order,
    ``places`` the group and branch of each and ``rest`` the count of group 0.
    """

    words: np.ndarray
    places: np.ndarray
    start: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, known: WordCounts) -> WordTree:
        classes = (known.common % np.uint64(CLASSES)).astype(np.int64)
        order = np.lexsort((known.common, -known.common_n, classes))
        classes = classes[order]
        rank = np.arange(len(order)) - np.searchsorted(classes, classes)
        own = (rank < (CLASSES - 1) * CLASSES) & (classes != END)
        order, classes, places = order[own], classes[own], rank[own] + CLASSES
        n = known.common_n[order] + 1.0
        sizes = np.zeros((CLASSES * (CLASSES + 1), CLASSES))
        sizes[0] = known.class_tokens + known.class_distinct + 1
        sizes[0, END] = known.class_tokens[END] + 1  # no unseen token shares the end mark's class
        sizes[CLASSES * (1 + classes) + places // CLASSES, places % CLASSES] = n
        groups = np.bincount(classes * CLASSES + places // CLASSES, n, CLASSES * CLASSES).reshape(CLASSES, CLASSES)
        rest = groups[:, 0] = sizes[0] - groups.sum(axis=1)
        sizes[1 : 1 + CLASSES] = groups
        start = np.where(sizes > 0, np.log(np.maximum(sizes, 1) / np.maximum(sizes.sum(axis=1, keepdims=True), 1)), -40)
        by_word = np.argsort(known.common[order])
        return cls(known.common[order][by_word], places[by_word], start.astype(np.float32), rest)

    def choices(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The position in ``ids``, the choice and the branch taken, for all choices that lead to these tokens."""
        classes = (ids % np.uint64(CLASSES)).astype(np.int64)
        places = np.zeros(len(ids), np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, ids), len(self.words) - 1)
            places = np.where(self.words[at] == ids, self.places[at], 0)
        inner, own = np.flatnonzero(classes != END), np.flatnonzero(places)
        groups = places // CLASSES
        return (np.concatenate([np.arange(len(ids)), inner, own]),
                np.concatenate([np.zeros(len(ids), np.int64), 1 + classes[inner], CLASSES * (1 + classes[own]) + groups[own]]),
                np.concatenate([classes, groups[inner], places[own] % CLASSES]))


def feature_rows(keys: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Rows of the weight table, one for each feature of a context at a choice."""
    mixed = (keys ^ keys >> np.uint64(32)) + choices.astype(np.uint64) * MIX
    return (mixed * MIX >> np.uint64(64 - ROWS.bit_length() + 1)).astype(np.int64) + np.arange(FEATURES)[:, None] * ROWS


def branch_shares(weights: np.ndarray, z: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities of all branches, a row per choice, from their log counts ``z``, which they overwrite. Fitted weights are far from overflow."""
    for r in rows:
        z += weights.take(r, axis=0)
    np.exp(np.clip(z, -40, 40, out=z), out=z)
    z /= (z @ np.ones(CLASSES, np.float32))[:, None]
    return z


def learn(weights: np.ndarray, seen: np.ndarray, tree: WordTree, ids: np.ndarray, ends: np.ndarray, rate: float) -> None:
    """One gradient step per ``BATCH`` choices, in place. ``seen`` counts how often each row was used."""
    keys, (at, choices, branches) = context_keys(ids, ends), tree.choices(ids)
    for i in range(0, len(at), BATCH):
        c, b = choices[i : i + BATCH], branches[i : i + BATCH]
        rows = feature_rows(keys[:, at[i : i + BATCH]], c)
        step = branch_shares(weights, tree.start.take(c, axis=0), rows)
        step[np.arange(len(b)), b] -= 1
        for r in rows:
            order = np.argsort((r % ROWS).astype(np.uint16), kind="stable")  # 16 bits are sorted by digits
            first = np.flatnonzero(np.diff(r[order], prepend=-1))
            used, n = r[order[first]], np.diff(first, append=len(r)).astype(np.float32)
            slope = np.add.reduceat(step.take(order, axis=0), first, axis=0)
            seen[used] += n
            weights[used] -= slope * (rate / np.sqrt(seen[used] * n))[:, None]


def word_logs(weights: np.ndarray, tree: WordTree, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's choices: down to the word, or to the group of words without an own choice."""
    keys, (at, choices, branches) = context_keys(ids, ends), tree.choices(ids)
    logs = np.empty(len(at))
    for i in range(0, len(at), BATCH):
        c, b = choices[i : i + BATCH], branches[i : i + BATCH]
        shares = branch_shares(weights, tree.start.take(c, axis=0), feature_rows(keys[:, at[i : i + BATCH]], c))
        logs[i : i + BATCH] = np.log10(shares[np.arange(len(b)), b])
    return np.bincount(at, logs, len(ids))


def fit_weights(docs: DataFrame, tree: WordTree, rounds: int = 2, rate: float = 0.5) -> np.ndarray:
    """Feature weights from all ``docs``; each round reads its own part of them.

    Weights have a fixed size. Neighbouring partitions share a task, so the
    number of weight tables follows the cores, not the files. A row of the
    table is averaged by how often each task used it.
    """
    spark, weights = docs.sparkSession, np.zeros((FEATURES * ROWS, CLASSES), np.float32)
    block = 1 << 10
    schema = "block int, weights binary, seen binary"

    for part in range(rounds):
        start = weights

        def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen, tokens = start.copy(), np.zeros(len(start), np.float32), Tokens()
            for texts in (part for batch in batches for part in portions(batch["text"], 1_000_000)):
                learn(own, seen, tree, *tokens(texts), rate)
            own = own.astype(np.float16)  # half the bytes to shuffle; averages are taken in full precision
            blocks = [i for i in range(0, len(own), block) if seen[i : i + block].any()]
            yield pd.DataFrame({"block": blocks, "weights": [own[i : i + block].tobytes() for i in blocks],
                                "seen": [seen[i : i + block].tobytes() for i in blocks]})

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            seen = [np.frombuffer(x, np.float32) for x in rows["seen"]]
            total = sum(np.frombuffer(w, np.float16).reshape(-1, CLASSES) * n[:, None].astype(np.float64) for w, n in zip(rows["weights"], seen))
            return pd.DataFrame({"block": rows["block"][:1], "weights": [total.astype(np.float32).tobytes()],
                                 "seen": [sum(n.astype(np.float64) for n in seen).astype(np.float32).tobytes()]})

        share = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(rounds)) == part)
        walked = share.select("text").coalesce(4 * spark.sparkContext.defaultParallelism).mapInPandas(walk, schema)
        weights = weights.copy()
        for row in walked.groupBy("block").applyInPandas(add, schema).collect():
            seen = np.frombuffer(row["seen"], np.float32)[:, None]
            at = slice(row["block"], row["block"] + block)
            mean = np.frombuffer(row["weights"], np.float32).reshape(-1, CLASSES) / np.maximum(seen, 1)
            weights[at] = np.where(seen > 0, mean, weights[at])
    return weights


def token_counts(docs: DataFrame, hold: int = 1_000_000) -> DataFrame:
    """``token`` and ``n`` over all texts; a task holds at most about ``hold`` distinct tokens at once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, keys, n = Tokens(), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for texts in (part for batch in batches for part in portions(batch["text"], 1_000_000)):
            found, times = np.unique(tokens(texts)[0], return_counts=True)
            keys, at = np.unique(np.concatenate([keys, found]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, times]), len(keys)).astype(np.int64)
            if len(keys) > hold:
                yield pd.DataFrame({"token": keys.view(np.int64), "n": n})
                keys, n = keys[:0], n[:0]
        yield pd.DataFrame({"token": keys.view(np.int64), "n": n})

    counted = docs.select("text").mapInPandas(count, "token long, n long")
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class WordCounts:
    """Totals of the training counts, and the counts of the commonest tokens."""

    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_distinct: np.ndarray
    common: np.ndarray
    common_n: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, most_common: int) -> WordCounts:
        by_class = counts.groupBy(F.pmod("token", F.lit(CLASSES)).alias("c")).agg(F.sum("n"), F.count("*")).collect()
        sums = np.zeros((2, CLASSES))
        for c, n, distinct in by_class:
            sums[:, c] = n, distinct
        # An eighth of a doubling per step: the histogram stays short whatever the counts.
        level = F.floor(F.log2("n") * 8)
        left, lowest = most_common, None
        for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
            if row["count"] > left:
                break
            left, lowest = left - row["count"], row["level"]
        rows = counts.where(level >= lowest if lowest is not None else F.lit(False)).select("token", "n").toArrow()
        keys = rows["token"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return cls(int(sums[0].sum()), int(sums[1].sum()), *sums, keys[order], rows["n"].to_numpy().astype(np.int64)[order])


def likelihood(docs: DataFrame, training: Column, most_common: int = 500_000) -> DataFrame:
    """``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every text.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of a plain word count with one added. Counts of the ``most_common`` tokens
    travel with the tasks; the others are joined.
    """
    text_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    learnt = docs.where("training")
    counts = saved(token_counts(learnt), "token-counts")
    known = WordCounts.of(counts, most_common)
    tree = WordTree.of(known)
    weights, rest, own = fit_weights(learnt, tree), np.log10(np.maximum(tree.rest, 1)), np.isin(known.common, tree.words)
    schema = "n_tokens long, n_known long, count_logs double, choice_logs double, rare array<long>"

    def scores(tokens: Tokens, common_logs: np.ndarray, texts: pd.Series) -> pd.DataFrame:
        ids, ends = tokens(texts)
        starts, sizes = np.concatenate([[0], ends[:-1]]).astype(np.int64), np.diff(ends, prepend=0)
        # A word's count is its share of its group, unless the choices already end at the word.
        logs, shared = word_logs(weights, tree, ids, ends), rest[(ids % np.uint64(CLASSES)).astype(np.int64)]
        if len(known.common):
            at = np.minimum(np.searchsorted(known.common, ids), len(known.common) - 1)
            found = known.common[at] == ids
            count_logs = np.where(found, common_logs[at], 0.0)
            shared = np.where(found & own[at], count_logs, shared)
        else:
            found, count_logs = np.zeros(len(ids), bool), np.zeros(len(ids))
        rare = [ids[a:b][~found[a:b]].view(np.int64) for a, b in zip(starts, ends)]
        return pd.DataFrame({"n_tokens": sizes, "n_known": np.add.reduceat(found, starts, dtype=np.int64),
                            "count_logs": np.add.reduceat(count_logs, starts),
                            "choice_logs": np.add.reduceat(logs - shared, starts), "rare": rare})

    @F.pandas_udf(schema)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens, common_logs = Tokens(), np.log10(known.common_n + 1.0)
        for texts in batches:
            yield pd.concat([scores(tokens, common_logs, part) for part in portions(texts, 1_000_000)], ignore_index=True)

    scored = docs.select("doc_id", "training", score("text").alias("s")).select("doc_id", "training", "s.*")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
    rest = rare.join(counts, "token").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    count_logs = F.col("count_logs") + F.coalesce("more_logs", F.lit(0.0))
    every = float(np.log10(known.tokens + known.distinct + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (count_logs - F.col("n_tokens") * every).alias("base_score"),
        (count_logs + F.col("choice_logs")).alias("score"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; one seventh of the ids, split by checksum, is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    scored = likelihood(docs, ~in_fold(F.col("doc_id"), 7, 2))
    return scored.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
