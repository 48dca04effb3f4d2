"""Toxicity: sentence scores learnt from document labels, combined by noisy-or.

A document is a bag of sentences and is toxic when at least one of them is:
``P(toxic) = 1 - prod(1 - p(sentence))``. Only documents carry labels, so the
weights are fitted through that product (multiple-instance learning); the
fitted sentence scores then show where the offence lies.

Null and empty texts have no sentence and score 0. Repeated rows score alike.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import WordCache, class_sample, in_fold, sampled_texts, table

SENTENCE = re.compile(r"[^.!?\n]+")
PUNCTUATION = "\"'()[]{}<>,;:*|#$%&-_/\\"
PREFIXES = (4, 5, 6)


def word_features(word: str) -> list[str]:
    """The word and its first letters, so that inflected forms share weights."""
    word = word.strip(PUNCTUATION)
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)] if word else []


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def word_weights(self) -> WordCache:
        known = self.weights.get
        return WordCache(lambda w: sum(known(f, 0.0) for f in word_features(w)), 50_000)


def sentence_scores(text: str | None, words: WordCache, bias: float) -> np.ndarray:
    """The probability that each sentence of a whole text is toxic."""
    weight = words.__getitem__
    evidence = [sum(map(weight, set(s.split()))) for s in SENTENCE.findall((text or "").lower())]
    return probability(np.array(evidence, float), bias)


def probability(evidence: np.ndarray, bias: float) -> np.ndarray:
    """Of a sentence with the given sum of weights; without any telling word it is 0, so length alone is no offence."""
    return np.where(evidence > 0, 1 / (1 + np.exp(-np.clip(bias + evidence, -30, 30))), 0.0)


def noisy_or(scores: np.ndarray) -> float:
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def _telling(bags: list[list[str]], toxic: np.ndarray, evidence: float) -> dict[str, int]:
    """Numbered features whose documents are toxic too often for chance, by a log-likelihood ratio of ``evidence``."""
    seen = Counter(), Counter()
    for sentences, label in zip(bags, toxic):
        seen[int(label)].update({f for w in {w for s in sentences for w in s.split()} for f in word_features(w)})
    share, found = toxic.mean(), []
    for f, bad in seen[1].items():
        clean = seen[0][f]
        expected = (bad + clean) * share
        ratio = bad * np.log(bad / expected) + (clean * np.log(clean / (bad + clean - expected)) if clean else 0)
        if bad > expected and ratio > evidence:
            found.append(f)
    return {f: i for i, f in enumerate(sorted(found))}


def fit(texts: list[str], labels: list[int], rounds: int = 200, rate: float = 0.3, evidence: float = 8.0,
        decay: float = 2e-5) -> ToxicityModel:
    """Fit the sentence weights by Adagrad on the documents' noisy-or likelihood.

    Weights stay at or above 0: harmless words around an insult cannot hide it.
    """
    bags = [(SENTENCE.findall(text.lower()), label) for text, label in zip(texts, labels)]
    toxic = np.array([label for sentences, label in bags if sentences], bool)
    bags = [sentences for sentences, _ in bags if sentences]
    if toxic.all() or not toxic.any():  # one label only, or none: nothing can be learnt, so every text scores 0
        return ToxicityModel({}, 0.0)
    use = _telling(bags, toxic, evidence)
    known = WordCache(lambda w: [use[f] for f in word_features(w) if f in use])
    rows = [[i for w in set(s.split()) for i in known[w]] for bag in bags for s in bag]
    sentence = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    w_at = np.array([i for r in rows for i in r], np.int64)
    starts = np.cumsum([0, *(len(b) for b in bags)])[:-1]
    doc = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    w, bias, seen, bias_seen = np.full(len(use), 0.1), -3.0, np.full(len(use), 1e-6), 1e-6
    balance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    for _ in range(rounds):
        p = probability(np.bincount(sentence, w[w_at], len(rows)), bias)
        clean = np.exp(np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-9)), starts))
        pull = p * (np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0) * balance)[doc]
        step = np.bincount(w_at, pull[sentence], len(use)) + decay
        seen += step**2
        w = np.maximum(w - rate * step / np.sqrt(seen), 0)
        bias_seen += pull.sum() ** 2
        bias -= rate * pull.sum() / np.sqrt(bias_seen)
    return ToxicityModel({f: float(w[i]) for f, i in use.items() if w[i] > 0}, float(bias))


def fit_model(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Learn from a hash sample of about ``per_class`` documents of each label (``doc_id``, ``toxic``)."""
    rows = sampled_texts(docs, class_sample(labels, "toxic", per_class)).orderBy("doc_id").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity(model: ToxicityModel):
    """A column function: the probability that a whole text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        words = model.word_weights()
        return pd.Series([noisy_or(sentence_scores(t, words, model.bias)) for t in texts], dtype="float64")

    return score


def offending_sentences(model: ToxicityModel, threshold: float = 0.5):
    """A column function: the sentences of a text that score at least ``threshold``, in order."""

    @F.pandas_udf("array<struct<sentence int, score double, text string>>")
    def find(texts: pd.Series) -> pd.Series:
        words, found = model.word_weights(), []
        for text in texts:
            sentences, scores = SENTENCE.findall(text or ""), sentence_scores(text, words, model.bias)
            found.append([{"sentence": int(i), "score": float(scores[i]), "text": sentences[i]}
                          for i in np.flatnonzero(scores >= threshold)])
        return pd.Series(found)

    return find


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fifth of the ids, split by checksum, is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    score = toxicity(fit_model(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
