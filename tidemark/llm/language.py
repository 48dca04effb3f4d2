"""Language identification: words first, then shorter and shorter character n-grams.

A word seen in training is scored by its log frequency in each language. An unseen
word is scored by its character n-grams: by the longest length of which it
holds a known one, down to single letters. Each word then shares out one vote
by these scores, and the language with most votes wins; ties go to the first
by name.

Texts without any letter, and null, are ``und`` with score 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import class_sample, in_fold, portions, sampled_texts, table

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``words`` and ``grams`` number the rows of ``likelihoods``: log frequencies, one column a language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    likelihoods: np.ndarray
    longest: int

    def rows(self, word: str) -> list[int]:
        """The row of a known lower-case word, or else of its longest known character n-grams."""
        if word in self.words:
            return [self.words[word]]
        padded = f"<{word}>"
        for n in range(self.longest, 0, -1):
            pieces = [padded[i : i + n] for i in range(len(padded) - n + 1)]
            if found := [self.grams[p] for p in pieces if p in self.grams]:
                return found
        return []


def n_grams(word: str, longest: int) -> list[str]:
    padded = f"<{word}>"
    return [padded[i : i + n] for n in range(1, longest + 1) for i in range(len(padded) - n + 1)]


def log_frequencies(counts: list[Counter], keys: list[str]) -> np.ndarray:
    """Per key, the log of its smoothed share of each language's total."""
    found = np.array([[c[k] for c in counts] for k in keys], float).reshape(len(keys), len(counts))
    return np.log(found + 0.5) - np.log(found.sum(axis=0) + 0.5 * len(keys))


def fit(texts: list[str], langs: list[str], max_words: int = 50_000, longest: int = 4, min_count: int = 3) -> LanguageModel:
    """Count words and character n-grams per language.

    The ``max_words`` commonest words seen at least ``min_count`` times are
    kept whole; all words, each counted once, teach the n-grams.
    """
    languages = sorted(set(langs))
    words = {lang: Counter() for lang in languages}
    for text, lang in zip(texts, langs):
        words[lang].update(WORD.findall(text.lower()))
    grams = [Counter(g for w in words[lang] for g in n_grams(w, longest)) for lang in languages]
    words = [words[lang] for lang in languages]
    total = sum(words, Counter())
    known = sorted((w for w, n in total.items() if n >= min_count), key=lambda w: (-total[w], w))[:max_words]
    pieces = sorted(g for g, n in sum(grams, Counter()).items() if n >= min_count)
    return LanguageModel(languages, {w: i for i, w in enumerate(known)}, {g: i for i, g in enumerate(pieces, len(known))},
                         np.vstack([log_frequencies(words, known), log_frequencies(grams, pieces)]), longest)


class WordVotes:
    """How strongly each word speaks for each language, kept between batches up to ``limit`` words."""

    def __init__(self, model: LanguageModel, limit: int = 50_000):
        self.model, self.limit = model, limit
        self.clear()

    def clear(self):
        self.numbers: dict[str, int] = {}
        self.votes = np.zeros((0, len(self.model.languages)))

    def of(self, texts) -> list[np.ndarray]:
        """Per text, the sum of its words' votes; a word with letters has one vote to share out."""
        if len(self.numbers) > self.limit:
            self.clear()
        numbers, new, batch = self.numbers, [], []
        for text in texts:
            words = WORD.findall((text or "").lower())
            for w in words:
                if w not in numbers:
                    numbers[w] = len(numbers)
                    new.append(w)
            batch.append([numbers[w] for w in words])
        rows = [self.model.rows(w) for w in new]
        sizes = np.array([len(r) for r in rows], int)
        of_word = np.repeat(np.arange(len(new)), sizes)
        taken = self.model.likelihoods[np.array([i for r in rows for i in r], int)]
        mean = np.column_stack([np.bincount(of_word, column, len(new)) for column in taken.T]) if len(new) else self.votes[:0]
        mean = mean / np.maximum(sizes, 1)[:, None]
        votes = np.exp(mean - mean.max(axis=1, keepdims=True))
        votes /= votes.sum(axis=1, keepdims=True)
        votes[[not any(map(str.isalpha, w)) for w in new]] = 0
        self.votes = np.concatenate([self.votes, votes])
        return [self.votes[ids].sum(axis=0) for ids in batch]


def fit_model(docs: DataFrame, labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from a hash sample of about ``per_language`` documents of each non-null ``lang`` of ``labelled``."""
    rows = sampled_texts(docs, class_sample(labelled.select("doc_id", "lang"), "lang", per_language))
    rows = rows.orderBy("doc_id").toPandas()
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def language(model: LanguageModel):
    """A column function: ``lang`` and ``score``, the share of the words' votes that the language got (0 to 1)."""

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordVotes(model)
        for texts in batches:
            sums = [v for part in portions(texts) for v in words.of(part)] if model.languages else [np.zeros(1)] * len(texts)
            yield pd.DataFrame({
                "lang": [model.languages[int(v.argmax())] if v.any() else UNDETERMINED for v in sums],
                "score": [float(v.max() / v.sum()) if v.any() else 0.0 for v in sums]})

    return identify


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify every document's language; one quarter of the ids, split by checksum, is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    identify = language(fit_model(docs, docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
