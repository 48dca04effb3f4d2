"""Fingerprints of texts whose likeness estimates how much of their words two texts share.

Each text is a set of words weighted by their counts. Consistent weighted
sampling draws, for every position of a fingerprint, one word and a level of its
weight from gamma-distributed numbers that depend on the word alone. Two texts
draw the same at a position with a probability equal to the generalised Jaccard
similarity of their weights: the sum of the smaller weight of each word over
the sum of the larger.

Words are runs of other characters than ASCII white space, with A-Z in lower
case. Null texts count as empty, and texts without words hold the empty word
once, so they are alike among themselves and to nothing else. Equal texts have
equal fingerprints, repeated rows and all. Very long texts are sampled in parts.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import portions


def _gamma_quantiles(n: int) -> np.ndarray:
    """The middles of n equally likely parts of the gamma distribution of shape 2."""
    x = np.linspace(0, 30, 300_000)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


class WeightedSampler:
    """Draws the fingerprints of many texts at once, ``block`` pairs of text and word at a time."""

    def __init__(self, samples: int, block: int = 1 << 16):
        self.samples, self.block = samples, block
        # The bits of a word at a position are the halves of its hash times the position's two odd numbers.
        self.factors = np.random.default_rng(12).integers(1 << 31, size=(2, samples)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
        # Every pair of 256 widths of the levels and 256 shifts, and what it makes of the rank of a word that occurs once.
        self.widths = np.repeat(_gamma_quantiles(256), 256).astype(np.float32)
        self.shifts = np.tile((np.arange(256) + 0.5) / 256, 256).astype(np.float32)
        self.once = -np.exp(self.widths * (self.shifts - 1))

    def draw(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per word hash and position, a number whose smallest wins: 20 bits of its rank, then 12 of a code of word and level.

        Of the 64 bits of a word at a position, 48 give two uniform numbers,
        whose product gives the rank's gamma-distributed part, and 16 choose
        how wide the levels of its weight are and how they are shifted.
        """
        one, other = (words.view(np.uint32).reshape(-1, 2)[:, k, None] * self.factors[k] for k in (0, 1))
        one ^= one >> np.uint32(16)
        other ^= other >> np.uint32(16)
        levels = other & np.uint32(0xFFFF)
        other >>= np.uint32(16)
        ranks = (one.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-32)
        ranks *= (other.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-16)
        np.log(np.minimum(ranks, np.float32(1 - 2.0**-24), out=ranks), out=ranks)
        ranks *= self.once.take(levels)
        codes = np.repeat((words >> np.uint64(20)).astype(np.uint32)[:, None], self.samples, axis=1)
        # A word that occurs once is always at level 0.
        often = np.flatnonzero(counts > 1)
        widths, shifts = self.widths[levels[often]], self.shifts[levels[often]]
        level = np.floor(np.log(counts[often].astype(np.float32))[:, None] / widths + shifts)
        ranks[often] *= np.exp(-widths * level)
        codes[often] += level.astype(np.uint32) * np.uint32(0x9E3)
        return (ranks.view(np.uint32) << np.uint32(1) & np.uint32(0xFFFFF000)) | (codes & np.uint32(0xFFF))

    def fingerprints(self, texts) -> np.ndarray:
        """One row of samples a text."""
        words = [(t or "").encode().lower().split() or [b""] for t in texts]
        of_text = np.repeat(np.arange(len(words)), [len(w) for w in words])
        numbers, hashes = pd.factorize(hash_array(np.array(list(chain.from_iterable(words)), object), categorize=False))
        held, counts = np.unique(of_text * len(hashes) + numbers, return_counts=True)
        of_text, numbers = np.divmod(held, len(hashes))
        best = np.full((len(words), self.samples), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(held), self.block):
            part = slice(at, at + self.block)
            pairs, row = np.unique(numbers[part] << 32 | counts[part], return_inverse=True)
            drawn = np.concatenate([self.draw(hashes[some >> 32], some & 0xFFFFFFFF)
                                    for some in np.array_split(pairs, len(pairs) // 256 + 1)])
            starts = np.flatnonzero(np.diff(of_text[part], prepend=-1))
            for text, of_words in zip(of_text[part][starts], np.split(row, starts[1:])):
                np.minimum(best[text], drawn[of_words].min(axis=0), out=best[text])
        return (best & np.uint32(0xFFF)).astype(np.uint16)


def fingerprints(samples: int = 128):
    """A column function: the fingerprints of an array of texts, two bytes a sample.

    Versions of one text belong in one array, as what is drawn for a word then serves all of them.
    """

    @F.pandas_udf("array<binary>")
    def draw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = WeightedSampler(samples)
        for arrays in batches:
            texts = pd.Series(list(chain.from_iterable(arrays)), dtype=object)
            drawn = [row.tobytes() for part in portions(texts, 1_000_000) if len(part) for row in sampler.fingerprints(part)]
            ends = np.cumsum([len(a) for a in arrays])
            yield pd.Series([drawn[end - len(a) : end] for a, end in zip(arrays, ends)])

    return draw


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """The share of equal samples of two fingerprints, from 0 to 1; null if either is null."""
    both = (one.notna() & other.notna()).to_numpy()
    out = np.full(len(one), np.nan)
    if both.any():
        a, b = (np.frombuffer(b"".join(s[both]), np.uint16).reshape(both.sum(), -1) for s in (one, other))
        out[both] = (a == b).mean(axis=1)
    return pd.Series(out).astype(object).where(both, None)
