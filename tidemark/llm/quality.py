"""Quality: document scores learnt from preference pairs (Bradley-Terry).

Each pair says that one document is better than another. A document's score is
linear in simple measures of its text, and the chance that ``a`` beats ``b`` is
``sigmoid(score(a) - score(b))``; the weights are fitted by logistic loss on the
differences of the measures, over all pairs of a good and a poor document. A
quantile of the scores then separates good from poor documents.

Null and empty texts have all measures at 0 and get the score that follows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import in_fold, saved, table, text_batches

MARKS = bytes(range(0x21, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x7F))
MEASURES = 12
PROSE_MARKS = b".,;:'\"-()?"
ODD_MARKS = bytes(m for m in MARKS if m not in PROSE_MARKS)
UPPER, DIGITS = bytes(range(0x41, 0x5B)), b"0123456789"
RANGE = 1 / 16  # of utility; inside it the chance to win a pair changes by less than 0.016
ROW, COLUMN = np.triu_indices(MEASURES + 1)


def measures(text: str | None) -> list[float]:
    """Shares of odd marks, capitals, digits, repeated words, neighbours and lines, over the whole text and its worst line."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    if not words:
        return [0.0] * MEASURES
    size, n = len(data), len(words)
    odd = size - len(data.translate(None, ODD_MARKS))
    capitals = size - len(data.translate(None, UPPER))
    digits = size - len(data.translate(None, DIGITS))
    counts = Counter(words)
    twice = sum(a == b for a, b in zip(words, words[1:]))
    worst_odd = worst_capitals = 0.0
    for x in set(lines):
        if len(x) >= 20:
            worst_odd = max(worst_odd, 1 - len(x.translate(None, ODD_MARKS)) / len(x))
            worst_capitals = max(worst_capitals, 1 - len(x.translate(None, UPPER)) / len(x))
    return [odd / size, capitals / size, digits / size, twice / n, max(counts.values()) / n, 1 - len(counts) / n,
            1 - len(set(lines)) / len(lines), worst_odd, worst_capitals, np.log1p(n), min(n, 20) / 20, size / n / 10]


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    steepness: float

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8)

    def utility(self, x: np.ndarray) -> np.ndarray:
        return (self.standard(x) * self.weights).sum(axis=1)

    def score(self, x: np.ndarray, at_cut: float) -> np.ndarray:
        """0 to 1, with ``at_cut`` at the quantile that separates good from poor."""
        z = self.steepness * (self.utility(x) - self.cut) + np.log(at_cut / (1 - at_cut))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _indifferent(good: bool) -> QualityModel:
    """With one label only there is nothing to prefer: every document is like the ones seen."""
    return QualityModel(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(MEASURES), -30.0 if good else 30.0, 1.0)


def _unfitted(means: np.ndarray, variances: np.ndarray) -> QualityModel:
    """From the means and variances of good and of poor documents, which count alike, as they do in pairs."""
    centre, scale = means.mean(axis=0), np.sqrt(variances.mean(axis=0) + means.var(axis=0)) + 1e-6
    return QualityModel(np.round(centre, 9), np.round(scale, 9), np.zeros(MEASURES), 0.0, 1.0)


def _range_sums(model: QualityModel, x: np.ndarray, good: np.ndarray) -> pd.DataFrame:
    """For each label and narrow range of utility: the sums, over its documents, of the products of two measures.

    The first measure is a constant 1, so the sums hold the number of documents and their plain sums too.
    """
    z = np.column_stack([np.ones(len(x)), model.standard(x)])
    ranges = np.floor(model.utility(x) / RANGE)
    products = pd.DataFrame(z[:, ROW] * z[:, COLUMN])
    return products.groupby([pd.Series(good, name="good"), pd.Series(ranges, name="range")]).sum()


def _all_pairs(sums: pd.DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a poor document, with its first and second derivatives.

    Documents of a range meet those of another together, at their mean utilities;
    the slope also follows how their measures vary with utility inside the range.
    """
    w, sides = np.append(0.0, weights), []
    for label in (True, False):
        part = sums.loc[label].to_numpy()
        products = np.empty((len(part), MEASURES + 1, MEASURES + 1))
        products[:, ROW, COLUMN] = products[:, COLUMN, ROW] = part
        total = products[:, 0]
        utility = total @ w / total[:, 0]
        sides.append((products, total, total[:, 0], utility, products @ w - total * utility[:, None]))
    goods, (poor, poor_total, n_poor, low, poor_drift) = sides
    loss, slope, curve = 0.0, np.zeros(MEASURES + 1), np.zeros((MEASURES + 1, MEASURES + 1))
    for at in range(0, len(goods[0]), 500):  # bounds the memory for pairs of ranges
        good, good_total, n_good, high, good_drift = (g[at : at + 500] for g in goods)
        gap = high[:, None] - low
        upset = np.exp(-np.logaddexp(0, gap))  # the chance that the poor document wins
        bend = upset * (1 - upset)
        loss += n_good @ np.logaddexp(0, -gap) @ n_poor
        slope += n_good @ upset @ poor_total - upset @ n_poor @ good_total
        slope += bend @ n_poor @ good_drift + n_good @ bend @ poor_drift
        cross = good_total.T @ bend @ poor_total
        curve += np.tensordot(bend @ n_poor, good, 1) + np.tensordot(n_good @ bend, poor, 1) - cross - cross.T
    pairs = goods[2].sum() * n_poor.sum()
    return float(loss / pairs), slope[1:] / pairs, curve[1:, 1:] / pairs


def _fit_weights(model: QualityModel, sums: Callable[[QualityModel], pd.DataFrame], decay: float, rounds: int = 100) -> None:
    """Set the weights by Newton's method; a step that makes the loss worse is halved.

    Weights are rounded, so that the order in which sums were added up does not show.
    """
    best, step, lowest = model.weights, np.zeros(MEASURES), np.inf
    for _ in range(rounds):
        loss, slope, curve = _all_pairs(sums(model), model.weights)
        loss += decay / 2 * model.weights @ model.weights
        if loss > lowest * 1.01:
            step = step / 2
        else:
            best, lowest, slope = model.weights, loss, slope + decay * model.weights
            step = -np.linalg.solve(curve + decay * np.eye(MEASURES), slope)
            if -slope @ step < 1e-9:
                break
        model.weights = np.round(best + step, 9)
    model.weights = best


def fit(x: np.ndarray, good: np.ndarray, poor_share: float, decay: float = 1e-4) -> QualityModel:
    """Fit on all pairs of a good and a poor document whose measures are in memory; ``fit_model`` does so for tables.

    ``poor_share`` is the share of poor documents among all labelled ones. The
    cut is the quantile of the scores, each label weighted by its true share,
    below which that share of the documents lies.
    """
    if good.all() or not good.any():
        return _indifferent(bool(good.all()))
    sides = x[good], x[~good]
    model = _unfitted(np.array([s.mean(axis=0) for s in sides]), np.array([s.var(axis=0) for s in sides]))
    _fit_weights(model, lambda m: _range_sums(m, x, good), decay)
    utility = model.utility(x)
    share = np.where(good, (1 - poor_share) / good.sum(), poor_share / (~good).sum())
    order = np.argsort(utility, kind="stable")
    at = min(int(np.searchsorted(np.cumsum(share[order]), poor_share)), len(order) - 2)
    model.cut = float(utility[order[at : at + 2]].mean())
    return model


def fit_model(docs: DataFrame, labels: DataFrame, decay: float = 1e-4) -> QualityModel:
    """Learn from every document that has a label (``doc_id``, ``quality`` 0 or 1), by all pairs of a good and a poor one.

    Each id counts once, with its largest label and, should its texts differ,
    the smallest measures. As many documents lie below the cut as are poor.
    """
    text_batches(docs.sparkSession)
    labelled = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    measured = docs.select("doc_id", measure("text").alias("x")).join(labelled, "doc_id")  # texts are not shuffled
    rows = saved(measured.groupBy("doc_id", "good").agg(F.min("x").alias("x")).select("good", "x"), "quality-measures")
    each = [F.col("x")[i] for i in range(MEASURES)]
    sides = rows.groupBy("good").agg(F.count("*").alias("n"), F.array(*map(F.avg, each)).alias("means"),
                                     F.array(*map(F.var_pop, each)).alias("variances")).orderBy("good").collect()
    if len(sides) < 2:
        return _indifferent(not sides or sides[0].good)
    model = _unfitted(np.array([s.means for s in sides]), np.array([s.variances for s in sides]))
    _fit_weights(model, lambda m: _table_sums(m, rows), decay)
    utility = F.pandas_udf(lambda x: pd.Series(model.utility(np.array(x.tolist()).reshape(-1, MEASURES))), "double")
    utilities, poor = saved(rows.select(utility("x").alias("value")), "quality-utilities"), sides[0].n
    model.cut = (value_at(utilities, poor - 1) + value_at(utilities, poor)) / 2
    return model


def _table_sums(model: QualityModel, rows: DataFrame) -> pd.DataFrame:
    """``_range_sums`` over a table of ``good`` and ``x``: each task adds up its documents, then Spark adds up the tasks."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            part = _range_sums(model, np.array(batch["x"].tolist()).reshape(-1, MEASURES), batch["good"].to_numpy(bool))
            total = part if total is None else pd.concat([total, part]).groupby(level=["good", "range"]).sum()
        if total is not None:
            yield total.index.to_frame().assign(sums=total.to_numpy().tolist())

    parts = rows.mapInPandas(add_up, "good boolean, range double, sums array<double>")
    added = vector_to_array(Summarizer.sum(array_to_vector("sums")))
    found = parts.groupBy("good", "range").agg(added.alias("sums")).toPandas().set_index(["good", "range"]).sort_index()
    return pd.DataFrame(found["sums"].tolist(), found.index)


def value_at(values: DataFrame, rank: int) -> float:
    """The ``value`` that has ``rank`` others before it in ascending order, found by counting in ever narrower ranges."""
    value = F.col("value")
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        part = F.floor((value - low) / (high - low) * 1000).alias("part")
        parts = values.where(value.between(low, high)).groupBy(part).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).orderBy("part").collect()
        for found in parts:
            if rank < found.n:
                break
            rank -= found.n
        low, high = found.low, found.high
    return low


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def measure(texts: pd.Series) -> pd.Series:
    return pd.Series([measures(t) for t in texts])


def quality(model: QualityModel, at_cut: float = 0.5):
    """A column function: the quality of a whole text from 0 to 1; good ones reach ``at_cut``."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measures(t) for t in texts]).reshape(-1, MEASURES), at_cut))

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fifth of the ids, split by checksum, is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    score = quality(fit_model(docs, labels.where(~held_out)), at_cut=0.3)
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
