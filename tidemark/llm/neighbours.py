"""Nearest neighbours by cosine: a block matrix join on int8 tiles, made exact in float.

Queries and candidates are dealt into blocks, and every pair of blocks meets in
one group. There both sides are quantised to 8 bits and multiplied tile by
tile. The rounding error of a vector is known, so each product gives a lower
and an upper bound of the true cosine; only pairs whose upper bound reaches the
k-th best lower bound are computed again from the original vectors. A heap per
query merges the tiles, and a ranking merges the blocks.

Vectors that are null, empty, zero or hold a null or non-finite component take
no part. Only vectors of equal length are compared. Of repeated ids the smallest
vector counts. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved, table

TILE = 1024
FOUND = "query_id long, vec_id long, score double"


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, their scales, and the length of what rounding took away."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def block_nearest(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best candidates of each query within one pair of blocks, as (query, candidate, cosine)."""
    q_norm, c_norm = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    q8, q_scale, q_error = quantise(q / q_norm[:, None])
    c8, c_scale, c_error = quantise(c / c_norm[:, None])
    # Products of 8-bit integers are whole numbers; float32 holds their sums exactly up to 1,040 components.
    exact = np.float32 if q.shape[1] <= 1040 else np.float64
    best: list[list[tuple]] = [[] for _ in q_ids]
    for i in range(0, len(q_ids), TILE):
        rows = slice(i, i + TILE)
        left = q8[rows].astype(exact)
        floor = np.full(len(left), -np.inf)
        for j in range(0, len(c_ids), TILE):
            columns = slice(j, j + TILE)
            near = (left @ c8[columns].astype(exact).T) * q_scale[rows, None] * c_scale[columns]
            error = q_error[rows, None] + (1 + q_error[rows, None]) * c_error[columns] + 1e-9
            near[q_ids[rows, None] == c_ids[columns]] = -np.inf
            if near.shape[1] >= k:
                floor = np.maximum(floor, np.partition(near - error, -k, axis=1)[:, -k])
            a, b = np.nonzero((near + error >= floor[:, None]) & np.isfinite(near))
            if not len(a):
                continue
            score = np.einsum("ij,ij->i", q[i + a], c[j + b]) / (q_norm[i + a] * c_norm[j + b])
            cuts = np.flatnonzero(np.diff(a)) + 1
            for who, s, ids in zip(a[np.r_[0, cuts]], np.split(score, cuts), np.split(-c_ids[j + b], cuts)):
                heap = best[i + who] = heapq.nlargest(k, [*best[i + who], *zip(s.tolist(), ids.tolist())])
                if len(heap) == k:
                    floor[who] = max(floor[who], heap[-1][0])
    return [(int(q_ids[i]), -other, score) for i, heap in enumerate(best) for score, other in heap]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 8192) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` rows nearest to each query.

    ``block`` bounds the rows of either side that meet in one group. Every
    query meets every block of candidates, and every candidate every block of
    queries, so the rows sent grow with both counts divided by ``block``.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0))
    usable = saved(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    sizes = usable.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    slabs, groups = (max(1, -(-n // block)) for n in sizes)

    def dealt(rows: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))).alias(other)
        return rows.select("vec_id", "embedding", F.size("embedding").alias("width"), place, every)

    def match(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        sides = [(side["vec_id"].to_numpy(), np.array(side["embedding"].tolist(), np.float64)) for side in (q, c)]
        return pd.DataFrame(block_nearest(*sides[0], *sides[1], k), columns=["query_id", "vec_id", "score"])

    key = ["width", "q_block", "c_block"]
    queries = dealt(usable.where(is_query), "q_block", groups, "c_block", slabs).groupBy(*key)
    found = queries.cogroup(dealt(usable, "c_block", slabs, "q_block", groups).groupBy(*key)).applyInPandas(match, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every embedding whose id is divisible by 50."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
