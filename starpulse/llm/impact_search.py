"""Exact top-k inner-product search over an impact-ordered index.

A vector's integer components are its postings.  The index keeps them in
segments by size, largest first, and adds one segment after the other to every
score.  What is still missing from a score is bounded by the norms of the query
and of the vector's remaining components.  Vectors that cannot reach the k-th
best score by that bound drop out; once few are left, they are scored exactly.
The bound is a proof, so the result never depends on when a search stops.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INDEX_ROWS = 8192
QUERY_ROWS = 1024
SEGMENTS = 5
FEW = 64
FOUND = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null for a vector that is null or has a null or non-finite component."""
    valid = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class ImpactIndex:
    """One block of vectors as segments of descending impact, each with the norm of what follows it."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors)
        positive = size[size > 0]
        levels = np.unique(np.quantile(positive, np.arange(1, SEGMENTS) / SEGMENTS)) if len(positive) else []
        edges = [np.inf, *levels[::-1], 0]
        self.segments = []
        for high, low in zip(edges, edges[1:]):
            own = np.where((size < high) & (size >= low), vectors, 0).astype(np.float64)
            rest = np.where(size < low, vectors, 0).astype(np.float64)
            self.segments.append((own, np.sqrt((rest * rest).sum(axis=1))))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Query and vector positions that hold every query's k best; ``own`` is a query's own position or -1."""
        weights = queries.astype(np.float64)
        norms = np.sqrt((weights * weights).sum(axis=1))
        n = len(self.vectors)
        scores = np.zeros((len(queries), n))
        mine = np.flatnonzero(own >= 0)
        possible = np.ones(scores.shape, bool)
        for segment, rest in self.segments:
            scores += weights @ segment.T
            slack = np.outer(norms, rest) * (1 + 1e-9) + 1e-6
            lower = scores - slack
            lower[mine, own[mine]] = -np.inf
            if n > k:
                kth = np.partition(lower, n - k, axis=1)[:, n - k]
                possible = scores + slack >= kth[:, None]
            possible[mine, own[mine]] = False
            if possible.sum() <= FEW * len(queries):
                break
        return np.nonzero(possible)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64,
          key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest scores of every query row against all other rows.

    ``queries`` says which rows are queries.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores rank by id.  A query with
    fewer than ``k`` partners gets them all.  Rows with a null id, or a vector
    that is null or has a null or non-finite component, take no part; a shorter
    vector's missing components count as 0.  Ids must be unique.

    The table is dealt into index blocks and the queries into query blocks of
    bounded size; every pair of blocks is one group, and only its best ``k``
    per query leave it.
    """
    ready = vectors.select(
        F.col(f"`{key}`").cast("long").alias("vec_id"), quantised(F.col(f"`{vector}`"), scale).alias("v"),
        F.coalesce(queries, F.lit(False)).alias("asks")).filter("vec_id is not null and v is not null")
    rows, asking = ready.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = max(1, -(-rows // INDEX_ROWS)), max(1, -(-asking // QUERY_ROWS))
    spread = F.xxhash64("vec_id")
    index = ready.select(
        "vec_id", "v", F.pmod(spread, F.lit(blocks)).alias("block"),
        F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
    asked = ready.filter("asks").select(
        "vec_id", "v", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
        F.pmod(spread, F.lit(parts)).alias("part"))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if index.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        index = index.sort_values("vec_id", ignore_index=True)
        width = max(index.v.map(len).max(), asked.v.map(len).max())
        held, wanted = _matrix(index.v, width), _matrix(asked.v, width)
        ids, asking = index.vec_id.to_numpy(), asked.vec_id.to_numpy()
        at = np.minimum(np.searchsorted(ids, asking), len(ids) - 1)
        own = np.where(ids[at] == asking, at, -1)
        built, found = ImpactIndex(held), []
        for i in range(0, len(wanted), 128):
            q, d = built.search(wanted[i:i + 128], own[i:i + 128], k)
            score = np.einsum("ij,ij->i", wanted[i + q], held[d])
            order = np.lexsort((d, -score, q))
            q, d, score = q[order], d[order], score[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            found.append(pd.DataFrame({"query_id": asking[i + q[best]], "vec_id": ids[d[best]], "score": score[best]}))
        return pd.concat(found)

    found = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
