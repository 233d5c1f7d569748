"""Exact top-k inner products by reading sorted lists without random access.

Each dimension is a list of the candidates sorted by value.  For a query, lists
with a positive weight are read from the top and the others from the bottom.
What was read so far, with the last value read as a limit for everything below
it, gives every candidate a lower and an upper bound on its score.  Candidates
whose upper bound is under the k-th best lower bound are out.  The lists are read on
for the rest until no candidate too many is left, and only their scores are settled.

Queries and candidates meet in blocks, one pair of blocks to a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 5
#: Candidates and queries in one block.
CANDIDATES_AT_ONCE = 8192
QUERIES_AT_ONCE = 1024
#: Shares of the sorted lists after which bounds are compared.  Before most of every list
#: is read, vectors of many small components hardly differ in their bounds.
DEPTHS = (0.8, 0.9, 0.95, 0.98)


def top_scores(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``(query, candidate, score)`` of each query's ``k`` best candidates.

    Both matrices hold integers.  ``own`` marks the pairs to leave out.  Ties go to
    the candidate that stands first.
    """
    largest = max(1, int(np.abs(queries).max(initial=0))) * max(1, int(np.abs(candidates).max(initial=0)))
    bound = largest * max(1, queries.shape[1])
    # the smallest type in which every sum of products is exact
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else object
    q, c = queries.astype(kind), candidates.astype(kind)
    live = ~own
    ordered = np.sort(c, axis=0) if kind is not object else c

    def bounds(rows: np.ndarray, weights: np.ndarray, depth: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of ``rows`` for ``weights`` once that share of the lists is read."""
        read = int(depth * (len(c) - 1))
        top, bottom = ordered[len(c) - 1 - read], ordered[read]
        up, down = np.maximum(weights, 0), np.minimum(weights, 0)
        lower = np.where(rows >= top, rows, ordered[0]) @ up + np.where(rows <= bottom, rows, ordered[-1]) @ down
        return lower, np.maximum(rows, top) @ up + np.minimum(rows, bottom) @ down

    if kind is not object and len(c) > k:
        lower, upper = bounds(c, q.T, DEPTHS[0])
        lower[own] = -np.inf
        live &= upper >= np.partition(lower, len(c) - k, axis=0)[len(c) - k]
    out = []
    for i, weights in enumerate(q):
        there = np.flatnonzero(live[:, i])
        for depth in DEPTHS[1:] if kind is not object else ():
            if len(there) <= k:
                break
            lower, upper = bounds(c[there], weights, depth)
            there = there[upper >= np.partition(lower, len(there) - k)[len(there) - k]]
        scores = (c[there] @ weights).astype(np.int64 if kind is not object else object)
        best = np.argsort(-scores, kind="stable")[:k]
        out += [(i, there[j], scores[j]) for j in best]
    found = np.array(out, dtype=np.int64).reshape(-1, 3)
    return found[:, 0], found[:, 1], found[:, 2]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products.

    Both inputs hold ``vec_id, vector`` (integers).  A query meets every candidate
    of its own length but those with its own id; ties go to the smaller id, and a
    query row given twice is answered once.  With fewer than ``k`` candidates all
    are returned.
    """
    blocks = candidates.count() // CANDIDATES_AT_ONCE + 1
    query_blocks = queries.count() // QUERIES_AT_ONCE + 1

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.select("vec_id", "vector", F.size("vector").alias("length"),
                          F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int").alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    keys = ("length", "block", "query_block")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        query = row = score = np.zeros(0, np.int64)
        left, right = left.sort_by("vec_id"), right.sort_by("vec_id")
        ids, vec_ids = (t["vec_id"].to_numpy() for t in (left, right))
        if len(left) and len(right):
            q, c = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
                    for t in (left, right))
            query, row, score = top_scores(q, c, vec_ids[:, None] == ids[None, :], k)
        return pa.table({"query_id": ids[query], "query_hash": left["query_hash"].to_numpy()[query],
                         "vec_id": vec_ids[row], "score": score})

    asked = spread(queries.distinct(), "query_block", query_blocks, "block", blocks) \
        .withColumn("query_hash", F.xxhash64("vector"))
    given = spread(candidates, "block", blocks, "query_block", query_blocks)
    found = (asked.groupBy(*keys).cogroup(given.groupBy(*keys))
             .applyInArrow(search, "query_id long, query_hash long, vec_id long, score long"))
    best = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector`` with every component as ``floor(scale * x)``.

    Rows with a null id, and vectors that are null or hold a null, infinite or
    not-a-number component, are left out.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.select("vec_id", value.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & usable)
            .select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is a multiple of 50."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)
