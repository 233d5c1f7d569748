"""Grouping vectors around centroids, each vector's nearest found through a vantage-point tree.

Every round builds the tree over the centroids and broadcasts it.  A node holds one
centroid and the range of distances from it to the centroids of either branch, so the
triangle inequality tells how near a branch can be at best.  Each vector visits its most
promising node first and stops once no other can be as near as the best one found.

All distances are squared and exact integers, so results do not depend on how the
vectors are spread over the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erfwise.llm.vectors import whole_vectors
from erfwise.session import stored

#: Bounds (vectors times centroids) held at once.
_BOUNDS_AT_ONCE = 1 << 22


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


class VantageTree:
    """The centroids (rows of an integer matrix) as a tree for nearest-neighbour search."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n = len(centroids)
        self.point = np.zeros(n, np.int64)
        #: For each node, its inner and outer branch (-1: none) with the range of their distances.
        self.branch = np.full((n, 2), -1)
        self.least, self.most = np.zeros((n, 2)), np.zeros((n, 2))
        made, waiting = 0, [(np.arange(n), -1, 0)] if n else []
        while waiting:
            members, parent, side = waiting.pop()
            node, made = made, made + 1
            self.point[node], rest = members[0], members[1:]
            if parent >= 0:
                self.branch[parent, side] = node
            if len(rest):
                away = np.sqrt(_squared(centroids[rest], centroids[members[0]]).astype(float))
                order = np.argsort(away, kind="stable")
                for i, part in enumerate(np.array_split(order, 2)):
                    if len(part):
                        self.least[node, i], self.most[node, i] = away[part[0]], away[part[-1]]
                        waiting.append((rest[part], node, i))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (ties: the smaller), and the squared distance."""
        at_once = _BOUNDS_AT_ONCE // len(self.point) + 1
        parts = [self._nearest(vectors[i:i + at_once]) for i in range(0, len(vectors), at_once)]
        found, distance = zip(*parts) if parts else ([np.zeros(0, np.int64)],) * 2
        return np.concatenate(found), np.concatenate(distance)

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        found = np.full(len(vectors), len(self.point))
        # how near each node's centroids can be at best; infinite: seen, or its parent is not yet
        bounds = np.full((len(vectors), len(self.point)), np.inf)
        bounds[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            node = bounds[rows].argmin(axis=1)
            bound = bounds[rows, node]
            # equally near centroids still count, and rounding must not hide one
            open_ = bound <= np.sqrt(best[rows].astype(float)) * (1 + 1e-9) + 1e-9
            rows, node, bound = rows[open_], node[open_], bound[open_]
            point = self.point[node]
            squared = _squared(vectors[rows], self.centroids[point])
            nearer = (squared < best[rows]) | (squared == best[rows]) & (point < found[rows])
            best[rows[nearer]], found[rows[nearer]] = squared[nearer], point[nearer]
            bounds[rows, node] = np.inf
            away = np.sqrt(squared.astype(float))
            for side in (0, 1):
                to = self.branch[node, side]
                gap = np.maximum(self.least[node, side] - away, away - self.most[node, side])
                there = to >= 0
                bounds[rows[there], to[there]] = np.maximum(gap, bound)[there]
        return found, best


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def cluster_sums(vectors: DataFrame, tree: VantageTree) -> dict[int, tuple[int, list[int]]]:
    """Size and componentwise sum of every cluster that has vectors.

    Each task adds up its own vectors, so a row for each task and cluster is shuffled.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = shared.value.centroids.shape
        size, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            values = _matrix(batch)
            cluster, _ = shared.value.nearest(values)
            order = np.argsort(cluster, kind="stable")
            there, start = np.unique(cluster[order], return_index=True)
            if len(there):
                sums[there] += np.add.reduceat(values[order], start, axis=0)
                size += np.bincount(cluster, minlength=k)
        there = np.flatnonzero(size)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(there, pa.int32()),
                                          "total": list(np.column_stack([size, sums])[there])},
                                         pa.schema([("cluster", pa.int32()), ("total", pa.list_(pa.int64()))]))

    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, total array<long>")
    totals = (parts.select("cluster", F.posexplode("total"))
              .groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
              .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("totals")))
    out = {}
    for row in totals.collect():  # a row for each centroid
        size, *sums = (int(t.total) for t in row.totals)
        out[row.cluster] = size, sums
    shared.unpersist()
    return out


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hash with ``seed``, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order, "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def centroids_of(vectors: DataFrame, k: int, rounds: int, seed: int) -> np.ndarray:
    """Centroids after ``rounds`` of moving each to the floor of its vectors' mean.

    Centroids without vectors stay where they are.  Stops early when none moves,
    since later rounds would then change nothing.
    """
    now = first_centroids(vectors, k, seed)
    for _ in range(rounds if len(now) else 0):
        before, now = now, now.copy()
        for cluster, (size, sums) in cluster_sums(vectors, VantageTree(before)).items():
            now[cluster] = [s // size for s in sums]
        if np.array_equal(before, now):
            break
    return now


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Every row of ``vectors`` (``vec_id``, ``vector`` of integers, all of one length) with its cluster.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``:
    the squared distance to the cluster's centroid, its sum over the cluster and over
    all vectors (null where a sum is too large for a long), and a digest of the
    centroid's components.  Repeated rows count as often as they occur.  With fewer than ``k`` vectors there are as many clusters as
    vectors; without any the result is empty.  ``k`` centroids have to fit in memory.
    """
    spark = vectors.sparkSession
    centroids = centroids_of(vectors, k, rounds, seed)
    shared = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = shared.value.nearest(_matrix(batch))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()),
                                              pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(vectors.select("vec_id", "vector")
                   .mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = {r.cluster: int(r.total) for r in  # a row for each centroid
            found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = [(i, _as_long(sums[i]), _as_long(sum(sums.values())),
              hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest()) for i in sums]
    of_cluster = spark.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(of_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def _as_long(x: int) -> int | None:
    return x if x < 2**63 else None


def measurable_vectors(embeddings: DataFrame, length: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id, vector``: vectors of ``length`` components, each as ``floor(scale * x)``.

    Vectors that are null, of another length, or hold a null, infinite or
    not-a-number component are left out; so are those with a component so large
    that a squared distance would not fit in a long.
    """
    largest = int((2**63 / length) ** 0.5 / 2) - 1
    return (whole_vectors(embeddings.where(F.size("embedding") == length), scale)
            .where(F.forall("vector", lambda x: F.abs(x) <= largest)))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in ``folder``, grouped around eight centroids in ten rounds."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return clustered(stored(measurable_vectors(embeddings), "vectors"))
