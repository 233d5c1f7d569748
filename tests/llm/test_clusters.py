"""Clusters of vectors against plain Python, and the tree against a look at every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from erfwise.llm import clusters


@pytest.mark.parametrize(("n", "width", "spread"), [(1, 3, 9), (2, 1, 1), (8, 64, 500), (40, 2, 3), (300, 5, 20)])
def test_tree_finds_the_nearest_centroid(n, width, spread):
    draw = np.random.default_rng(n)
    centroids = draw.integers(-spread, spread + 1, (n, width))
    vectors = np.vstack([draw.integers(-spread, spread + 1, (500, width)), centroids])
    squared = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
    found, distance = clusters.VantageTree(centroids).nearest(vectors)
    assert (found == squared.argmin(axis=1)).all()  # the first of equals, as there
    assert (distance == squared.min(axis=1)).all()


def test_tree_leaves_out_far_branches():
    centroids = np.arange(0, 64_000, 1000)[:, None]
    tree = clusters.VantageTree(centroids)
    seen = []
    measure = clusters._squared
    try:
        clusters._squared = lambda a, b: seen.append(len(a)) or measure(a, b)
        tree.nearest(centroids + 1)
    finally:
        clusters._squared = measure
    assert sum(seen) < 64 * 64 / 3


def _expected(rows, k=8, rounds=10):
    """Clusters of ``(vec_id, components)`` with Python's integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    sums = [sum(d for _, c, d in found if c == j) for j in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, sums[c], sum(sums), digests[c]) for i, c, d in found]


def _rows(case):
    draw = random.Random(11)
    made = [(i, [draw.gauss(i % 5, 0.4) for _ in range(64)]) for i in range(120)]
    odd = [(200, None), (201, []), (202, [1.0] * 63), (203, [1.0] * 63 + [None]), (204, [float("nan")] * 64),
           (205, [float("-inf")] * 64), (206, [1e30] * 64)]
    return {"few": made[:3], "equal": [(i, [0.5] * 64) for i in range(20)], "none": odd[:6],
            "many": made + odd[:6] + [made[0], made[7], (7, made[8][1])]}[case]


@pytest.mark.parametrize("case", ["many", "few", "equal", "none"])
def test_clusters_equal_plain_python(spark, tmp_path, case):
    rows = _rows(case)
    table = [(i, v, "other", 1) for i, v in rows]
    spark.createDataFrame(table, "vec_id long, embedding array<double>, cluster string, distance int") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    found = [tuple(r) for r in clusters.vector_clusters(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(_expected(rows))


def test_vectors_beyond_measure_are_left_out(spark):
    table = spark.createDataFrame([(1, [1e30] * 64), (2, [1.0] * 64)], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in clusters.measurable_vectors(table).collect()] == [2]
