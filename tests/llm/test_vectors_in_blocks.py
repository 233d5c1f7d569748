"""Best inner products over several blocks against a look at every pair."""

from __future__ import annotations

import numpy as np
import pytest

from erfwise.llm import vectors


@pytest.mark.parametrize(("width", "spread"), [(8, 300), (64, 2)])
def test_blocks_together_give_the_best(spark, monkeypatch, width, spread):
    monkeypatch.setattr(vectors, "CANDIDATES_AT_ONCE", 60)
    monkeypatch.setattr(vectors, "QUERIES_AT_ONCE", 7)
    points = np.random.default_rng(width).integers(-spread, spread + 1, (400, width))
    rows = spark.createDataFrame([(i, p.tolist(), "x", 1) for i, p in enumerate(points)],
                                 "vec_id long, vector array<long>, query_id string, score int")
    found = {}
    for r in vectors.nearest(rows.where("vec_id % 20 = 0"), rows).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    scores = points @ points.T
    assert found == {i: [(s, j) for s, j in sorted(((int(scores[i, j]), j) for j in range(400) if j != i),
                                                   key=lambda x: (-x[0], x[1]))[:5]] for i in range(0, 400, 20)}


def test_no_vectors(spark):
    rows = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vectors.nearest(rows, rows).collect() == []
