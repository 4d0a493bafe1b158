"""Nearest neighbours against comparing every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from leadlens.llm.neighbours import directions, nearest, nearest_of_each, neighbours


def test_recall_scores_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 64))
    vectors[100:120] = vectors[50]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 64), (5100, [float("nan")] * 64), (5150, [None] * 64), (None, vectors[0].tolist()), (5200, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = neighbours(frame, F.col("vec_id") % 50 == 0, 5).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        scores = np.round(units @ units[q], 12)
        scores[q] = -2
        true = np.lexsort((np.arange(3000), -scores))[:5].tolist()
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len(set(true) & {r.vec_id for r in mine})
        if q in (50, 100):
            assert [r.vec_id for r in mine] == true
    assert {r.query_id for r in found} == set(range(0, 3000, 50))
    assert hits / (60 * 5) >= 0.9
    assert neighbours(frame.limit(0), F.lit(True), 5).count() == 0


def test_few_vectors_are_found_by_hashing_too(spark, monkeypatch):
    """Without the comparison with all vectors, the cells alone give nearly all of the nearest."""
    monkeypatch.setattr("leadlens.llm.neighbours.BLOCK", None)  # comparing with all would fail
    rng = np.random.default_rng(8)
    for n in (60, 500, 2000):
        vectors = rng.normal(size=(n, 64))
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
        asked = range(0, n, 20)
        found = nearest(frame, frame.where("id % 20 = 0"), 5).collect()
        near = {(q, int(i)) for q in asked for i in np.argsort(-(directions(vectors) @ directions(vectors)[q]))[:5]}
        assert len(near & {(r.query_id, r.id) for r in found}) >= 0.9 * len(near)


def test_few_rows_return_all_others(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.1])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in neighbours(frame, F.col("vec_id") == 0, 5).collect()] == [(0, 1)]


def test_queries_far_from_all_others_get_as_many_as_there_are(spark):
    rng = np.random.default_rng(5)
    for n in (4, 12, 20):
        vectors = rng.normal(size=(n, 64))
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = neighbours(frame, F.lit(True), 5).collect()
        units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        for q in range(n):
            true = [i for i in np.argsort(-(units @ units[q])).tolist() if i != q][:5]
            assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == true


def test_full_comparison_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("leadlens.llm.neighbours.BLOCK", 50)
    monkeypatch.setattr("leadlens.llm.neighbours.PAIRS", 100)
    monkeypatch.setattr("leadlens.llm.neighbours.FEW", 10)
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(size=(120, 64)), rng.normal(size=64) + rng.normal(size=(200, 64)) / 100])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = nearest(frame, frame.where("id < 120"), 6, tables=1, probe=1).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for q in range(120):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: -r.score)
        assert [r.id for r in mine] == np.argsort(-(units @ units[q]))[:6].tolist()


def test_smallest_ids_win_among_many_equally_near(spark):
    rng = np.random.default_rng(7)
    one, ids = rng.normal(size=64), rng.permutation(400)
    rows = [(int(i), (one * 2.0 ** (n - 200)).tolist()) for n, i in enumerate(ids)] + [(1000, rng.normal(size=64).tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours(frame, F.col("vec_id") == 1000, 5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4]


def test_best_keeps_the_highest_scores_of_each_name_once():
    names, ids = np.array([2, 1, 2, 2, 1, 2]), np.array([5, 9, 4, 5, 8, 3])
    score = np.array([0.5, 0.1, 0.5, 0.5, 0.7, 0.2])
    found = [x.tolist() for x in nearest_of_each(names, ids, score, 2)]
    assert found == [[1, 1, 2, 2], [8, 9, 4, 5], [0.7, 0.1, 0.5, 0.5]]
