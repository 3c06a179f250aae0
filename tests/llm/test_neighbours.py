"""Neighbours found against all inner products."""

from __future__ import annotations

import numpy as np

from loglens.llm.neighbours import ProjectionIndex, index_files, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def recall(spark, vectors, k=10, **blocks):
    frame = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)], SCHEMA)
    out = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k, **blocks).collect()
    exact, right = vectors.astype(np.float64), 0
    for q in range(0, len(vectors), 20):
        rows = sorted((r for r in out if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, k + 1)) and q not in {r["vec_id"] for r in rows}
        assert np.allclose([r["score"] for r in rows], exact[[r["vec_id"] for r in rows]] @ exact[q], rtol=1e-12)
        scores = exact @ exact[q]
        scores[q] = -np.inf
        right += len({r["vec_id"] for r in rows} & set(np.lexsort((np.arange(len(scores)), -scores))[:k].tolist()))
    return right / (k * len(range(0, len(vectors), 20)))


def test_recall(spark):
    rng = np.random.default_rng(1)
    spread = rng.standard_normal((3000, 32)).astype(np.float32)
    grouped = (rng.standard_normal((30, 32))[rng.integers(0, 30, 3000)] + 0.2 * rng.standard_normal((3000, 32))).astype(np.float32)
    grouped[500:1500] = grouped[500]  # one vector that a third of all rows share
    assert recall(spark, spread) >= 0.9
    assert recall(spark, grouped, block=1000) >= 0.9


def test_ties_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0])]
    rows += [(8, [None, 1.0]), (9, []), (None, [1.0, 1.0]), (10, [1.0, 1.0, 1.0]), (0, [1.0, 0.0])]
    frame = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    out = nearest_neighbours(frame, frame.where("vec_id in (0, 4, 5, 10)"), 20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in out] == [(0, 1, 3, 2.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0)]
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_copies_of_a_long_vector_come_in_order(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 333)).astype(np.float32)
    vectors[rng.permutation(400)[:60]] = vectors[7]
    copies = np.flatnonzero((vectors == vectors[7]).all(axis=1))
    frame = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)], SCHEMA)
    out = nearest_neighbours(frame, frame.where("vec_id = 7"), 40, block=150).orderBy("rank").collect()
    assert [r["vec_id"] for r in out] == [i for i in copies.tolist() if i != 7][:40]
    assert len({r["score"] for r in out}) == 1


def test_most_vectors_of_other_groups_are_not_compared():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((200, 64))[rng.integers(0, 200, 20_000)] + 0.2 * rng.standard_normal((20_000, 64))
    longest = np.sqrt((vectors**2).sum(1)).max()
    index, right = ProjectionIndex(**index_files(np.arange(20_000), vectors, longest), longest=longest), 0
    for q in range(0, 20_000, 400):
        ids, scores = index.search(vectors[q], 20, q, np.zeros(0))
        exact = vectors @ vectors[q]
        exact[q] = -np.inf
        right += len(set(ids[np.argsort(-scores)[:20]].tolist()) & set(np.argsort(-exact)[:20].tolist()))
    assert right >= 0.9 * 20 * 50
    assert index.compared < 0.1 * 20_000 * 50


def test_few_vectors_are_scored_in_full():
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((5000, 48)).astype(np.float32)
    vectors[4000:4040] = vectors[3]  # copies, whose rounded products may differ
    longest = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(1)).max())
    index = ProjectionIndex(**index_files(np.arange(5000), vectors, longest), longest=longest)
    for q in (3, 100, 4001):
        query = vectors[q].astype(np.float64)
        exact = vectors @ query
        for known in (np.zeros(0), np.sort(exact)[-8:-3] / np.sqrt(query @ query)):
            kept = index._promising(np.arange(5000), (query / np.sqrt(query @ query)).astype(np.float32), known, 20)
            together = np.append(known * np.sqrt(query @ query), exact)
            assert kept[exact >= np.sort(together)[-20]].all()
            assert kept.sum() < 100
