import numpy as np
import pytest

from blotter.llm.vector_search import nearest_vectors


def brute_force(ids, vectors, queries, k):
    scores = vectors @ vectors.T
    out = {}
    for q in queries:
        row = int(np.flatnonzero(ids == q)[0])
        ranked = sorted((-round(float(scores[row, c]), 12), int(i)) for c, i in enumerate(ids) if i != q)
        out[int(q)] = [(i, -s) for s, i in ranked[:k]]
    return out


@pytest.mark.parametrize("lengths", [False, True])
def test_recall_against_brute_force(spark, lengths):
    draws = np.random.default_rng(3)
    centres = draws.normal(size=(30, 32))
    vectors = centres[draws.integers(0, 30, 6000)] + draws.normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths:
        vectors *= draws.uniform(0.5, 1.5, (6000, 1))
    vectors[1000:3000] = vectors[1000]  # a third of all rows are one vector
    ids = np.arange(6000)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>")
    want = brute_force(ids, vectors, ids[::20], 20)
    rows = nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want])
    assert recall >= 0.9, recall
    assert got[1000] == [(i, pytest.approx(s)) for i, s in want[1000]]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [1.0, nan]), (5, [inf, 1.0]),
            (6, [None, 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (20, [0.0, 2.0]), (40, []), (8, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    out = nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in out] == [
        (0, 1, 1, 0.5), (0, 2, 20, 0.0), (0, 3, 8, -1.0), (20, 1, 1, 1.0), (20, 2, 0, 0.0), (20, 3, 8, 0.0)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
