import numpy as np
import pytest

from blotter.llm.whitening import whiten_vectors


def brute_force(vectors, components):
    x = np.floor(np.array(vectors, float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    deviation = [sum(int(v) ** 2 for v in n * row - sums) for row in x]
    return deviation, (centred @ axes / np.sqrt(values))[:, :components], (values / values.sum())[:components]


@pytest.mark.parametrize("wide, components", [(7, 7), (40, 32)])
def test_equals_a_dense_computation(spark, wide, components):
    draws = np.random.default_rng(wide)
    vectors = (draws.normal(size=(900, wide)) @ draws.normal(size=(wide, wide))).astype(np.float32)
    vectors[300:600] = vectors[300]  # a third of all rows are one vector
    table = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string").repartition(5)
    rows = whiten_vectors(table).collect()
    deviation, white, explained = brute_force(vectors, components)
    assert len(rows) == 900 * components
    got = np.zeros((900, components))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 900 and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-6
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
    signs = np.sign((got * white).sum(axis=0))
    assert np.allclose(got * signs, white, atol=1e-7)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [3.0, 1.0]), (3, None), (4, []), (5, [nan, 1.0]),
            (6, [None, 1.0]), (7, [inf, 0.0]), (8, [1.0]), (9, [-1e30, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = whiten_vectors(table.where("vec_id is null or vec_id < 9")).collect()
    assert sorted((r.vec_id or 0, r.component) for r in out) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert {r.n for r in out} == {4}
    assert {r.n for r in whiten_vectors(table.where("vec_id is null or vec_id < 9"), counted=False).collect()} == {3}
    assert {r.vec_id for r in whiten_vectors(table).collect()} == {1, 2, None, 9}
    assert whiten_vectors(table.where("vec_id = 1")).count() == 0  # no variance
    assert whiten_vectors(table.limit(0)).count() == 0
