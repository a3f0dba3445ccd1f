"""Exact neighbour search agrees with NumPy brute force, ties and hot values included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import neighbors as nb


def _rows(rng, n, hot_share=0.3):
    # Made-up feature rows: one value of the first feature holds a large share of rows,
    # and some rows repeat exactly so that distances tie.
    x0 = np.where(rng.random(n) < hot_share, 7.0, rng.integers(0, 60, n).astype(float))
    x1 = rng.integers(0, 5, n).astype(float)
    x2 = np.round(rng.normal(0, 1, n), 1)
    X = np.stack([x0, x1, x2], axis=1)
    X[5] = X[4]
    X[9] = X[4]
    return X


def _brute(Q, T, k, metric):
    out = {}
    for i, q in enumerate(Q):
        if metric == "euclidean":
            d = np.sqrt(((q[None, :] - T) ** 2).sum(axis=1))
        else:
            d = np.abs(q[None, :] - T).sum(axis=1)
        kth = np.sort(d)[k - 1] if len(d) >= k else np.inf
        out[i] = {(int(j), float(d[j])) for j in np.nonzero(d <= kth)[0]}
    return out


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_matches_brute_force(spark, metric, monkeypatch):
    rng = np.random.default_rng(3)
    T = _rows(rng, 900)
    Q = _rows(rng, 120)
    Q[0] = T[4]  # a query sitting exactly on repeated training rows
    cols = ["a", "b", "c"]
    train = spark.createDataFrame(
        [(i, *map(float, r), f"L{i % 3}") for i, r in enumerate(T)], "tid long, a double, b double, c double, label string"
    )
    queries = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(Q)], "qid long, a double, b double, c double")
    # Small blocks force several bands, split hot bands and several query blocks.
    got = nb.nearest_neighbors(queries, train, cols, 7, metric, payload=["label"], block_rows=64).collect()
    want = _brute(Q, T, 7, metric)
    have = {}
    for r in got:
        have.setdefault(r["qid"], set()).add((r["tid"], r["distance"]))
    assert set(have) == set(want)
    for q in want:
        assert {(j, round(d, 9)) for j, d in have[q]} == {(j, round(d, 9)) for j, d in want[q]}
    # rank is one plus the number of strictly closer neighbours
    for r in got:
        closer = sum(1 for _, d in have[r["qid"]] if d < r["distance"])
        assert r["rank"] == closer + 1


def test_vote_rules(spark):
    rows = [
        (1, "B", 1.0), (1, "A", 1.0), (1, "B", 2.0), (1, "A", 2.0),  # tie: lowest label wins
        (2, "A", 0.0), (2, "B", 0.5), (2, "B", 0.5),  # a zero distance takes the whole vote
    ]
    nbrs = spark.createDataFrame(rows, "qid long, label string, distance double")
    uniform = {r["qid"]: r["prediction"] for r in nb.vote(nbrs, "uniform").collect()}
    weighted = {r["qid"]: r["prediction"] for r in nb.vote(nbrs, "distance").collect()}
    assert uniform == {1: "A", 2: "B"}
    assert weighted == {1: "A", 2: "A"}


def test_jaccard_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    T = (rng.random((300, 4)) < 0.6) * rng.integers(1, 9, (300, 4))
    Q = (rng.random((40, 4)) < 0.6) * rng.integers(1, 9, (40, 4))
    labels = [f"L{i % 4}" for i in range(len(T))]
    cols = ["a", "b", "c", "d"]
    train = spark.createDataFrame(
        [(i, *map(float, r), labels[i]) for i, r in enumerate(T)], "tid long, a double, b double, c double, d double, label string"
    )
    queries = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(Q)], "qid long, a double, b double, c double, d double")
    got = {r["qid"]: r["prediction"] for r in nb.jaccard_predict(queries, train, cols, 10, "uniform").collect()}
    Tb, Qb = T != 0, Q != 0
    for i, q in enumerate(Qb):
        shared = (Tb & q).sum(axis=1)
        either = (Tb | q).sum(axis=1)
        d = np.where(either > 0, 1 - shared / np.maximum(either, 1), 0.0)
        kth = np.sort(d)[9]
        votes = {}
        for j in np.nonzero(d <= kth)[0]:
            votes[labels[j]] = votes.get(labels[j], 0) + 1
        best = sorted(votes.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        assert got[i] == best


def test_bad_arguments(spark):
    df = spark.createDataFrame([(1, 1.0)], "tid long, a double").withColumn("qid", F.col("tid"))
    with pytest.raises(ValueError):
        nb.nearest_neighbors(df, df, ["a"], 0)
    with pytest.raises(ValueError):
        nb.nearest_neighbors(df, df, ["a"], 3, "cosine")


def test_lsh_neighbours_are_true_distances_with_good_recall(spark):
    rng = np.random.default_rng(8)
    # Made-up clustered points on comparable scales.
    centres = rng.normal(0, 5, (10, 3))
    T = centres[rng.integers(0, 10, 1500)] + rng.normal(0, 0.5, (1500, 3))
    Q = centres[rng.integers(0, 10, 80)] + rng.normal(0, 0.5, (80, 3))
    cols = ["a", "b", "c"]
    train = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(T)], "tid long, a double, b double, c double")
    queries = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(Q)], "qid long, a double, b double, c double")
    got = nb.approximate_neighbors(queries, train, cols, 10, bucket_width=2.0, tables=8, projections=2, block_rows=200).collect()
    want = _brute(Q, T, 10, "euclidean")
    hits = total = 0
    for r in got:
        d = float(np.sqrt(((Q[r["qid"]] - T[r["tid"]]) ** 2).sum()))
        assert abs(d - r["distance"]) < 1e-9
    found = {}
    for r in got:
        found.setdefault(r["qid"], set()).add(r["tid"])
    for q, pairs in want.items():
        truth = {j for j, _ in pairs}
        hits += len(truth & found.get(q, set()))
        total += len(truth)
    assert hits / total > 0.8


def test_search_keeps_its_tasks(spark):
    """Small tables with much work aren't joined into few tasks."""
    rows = spark.range(500).select(F.col("id").alias("tid"), F.col("id").alias("qid"), F.rand(1).alias("a"))
    plan = nb.nearest_neighbors(rows, rows, ["a"], 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 2
