"""Searches, cross-validation and comparisons of neighbour models, and the tuned forests."""

import math
import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from blotter.operators import frames as fr
from blotter.operators import splitting
from blotter.plans import knn
from blotter.schema import FEATURE_SET_ORDER
from blotter.sources.tables import read_feed


def _folds(spark, folder, n_folds, training_only):
    frame = fr.crime_type_frame(read_feed(spark, folder), keep_ids=True)
    if training_only:
        frame = splitting.exact_split(frame, 42, 0.1).where("split = 'train'").drop("split")
    return splitting.stratified_folds(frame, n_folds, 42)


def _accuracy(frame, fold, metric, weights="uniform", k=40):
    """Accuracy on one fold from all distances."""
    split = knn.code_split(frame, fr.frame_features("crime_type", "all"), F.col("fold") != fold, F.col("fold") == fold)
    train, test = split.train.toPandas(), split.test.toPandas()
    known, asked = train[split.features].to_numpy(float), test[split.features].to_numpy(float)
    hits = 0
    for row, label in zip(asked, test["label"]):
        if metric == "jaccard":
            either = ((known != 0) | (row != 0)).sum(axis=1)
            distance = np.where(either > 0, 1 - ((known != 0) & (row != 0)).sum(axis=1) / np.maximum(either, 1), 0.0)
        elif metric == "manhattan":
            distance = np.abs(known - row).sum(axis=1)
        else:
            distance = np.sqrt(((known - row) ** 2).sum(axis=1))
        near = distance <= np.sort(distance)[min(k, len(distance)) - 1]
        votes = defaultdict(float)
        for d, name in zip(distance[near], train["label"][near]):
            if weights == "uniform" or distance.min() == 0:
                votes[name] += weights == "uniform" or d == 0
            else:
                votes[name] += 1 / d
        hits += min(votes, key=lambda name: (-round(votes[name], 9), name)) == label
    return hits / len(test)


def test_grid_search(spark, sf0001):
    rows = knn.knn_grid_search(spark, sf0001).collect()
    assert [(r["metric"], r["weights"]) for r in rows] == knn.GRID
    frame = _folds(spark, sf0001, 3, True)
    for r in rows:
        assert math.isclose(r["mean_accuracy"], (r["fold0"] + r["fold1"] + r["fold2"]) / 3)
        assert math.isclose(r["fold1"], _accuracy(frame, 1, r["metric"], r["weights"]))
    best = max(r["mean_accuracy"] for r in rows)
    assert [r["best"] for r in rows].index(True) == [r["mean_accuracy"] for r in rows].index(best)
    assert sum(r["best"] for r in rows) == 1
    # A random search scores the points that it draws as the grid search does.
    drawn = knn.knn_random_search(spark, sf0001, draws=1).collect()
    assert len(drawn) == 1 and drawn[0]["best"] and [*drawn[0]][:6] in [[*r][:6] for r in rows]


def test_cross_validation(spark, sf0001):
    rows = knn.cross_val_scores(spark, sf0001).collect()
    frame = _folds(spark, sf0001, 5, False)
    scores = {(r["model"], r["fold"]): r for r in rows}
    assert sorted(scores) == [(model, fold) for model in ("baseline", "knn") for fold in range(5)]
    assert sum(r["test_rows"] for r in rows) == 2 * frame.count()
    assert math.isclose(scores["knn", 3]["accuracy"], _accuracy(frame, 3, "euclidean"))
    counts = {(r["label"], r["fold"]): r["count"] for r in frame.groupBy("label", "fold").count().collect()}
    known = defaultdict(int)
    for (label, fold), n in counts.items():
        known[label] += n * (fold != 3)
    common = min(known, key=lambda label: (-known[label], label))
    assert math.isclose(scores["baseline", 3]["accuracy"], counts.get((common, 3), 0) / scores["baseline", 3]["test_rows"])


def test_feature_sets(spark, sf0001):
    rows = {r["feature_set"]: r for r in knn.feature_set_comparison(spark, sf0001).collect()}
    assert sorted(rows) == sorted(FEATURE_SET_ORDER)
    for name, r in rows.items():
        assert r["records"] == fr.model_frame(read_feed(spark, sf0001), "crime_type", name).count()
        assert r["test_rows"] == math.ceil(r["records"] / 10) and 0 <= r["accuracy"] <= 1


def _checked(spark, folder, run):
    """Training and test rows as (label, prediction), after the laws that hold for any classifier."""
    rows = run.predictions.collect()
    assert len(rows) == fr.crime_type_frame(read_feed(spark, folder), keep_ids=True).count()
    sides = [[(r["label"], r["prediction"]) for r in rows if r["split"] == split] for split in ("train", "test")]
    assert sum(map(len, sides)) == len(rows)
    assert {r["prediction"] for r in rows} <= {label for label, _ in sides[0]}
    return sides
