"""Pairwise probabilities are distributions, calibrated, and exact where pairs agree."""

import numpy as np
from pyspark.sql import functions as F

from blotter.plans.svm import couple, crime_type_svm_probabilities, pairwise_probabilities, probability_report


def test_coupling_returns_a_consistent_distribution():
    p = np.random.default_rng(2).dirichlet(np.ones(5), 40)
    assert np.allclose(couple(p[:, :, None] / (p[:, :, None] + p[:, None, :])), p)


def test_calibration_on_made_up_rows(spark):
    draws = np.random.default_rng(3)
    x = draws.normal(size=(3000, 2))
    # The class follows from the features only by chance, with known odds.
    odds = np.exp(np.stack([x[:, 0], -x[:, 0], x[:, 1]], axis=1))
    odds /= odds.sum(axis=1, keepdims=True)
    label = (draws.random((3000, 1)) > np.cumsum(odds, axis=1)).sum(axis=1)
    rows = spark.createDataFrame([(k, *map(float, v), "abc"[c]) for k, (v, c) in enumerate(zip(x, label, strict=True))], "id long, x double, y double, label string")
    found = pairwise_probabilities(rows.where("id % 3 > 0"), rows.where("id % 3 = 0"), ["x", "y"]).collect()
    got = np.array([r.probability for r in found])
    assert len(found) == 1000 and np.allclose(got.sum(axis=1), 1) and (got >= 0).all()
    assert np.abs(got - odds[[r.id for r in found]]).mean() < 0.05
    one = pairwise_probabilities(rows.where("label = 'a'"), rows.limit(5), ["x", "y"]).collect()
    assert {(r.prediction, tuple(r.probability)) for r in one} == {("a", (1.0,))}


def test_crime_types(spark, sf0001):
    rows = crime_type_svm_probabilities(spark, sf0001).cache()
    assert rows.where("abs(aggregate(probability, 0D, (a, b) -> a + b) - 1) > 1e-6 or array_min(probability) < 0").isEmpty()
    assert rows.where(F.col("prediction") != F.expr("classes[array_position(probability, array_max(probability)) - 1]")).isEmpty()
    report = probability_report(rows).first()
    assert 0 < report["accuracy"] <= 1 and 0 < report["log_loss"] < 5
