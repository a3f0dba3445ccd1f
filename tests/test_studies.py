"""Laws of the yearly backtest and of neighbours on standardised features."""

import numpy as np

from blotter.operators.neighbors import nearest_neighbors
from blotter.plans.knn import CodedSplit, standardised


def test_standardised_features_ignore_units(spark):
    train = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0), (3, 8.0, 5.0)], "tid long, a double, b double")
    test = spark.createDataFrame([(1, 4.0, 7.0)], "qid long, a double, b double")
    plain = standardised(CodedSplit(train, test, ["a", "b"])).test.first()
    scaled = [d.selectExpr(d.columns[0], "a * 1000 as a", "b") for d in (train, test)]
    other = standardised(CodedSplit(*scaled, ["a", "b"])).test.first()
    assert np.isclose(plain["a"], other["a"]) and np.isclose(plain["a"], 0.0)
    assert plain["b"] == 0  # constant over the training rows


def test_margin_keeps_near_ties(spark):
    train = spark.createDataFrame([(1, 1.0), (2, 1.0005), (3, 2.0)], "tid long, a double")
    test = spark.createDataFrame([(1, 0.0)], "qid long, a double")
    found = lambda **more: {r["tid"] for r in nearest_neighbors(test, train, ["a"], 1, **more).collect()}
    assert found() == {1}
    assert found(margin=0.001) == found(stretch=1.001) == {1, 2}
