"""Golden metric values."""

import pytest

from blotter.operators import metrics
from blotter.plans import knn

# Confusion matrix of a six-class run: rows are true classes, columns predictions.
GOLDEN = [
    [207, 2363, 0, 0, 784, 6],
    [136, 8372, 0, 0, 1083, 9],
    [0, 5, 0, 0, 1, 0],
    [3, 16, 0, 0, 3, 0],
    [113, 3374, 0, 0, 2250, 10],
    [54, 1739, 0, 0, 346, 11],
]


def test_weighted_f1_golden(spark):
    rows = [(i, j, GOLDEN[i][j]) for i in range(6) for j in range(6) if GOLDEN[i][j]]
    counts = spark.createDataFrame(rows, "label int, prediction int, rows long")
    s = metrics.summary(counts, []).first()
    assert s["weighted_f1"] == pytest.approx(0.44165971501880, abs=1e-12)
    assert s["rows"] == sum(map(sum, GOLDEN))


def test_regression_golden(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (4.0, 2.0)], "label double, prediction double")
    s = metrics.regression_summary(df, []).first()
    assert s["mse"] == pytest.approx(1.25)
    assert s["mae"] == pytest.approx(0.75)
    assert s["r2"] == pytest.approx(0.0)
    flat = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert metrics.regression_summary(flat, []).first()["r2"] is None


def test_zero_filled_confusion(spark):
    df = spark.createDataFrame([(0, 0), (0, 2), (1, 0)], "label int, prediction int")
    grid = metrics.zero_filled_confusion(metrics.confusion_counts(df, []), []).collect()
    assert len(grid) == 9
    assert sum(r["rows"] for r in grid) == 3


def test_knn_reports(spark):
    rows = [("Part One", "Part One"), ("Part One", "Part Two"), ("Part Two", "Part Two"), ("Part Two", "Part Two")]
    predictions = spark.createDataFrame(rows, "label string, prediction string")
    found = {(r["label"], r["prediction"]): r["rows"] for r in knn.knn_confusion(predictions).collect()}
    one, two = "Part One", "Part Two"
    assert found == {(one, one): 1, (one, two): 1, (two, one): 0, (two, two): 2}
    assert knn.knn_report(predictions).first()["accuracy"] == 0.75
