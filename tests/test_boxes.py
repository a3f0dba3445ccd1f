"""Boxes hold every row, and searches visit a shrinking share of them as tables grow."""

import numpy as np
from pyspark.sql import functions as F

from blotter.operators.boxes import box_distances, cut_boxes


def _table(spark, n, seed=5):
    # Made-up rows in which no single feature tells near rows from far ones.
    rows = np.random.default_rng(seed).uniform(0, 100, (n, 3))
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], "tid long, a double, b double, c double")


def _visited(spark, n):
    """Rows in the boxes that queries visit, for a radius that holds a fixed number of rows."""
    rows = _table(spark, n)
    tree = cut_boxes(rows, ["a", "b", "c"], "tid", 50)
    boxes = tree.measure(tree.assign(rows))
    assert boxes.agg(F.sum("rows")).first()[0] == n
    radius = 100 * (40 / n) ** (1 / 3)
    queries = rows.where("tid < 200").withColumn("radius", F.lit(radius))
    met = box_distances(queries, boxes, ["a", "b", "c"], "euclidean", 10).join(boxes, "box")
    return met.agg(F.sum("rows")).first()[0] / 200


def test_visits_grow_slower_than_the_table(spark):
    small, large = _visited(spark, 1000), _visited(spark, 16000)
    assert large < 4 * small and large < 16000 / 4


def test_no_radius_yet(spark):
    rows = _table(spark, 1000)
    tree = cut_boxes(rows, ["a", "b", "c"], "tid", 50)
    boxes = tree.measure(tree.assign(rows))
    queries = rows.where("tid < 20").withColumn("radius", F.lit(float("inf")))
    met = box_distances(queries, boxes, ["a", "b", "c"], "manhattan", 10).join(boxes, "box")
    held = met.groupBy("tid").agg(F.sum("rows").alias("n"), F.max("radius").alias("radius")).collect()
    assert len(held) == 20 and all(10 <= r.n < 1000 and np.isfinite(r.radius) for r in held)


def test_equal_rows_stay_together(spark):
    rows = spark.range(500).select(F.col("id").alias("tid"), F.lit(1.0).alias("a"), F.lit(2.0).alias("b"))
    tree = cut_boxes(rows, ["a", "b"], "tid", 10)
    assert tree.measure(tree.assign(rows)).count() == 1
    assert tree.measure(tree.assign(rows.limit(0))).count() == 0 and cut_boxes(rows.limit(0), ["a", "b"], "tid", 10).cuts == {}


def test_far_queries_of_one_run_find_their_own_boxes(spark):
    rows = _table(spark, 1000)
    tree = cut_boxes(rows, ["a", "b", "c"], "tid", 50)
    boxes = tree.measure(tree.assign(rows))
    # Made-up queries in one run: two far corners, and one without a place.
    asked = [(1, 0.0, 0.0, 0.0, 20.0), (2, float("nan"), 5.0, 5.0, 20.0), (3, 100.0, 100.0, 100.0, 30.0)]
    queries = spark.createDataFrame(asked, "qid long, a double, b double, c double, radius double").coalesce(1)
    found = {(r.qid, r.box) for r in box_distances(queries, boxes, ["a", "b", "c"], "euclidean", 10).collect()}
    near = lambda r, q: sum(max(lo - x, x - hi, 0) ** 2 for lo, hi, x in zip(r.low, r.high, q[1:4])) ** 0.5 <= q[4]
    assert found == {(q[0], r.box) for r in boxes.collect() for q in (asked[0], asked[2]) if near(r, q)}
