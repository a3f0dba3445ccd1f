"""Split and fold laws: exact counts, disjoint and complete, independent of partitioning."""

import math

from pyspark.sql import functions as F

from blotter.operators import splitting


def _frame(spark, n=5000):
    # Made-up offense lines, including repeated lines that draw the same value.
    rows = [(f"I{i % 4000:05d}", 100 + i % 37, f"L{i % 5}") for i in range(n)]
    return spark.createDataFrame(rows, "incident_number string, offense_code int, label string")


def test_exact_split_counts_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(splitting, "ROWS_PER_BUCKET", 100)  # many buckets
    df = _frame(spark)
    a = splitting.exact_split(df, 42, 0.1)
    b = splitting.exact_split(df.repartition(13), 42, 0.1)
    assert a.where(F.col("split") == "test").count() == math.ceil(5000 * 0.1)
    key = ["incident_number", "offense_code", "label", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    assert a.count() == 5000


def test_positions_match_sort(spark, monkeypatch):
    monkeypatch.setattr(splitting, "ROWS_PER_BUCKET", 50)
    df = _frame(spark, 3000).withColumn("d", splitting.line_draw(7))
    got = splitting.positions(df, "d", ["incident_number", "label"]).select("d", "incident_number", "label", "position")
    rows = sorted(got.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(3000))
    keys = [(r["d"], r["incident_number"], r["label"]) for r in rows]
    assert keys == sorted(keys)


def test_stratified_folds_balanced(spark, monkeypatch):
    monkeypatch.setattr(splitting, "ROWS_PER_BUCKET", 100)
    folds = splitting.stratified_folds(_frame(spark), 5, 42)
    sizes = folds.groupBy("label", "fold").count().collect()
    per_label = {}
    for r in sizes:
        per_label.setdefault(r["label"], []).append(r["count"])
    for counts in per_label.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_test_count_is_exact():
    assert splitting.test_count(7360, 0.1) == 736
    assert splitting.test_count(7357, 0.1) == 736
    assert splitting.test_count(0, 0.1) == 0


def test_positions_with_hot_tie_group(spark, monkeypatch):
    monkeypatch.setattr(splitting, "ROWS_PER_BUCKET", 40)
    # Made-up lines where one line holds a third of all rows (repeated versions).
    rows = [(f"I{i:05d}", 100 + i % 3, f"v{i}") for i in range(2000)] + [("I99999", 500, f"w{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "incident_number string, offense_code int, version string")
    df = df.withColumn("d", splitting.line_draw(3))
    got = splitting.positions(df, "d", ["incident_number"]).collect()
    assert sorted(r["position"] for r in got) == list(range(3000))
    ordered = sorted(got, key=lambda r: r["position"])
    keys = [(r["d"], r["incident_number"]) for r in ordered]
    assert keys == sorted(keys)


def test_ties_fall_alike_however_rows_are_dealt(spark):
    rows = spark.range(400).selectExpr("'I1' as incident_number", "1 as offense_code", "'x' as label", "id")
    chosen = lambda df: {r["id"] for r in splitting.exact_split(df).where("split = 'test'").collect()}
    assert chosen(rows.repartition(3)) == chosen(rows.orderBy("id", ascending=False).repartition(7))
