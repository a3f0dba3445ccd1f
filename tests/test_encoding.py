"""Dictionaries number all values of a column, whatever the number of tasks."""

from collections import Counter

from blotter.operators import encoding


def test_ranks_across_many_ranges(spark):
    values = [f"v{i * 7919 % 5000:05d}" for i in range(5000)] + ["v00003"] * 50 + [None, "", "é"]
    df = spark.createDataFrame([(v, len(v or "") % 3) for v in values], "a string, b int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        codes = encoding.ordinal_dictionary(df, ["a", "b"]).collect()
        index = encoding.frequency_dictionary(df, ["a"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    known = sorted({v for v in values if v is not None})
    assert {r["value"]: r["code"] for r in codes if r["column_name"] == "a"} == {v: i for i, v in enumerate(known)}
    assert sorted(r["code"] for r in codes if r["column_name"] == "b") == [0, 1]
    counts = Counter(v for v in values if v is not None)
    assert [r["value"] for r in sorted(index, key=lambda r: r["index"])] == sorted(known, key=lambda v: (-counts[v], v))


def test_no_values(spark):
    empty = spark.createDataFrame([], "a string")
    assert encoding.ordinal_dictionary(empty, ["a"]).count() == 0
