"""Readers and writers: declared schemas, CSV round trips, partitioned ingest, merges,
newest-version upserts."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import ingest
from blotter.schema import FEED_COLUMNS, FEED_SCHEMA
from blotter.sources import writers
from blotter.sources.tables import SchemaMismatch, read_parquet_checked


def _feed(spark, sf0001):
    return spark.read.schema(FEED_SCHEMA).parquet(os.path.join(sf0001, "incident_reports.parquet"))


def test_schema_mismatch_fails(spark, tmp_dir):
    path = os.path.join(tmp_dir, "bad")
    spark.createDataFrame([("x", "1")], "incident_number string, offense_code string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet_checked(spark, path, FEED_SCHEMA)


def test_csv_round_trip_keeps_spaces(spark, tmp_dir):
    # Made-up report rows with leading and trailing spaces in text.
    df = spark.createDataFrame([(" C3", 3, 0.5, 1), ("n1 ", 1, 0.25, 2)], "district string, incidents long, share double, district_rank int")
    target = os.path.join(tmp_dir, "report")
    back = writers.write_csv_report(df, target)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        writers.write_csv_report(df, target)


def test_csv_round_trip_is_exact(spark, tmp_dir):
    # Made-up text with everything that CSV files are known to lose.
    texts = ["", None, " ", ' "a" ', '"', "a,b", "back\\slash\\", '\\"', "two\nlines", "\r\n", "a\rb", "#", "null", "é", "?"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    back = writers.write_csv_report(df, os.path.join(tmp_dir, "exact"), partitions=3)
    assert dict(back.collect()) == dict(enumerate(texts))
    alone = df.select("text")
    back = writers.write_csv_report(alone, os.path.join(tmp_dir, "alone"))
    assert sorted(back.collect(), key=str) == sorted(alone.collect(), key=str)


@pytest.mark.parametrize("change", ["lacks", "renames", "retypes"])
def test_every_file_of_a_folder_is_checked(spark, sf0001, tmp_dir, change):
    feed = _feed(spark, sf0001).limit(20)
    folder = os.path.join(tmp_dir, f"extracts-{change}")
    os.makedirs(os.path.join(folder, "incident_reports.parquet"))
    target = os.path.join(folder, "incident_reports.parquet")
    feed.coalesce(1).write.mode("append").parquet(target)
    assert ingest.yearly_extract_merge(spark, folder).count() == 20
    other = {
        "lacks": feed.drop("district"),
        "renames": feed.withColumnRenamed("district", "area"),
        "retypes": feed.withColumn("hour", F.col("hour").cast("string")),
    }[change]
    other.coalesce(1).write.mode("append").parquet(target)
    for job in (ingest.incident_ingest, ingest.yearly_extract_merge):
        with pytest.raises(SchemaMismatch):
            job(spark, folder)


def test_ingest_of_its_own_output(spark, sf0001, tmp_dir):
    table = os.path.join(tmp_dir, "own", "incident_reports.parquet")
    first = writers.write_partitioned_by_year(writers.distinct_rows(_feed(spark, sf0001)), table)
    assert ingest.incident_ingest(spark, os.path.dirname(table)).exceptAll(first).count() == 0


def test_ingest_partitions_and_refuses_overwrite(spark, sf0001, tmp_dir):
    feed = _feed(spark, sf0001)
    target = os.path.join(tmp_dir, "table")
    out = writers.write_partitioned_by_year(writers.distinct_rows(feed), target)
    assert out.count() == feed.distinct().count()
    assert any(name.startswith("year=") for name in os.listdir(target))
    with pytest.raises(FileExistsError):
        writers.write_partitioned_by_year(writers.distinct_rows(feed), target)
    again = writers.write_partitioned_by_year(writers.distinct_rows(feed.where(F.col("year") == 2016)), target, overwrite=True)
    assert again.count() == feed.where(F.col("year") == 2016).distinct().count()


def test_merge_binds_by_name(spark, sf0001, tmp_dir):
    feed = _feed(spark, sf0001)
    a, b = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "b")
    feed.where(F.col("year") < 2018).write.parquet(a)
    feed.where(~(F.col("year") < 2018) | F.col("year").isNull()).select(*reversed(FEED_COLUMNS)).write.parquet(b)
    merged = writers.merge_extracts(spark, [a, b], os.path.join(tmp_dir, "m"))
    assert merged.count() == feed.count()
    bad = os.path.join(tmp_dir, "c")
    feed.withColumn("hour", F.col("hour").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        writers.merge_extracts(spark, [a, bad], os.path.join(tmp_dir, "m2"))


def test_upsert_is_idempotent_and_keeps_newer(spark, sf0001, tmp_dir):
    feed = _feed(spark, sf0001)
    target = os.path.join(tmp_dir, "latest")
    first = writers.upsert_newest(spark, feed, target)
    second = writers.upsert_newest(spark, feed, target)
    assert sorted(first.collect()) == sorted(second.collect())
    # Replaying only older rows never replaces a newer stored version.
    oldest = feed.orderBy("extract_ts").limit(50)
    third = writers.upsert_newest(spark, oldest, target)
    assert sorted(third.collect()) == sorted(first.collect())
    line = ["incident_number", "offense_code"]
    latest = feed.groupBy(*line).agg(F.max("extract_ts").alias("m"))
    joined = third.join(latest, [third[c].eqNullSafe(latest[c]) for c in line])
    assert joined.where(F.col("extract_ts") != F.col("m")).count() == 0
