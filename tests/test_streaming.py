"""Streaming jobs give the same final tables whatever the file order, batch sizes and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.schema import FEED_COLUMNS, FEED_SCHEMA
from blotter.streaming import dedup, hourly, scoring
from blotter.streaming.source import feed_stream, run_to_end

PARTS = 5


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """The feed as part files without any order; repeats of a row can lie in different files."""
    folder = str(tmp_path_factory.mktemp("landing"))
    feed = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(sf0001, "incident_reports.parquet"))
    spread = feed.withColumn("part", (F.rand(3) * PARTS).cast("int"))
    for part in range(PARTS):
        spread.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/part{part}")
    return f"{folder}/part*", feed


def test_dedup_loses_and_repeats_nothing(spark, landing, tmp_dir):
    files, feed = landing
    want = feed.distinct()
    for name, sizes in (("one", [PARTS]), ("restarted", [2, 1])):
        out, checkpoint = f"{tmp_dir}/{name}", f"{tmp_dir}/{name}-checkpoint"
        for size in sizes:
            run_to_end(dedup.start_dedup(feed_stream(spark, files, files_per_batch=size), out, checkpoint))
        got = dedup.read_known(spark, out).select(*FEED_COLUMNS)
        assert got.count() == want.count() and got.subtract(want).isEmpty()


def test_replayed_batch_replaces_its_rows(spark, landing, tmp_dir):
    _, feed = landing
    first, second = feed.limit(300), feed.limit(500)
    for batch, number in ((first, 0), (second, 1), (second, 1)):
        dedup.append_new(batch, number, f"{tmp_dir}/replayed")
    assert dedup.read_known(spark, f"{tmp_dir}/replayed").count() == first.union(second).distinct().count()


def test_hourly_counts_independent_of_batches(spark, landing, sf0001, tmp_dir):
    files, _ = landing
    results = [sorted(map(tuple, hourly.stream_district_hourly_counts(spark, sf0001).collect()))]
    for size in (1, PARTS):
        run_to_end(hourly.start_hourly_counts(feed_stream(spark, files, files_per_batch=size), f"{tmp_dir}/h{size}"))
        results.append(sorted(map(tuple, hourly.read_counts(spark, f"{tmp_dir}/h{size}").collect())))
    assert results[0] == results[1] == results[2] and results[0]


def test_rows_without_a_part_are_scored(spark, sf0001):
    rows = scoring.stream_severity_scoring(spark, sf0001)
    feed = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(sf0001, "incident_reports.parquet"))
    assert rows.count() == feed.distinct().count()
    complete = rows.where(scoring._eligible() & F.col("reporting_area").rlike("[0-9]"))
    unknown = complete.where("ucr_part is null")
    assert unknown.count() > 0 and unknown.where("predicted_part is null").isEmpty()
    assert complete.where("predicted_part is null").isEmpty()


@pytest.mark.parametrize(
    "run, output, table",
    [
        (dedup.incident_stream_dedup, "output", "."),
        (hourly.stream_district_hourly_counts, "work", "counts"),
        (scoring.stream_severity_scoring, "work", "scored"),
    ],
)
def test_backlog_is_compared_once(spark, sf0001, tmp_dir, run, output, table):
    # File by file, the stored rows would be read again for each file.
    feed = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(sf0001, "incident_reports.parquet"))
    feed.repartition(3).write.parquet(f"{tmp_dir}/feed/incident_reports.parquet")
    more = {"checkpoint": f"{tmp_dir}/checkpoint"} if output == "output" else {}
    assert run(spark, f"{tmp_dir}/feed", **{output: f"{tmp_dir}/out"}, **more).count() > 0
    assert [x for x in os.listdir(f"{tmp_dir}/out/{table}") if x.startswith("batch=")] == ["batch=0"]
