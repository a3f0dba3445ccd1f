"""Ingest jobs: the de-duplicated incident table, merged extracts and newest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import FEED_SCHEMA
from blotter.session import scratch_path
from blotter.sources import writers
from blotter.sources.tables import read_parquet_checked


def incident_ingest(spark: SparkSession, data_dir: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """Load the feed with its declared schema, drop exact repeat rows (all 19 columns) and
    write the clean table partitioned by year. Returns the written table."""
    target = target or scratch_path(spark, "incident-table")
    feed = read_parquet_checked(spark, f"{data_dir.rstrip('/')}/incident_reports.parquet", FEED_SCHEMA, every_file=True)
    return writers.write_partitioned_by_year(writers.distinct_rows(feed), target, overwrite=overwrite)


def yearly_extract_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Concatenate the extract files of the feed into one dataset, repeats included."""
    target = target or scratch_path(spark, "merged-extracts")
    path = f"{data_dir.rstrip('/')}/incident_reports.parquet"
    return writers.merge_extracts(spark, [path], target)


def latest_incident_versions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the feed into a table holding only the newest version of each offense line."""
    target = target or scratch_path(spark, "latest-versions")
    feed = read_parquet_checked(spark, f"{data_dir.rstrip('/')}/incident_reports.parquet", FEED_SCHEMA)
    return writers.upsert_newest(spark, feed, target)


INCIDENT_INGEST_SQL = "SELECT DISTINCT * FROM incident_reports"

YEARLY_EXTRACT_MERGE_SQL = "SELECT * FROM incident_reports"

LATEST_INCIDENT_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM incident_reports),
m AS (SELECT incident_number, offense_code, max(extract_ts) AS mx FROM d GROUP BY ALL)
SELECT d.* FROM d JOIN m ON d.incident_number IS NOT DISTINCT FROM m.incident_number
  AND d.offense_code IS NOT DISTINCT FROM m.offense_code AND d.extract_ts = m.mx
"""
