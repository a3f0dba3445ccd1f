"""Incidents per district and event hour from the feed as a stream, with rows more than
30 days late set aside.

The event time is the first 19 characters of ``occurred_on_date`` read as UTC. Rows
published more than 30 days after their event go to a quarantine table. Each micro-batch
adds the counts of its new rows under its own number, and the counts table is their sum, so
the result does not depend on batch sizes, file order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.temporal import event_time, utc_hour_start
from blotter.schema import FEED_SCHEMA
from blotter.session import scratch_path
from blotter.streaming.dedup import path_exists, start_dedup
from blotter.streaming.source import feed_glob, feed_stream, run_to_end

LATE_LIMIT = "30 days"
COUNTS_SCHEMA = "district string, hour_start timestamp, incidents bigint"


def start_hourly_counts(stream: DataFrame, work: str, available_now: bool = True):
    """Start the counting query; its tables and checkpoint lie in ``work``."""

    def count(rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("event_ts", event_time())
        late = F.col("extract_ts") > F.col("event_ts") + F.expr(f"INTERVAL {LATE_LIMIT}")
        quarantined = rows.where(late | F.col("event_ts").isNull()).drop("event_ts")
        quarantined.write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
        accepted = rows.where(~late & F.col("district").isNotNull())
        counts = accepted.groupBy("district", utc_hour_start("event_ts").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("incidents")
        )
        counts.write.mode("overwrite").parquet(f"{work}/counts/batch={batch_id}")

    return start_dedup(stream, f"{work}/rows", f"{work}/checkpoint", count, available_now)


def read_counts(spark: SparkSession, work: str) -> DataFrame:
    """The counts of all batches so far."""
    if not path_exists(spark, f"{work}/counts"):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{work}/counts")
    return counts.groupBy("district", "hour_start").agg(F.sum("incidents").alias("incidents"))


def stream_district_hourly_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run the hourly count stream over the available feed and return the counts table."""
    work = work or scratch_path(spark, "hourly-counts")
    run_to_end(start_hourly_counts(feed_stream(spark, feed_glob(data_dir)), work))
    return read_counts(spark, work)


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(f"{work}/quarantine")


STREAM_DISTRICT_HOURLY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM incident_reports),
e AS (SELECT *, strptime(substr(occurred_on_date, 1, 19), '%Y-%m-%d %H:%M:%S') AS event_ts,
             CAST(timezone('UTC', extract_ts) AS TIMESTAMP) AS ex FROM d)
SELECT district, date_trunc('hour', event_ts) AS hour_start, CAST(count(*) AS BIGINT) AS incidents
FROM e WHERE district IS NOT NULL AND event_ts IS NOT NULL AND ex <= event_ts + INTERVAL 30 DAY
GROUP BY 1, 2
"""
