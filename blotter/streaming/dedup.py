"""Append only rows not delivered before.

Equal rows always carry the same publication time, whichever file delivers them and in
whatever order. The table of known rows is partitioned by 30-day periods of publication,
and each micro-batch is compared with the periods that it touches. No row is too late to be taken, and
nothing is kept in the stream's own state. A batch writes under its number, so that a batch
replayed after a restart replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import FEED_COLUMNS, FEED_SCHEMA
from blotter.session import scratch_path
from blotter.streaming.source import feed_glob, feed_stream, run_to_end

PERIOD_SECONDS = 30 * 86_400


def path_exists(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def read_known(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows, with the ``batch`` and ``period`` that they were stored under."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], FEED_SCHEMA).withColumns({"batch": F.lit(0), "period": F.lit(0)})
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA)
    return spark.read.schema(f"{fields}, batch int, period int").parquet(table)


def append_new(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Store the rows of a batch that equal no earlier row (nulls equal), and return them."""
    spark = batch.sparkSession
    period = F.coalesce(F.floor(F.unix_seconds("extract_ts") / PERIOD_SECONDS).cast("int"), F.lit(-1))
    periods = [r[0] for r in batch.select(period).distinct().collect()]
    known = read_known(spark, table).where((F.col("batch") < batch_id) & F.col("period").isin(periods))
    new = batch.select(*FEED_COLUMNS).subtract(known.select(*FEED_COLUMNS))
    # Adaptive execution sizes the files by data, not by tasks times periods.
    dealt = new.withColumn("period", period).hint("rebalance", F.col("period"))
    dealt.write.mode("overwrite").partitionBy("period").parquet(f"{table}/batch={batch_id}")
    return read_known(spark, table).where(F.col("batch") == batch_id).select(*FEED_COLUMNS)


def start_dedup(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    then: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
):
    """Start the query that appends new rows to ``table`` and hands them to ``then``."""

    def take(batch: DataFrame, batch_id: int) -> None:
        new = append_new(batch, batch_id, table)
        if then:
            then(new, batch_id)

    writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def incident_stream_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the feed, drop rows already delivered, append the rest to a table that
    survives restarts; returns the table once the available input is read."""
    output = output or scratch_path(spark, "deduplicated-feed")
    checkpoint = checkpoint or scratch_path(spark, "deduplicated-feed-checkpoint")
    run_to_end(start_dedup(feed_stream(spark, feed_glob(data_dir)), output, checkpoint))
    return read_known(spark, output).select(*FEED_COLUMNS)


INCIDENT_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM incident_reports"
