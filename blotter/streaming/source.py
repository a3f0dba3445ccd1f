"""The feed as a stream: Parquet extract files picked up as they land, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import FEED_SCHEMA


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed files under ``path`` (a folder or a glob) with the declared schema.

    Files are taken oldest first, ``files_per_batch`` at a time when given, so a
    restarted query resumes with the next unseen file.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def feed_glob(data_dir: str) -> str:
    """Glob of the feed's files in a data folder."""
    return f"{data_dir.rstrip('/')}/incident_reports*.parquet"


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
