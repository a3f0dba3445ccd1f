"""Writers: CSV reports, the partitioned incident table, merged extracts and the table of
newest versions. Writes run from many tasks; nothing is funnelled through one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import FEED_COLUMNS, FEED_SCHEMA, REPORT_COLUMNS
from blotter.sources.tables import CSV_EXACT, NULL_MARK, read_csv_checked, read_parquet_checked

# A CSV file with line breaks in its text can't be split, so files are kept small instead.
ROWS_PER_CSV_FILE = 1_000_000


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_csv_report(df: DataFrame, target: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as CSV files with a header to a new folder and return the rows read back
    with the same schema. Fails if ``target`` exists. Text survives the round trip exactly:
    empty text, outer spaces, quotes, backslashes and line breaks. Null is written as
    ``NULL_MARK``, so a text that is exactly the mark comes back null. ``partitions`` spreads a report that sits in one partition
    (after a global ranking, say) over several writer tasks."""
    if partitions:
        df = df.repartition(partitions)
    writer = df.write.mode("errorifexists").options(**CSV_EXACT, nullValue=NULL_MARK)
    writer.option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(target)
    return read_csv_checked(df.sparkSession, target, df.schema, null_value=NULL_MARK)


def write_partitioned_by_year(df: DataFrame, target: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``year`` (null years get their own
    partition) and return the table read back. Refuses to replace an existing table unless
    ``overwrite`` is set."""
    spark = df.sparkSession
    if _path_exists(spark, target) and not overwrite:
        raise FileExistsError(f"{target} exists; pass overwrite=True to replace it")
    # Adaptive execution sizes the writer tasks by data: a large year is split over many tasks
    # and small ones share a task.
    (
        df.hint("rebalance", F.col("year"))
        .write.mode("overwrite" if overwrite else "errorifexists")
        .partitionBy("year")
        .parquet(target)
    )
    back = spark.read.parquet(target)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


def merge_extracts(spark: SparkSession, paths: list[str], target: str, fmt: str = "parquet") -> DataFrame:
    """Concatenate extract files into one dataset, keeping every row.

    Columns are bound by name: a file whose columns or types disagree with the feed schema
    makes the job fail. The merged rows are written to ``target`` and returned read back.
    """
    frames = []
    for path in paths:
        if fmt == "csv":
            frames.append(read_csv_checked(spark, path, FEED_SCHEMA))
        else:
            frames.append(read_parquet_checked(spark, path, FEED_SCHEMA, every_file=True))
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f)
    merged.select(*FEED_COLUMNS).write.mode("errorifexists").parquet(target)
    return spark.read.schema(FEED_SCHEMA).parquet(target)


def newest_versions(rows: DataFrame) -> DataFrame:
    """Distinct rows holding the greatest ``extract_ts`` of their offense line
    (incident_number, offense_code; a null code is a line of its own).

    The latest time per line comes from a partial aggregation; joining it back keeps every
    distinct row that shares it. Adaptive execution splits a line that holds many rows.
    """
    line = ["incident_number", "offense_code"]
    distinct_rows = rows.select(*FEED_COLUMNS).distinct()
    latest = distinct_rows.groupBy(*line).agg(F.max("extract_ts").alias("extract_ts"))
    cond = (
        distinct_rows["incident_number"].eqNullSafe(latest["incident_number"])
        & distinct_rows["offense_code"].eqNullSafe(latest["offense_code"])
        & (distinct_rows["extract_ts"] == latest["extract_ts"])
    )
    return distinct_rows.join(latest, cond, "left_semi")


def upsert_newest(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Merge ``updates`` into the table at ``target`` so that it holds only the newest
    version(s) of each offense line: new lines are inserted, older versions replaced and
    newer stored versions kept. Re-running with the same input leaves the table unchanged.

    The table is a folder of numbered snapshots (``v=0``, ``v=1`` ...); each merge writes
    the next snapshot completely before it becomes the one readers see, so a failed run
    leaves the previous snapshot intact.
    """
    current = _latest_snapshot(spark, target)
    merged = updates.select(*FEED_COLUMNS)
    if current is not None:
        merged = merged.unionByName(spark.read.schema(FEED_SCHEMA).parquet(current[1]))
    result = newest_versions(merged)
    version = 0 if current is None else current[0] + 1
    path = f"{target.rstrip('/')}/v={version}"
    result.write.mode("errorifexists").parquet(path)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def _latest_snapshot(spark: SparkSession, target: str):
    if not _path_exists(spark, target):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        try:
            v = int(name[2:])
        except ValueError:
            continue
        if best is None or v > best[0]:
            best = (v, status.getPath().toString())
    return best


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows distinct over all feed columns (two nulls count as equal)."""
    return df.select(*FEED_COLUMNS).distinct()


__all__ = [
    "REPORT_COLUMNS",
    "distinct_rows",
    "merge_extracts",
    "newest_versions",
    "upsert_newest",
    "write_csv_report",
    "write_partitioned_by_year",
]
