"""Reading the feed and its lookups with declared schemas."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schema import FEED_SCHEMA, TABLE_SCHEMAS
from blotter.session import cut_lineage

# CSV options that keep text exactly as it is, for writing and reading: nothing is trimmed,
# quotes are doubled, and backslashes mean themselves.
CSV_EXACT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
NULL_MARK = "\\N"
FEED_NULL_MARK = "?"
# Instants to the microsecond.
CSV_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MISFIT = "misfit_line"
FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """Raised when stored columns or types differ from the declared schema."""


def _plain(dtype: T.DataType) -> str:
    return dtype.simpleString()


def check_schema(actual: T.StructType, declared: T.StructType, where: str = "input") -> None:
    """Fail unless ``actual`` has exactly the declared column names and types (by name)."""
    got = {f.name: _plain(f.dataType) for f in actual.fields}
    want = {f.name: _plain(f.dataType) for f in declared.fields}
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        retyped = sorted(c for c in set(got) & set(want) if got[c] != want[c])
        raise SchemaMismatch(
            f"{where}: columns differ from the declared schema "
            f"(missing {missing}, unexpected {extra}, retyped {retyped})"
        )


def read_parquet_checked(
    spark: SparkSession, path: str, schema: T.StructType, every_file: bool = False
) -> DataFrame:
    """Read Parquet with a declared schema after checking the stored one matches it.

    The stored schema comes from file footers, so the check reads no rows. By default one
    footer stands for the folder. ``every_file`` checks them all, for folders whose files
    were written by different deliveries: a column that one file lacks would be read as null.
    """
    stored = spark.read.parquet(path)
    check_schema(stored.schema, schema, where=path)
    files = stored.inputFiles() if every_file else []
    if len(files) > 1:

        def check(file: str) -> None:
            file = unquote(file)
            own = spark.read.parquet(file).schema
            # Partition columns stand in the names of folders; the check above covers them.
            folders = {part.partition("=")[0] for part in file.split("/")[:-1] if "=" in part}
            dealt = [f for f in stored.schema if f.name in folders - set(own.names)]
            check_schema(T.StructType([*own, *dealt]), schema, where=file)

        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            list(pool.map(check, files))
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``incident_reports``, ``offense_codes`` ...) from a folder."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_parquet_checked(spark, path, schema)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def read_csv_checked(spark: SparkSession, paths, schema: T.StructType, null_value: str | None = None):
    """Read CSV files with a header, binding columns by name; files whose header disagrees
    with the declared schema make the read fail instead of shifting columns."""
    reader = spark.read.schema(schema).options(**CSV_EXACT, multiLine=True, enforceSchema=False, mode="FAILFAST")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(paths)


@dataclass
class LoadedExtracts:
    """``rows`` fit the declared types; ``misfits`` (file, line) don't."""

    rows: DataFrame
    misfits: DataFrame


def load_csv_extracts(
    spark: SparkSession, folder: str, schema: T.StructType = FEED_SCHEMA, null_value: str = FEED_NULL_MARK
) -> LoadedExtracts:
    """Load all CSV extracts under a folder with a declared schema.

    Every file has a header; its columns may stand in any order. A file that lacks, renames or
    adds a column makes the load fail. Lines that don't fit the declared types are set aside
    with the name of their file. Text comes back exactly, but for text that equals the null
    mark. Times are written as in ``CSV_TIMES``.
    """
    options = {**CSV_EXACT, "multiLine": True, "recursiveFileLookup": True}
    files = [unquote(f) for f in spark.read.option("recursiveFileLookup", True).text(folder).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        names = tuple(spark.read.options(**options).csv(file).columns)
        if sorted(names) != sorted(schema.names):
            raise SchemaMismatch(f"{file}: columns {sorted(names)} differ from the declared {sorted(schema.names)}")
        return names

    by_order: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, names in zip(files, pool.map(header, files)):
            by_order[names].append(file)
    loaded = spark.createDataFrame([], T.StructType([*schema, T.StructField("file", T.StringType()), T.StructField(MISFIT, T.StringType())]))
    for names, group in by_order.items():
        own = T.StructType([*[schema[c] for c in names], T.StructField(MISFIT, T.StringType())])
        reader = spark.read.schema(own).options(**options, enforceSchema=False, nullValue=null_value, timestampFormat=CSV_TIMES)
        rows = reader.option("columnNameOfCorruptRecord", MISFIT).csv(group)
        loaded = loaded.unionByName(rows.withColumn("file", F.col("_metadata.file_path")))
    loaded = cut_lineage(loaded, "extracts")
    fits = F.col(MISFIT).isNull()
    return LoadedExtracts(loaded.where(fits).select(*schema.names), loaded.where(~fits).select("file", F.col(MISFIT).alias("line")))
