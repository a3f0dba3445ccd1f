"""Category encodings: ordinal dictionaries, frequency indexes and one-hot vectors.

Dictionaries are built from distinct values (partial aggregation, so they cost one small
shuffle) and applied with equi-joins; a dictionary is broadcast only after its size has
been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.operators.lookup import BROADCAST_ROW_LIMIT
from blotter.session import cut_lineage


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every row and listed column, values as text."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(F.explode(pairs).alias("p")).select("p.*")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, records): frame rows holding each distinct value."""
    return _long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records"))


def _ranked(counts: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add the 0-based rank of each value within its column.

    Values are dealt to tasks by range and numbered there; each task's numbers start behind
    the values of the ranges before it. So no task sees all values of a column.
    """
    dealt = cut_lineage(counts.repartitionByRange("column_name", *order).withColumn("range", F.spark_partition_id()), "values")
    sizes = dealt.groupBy("column_name", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("column_name", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("column_name", "range").orderBy(*order))
    # A row for each column and task.
    numbered = dealt.withColumn("place", place).join(F.broadcast(starts), ["column_name", "range"])
    return numbered.withColumn(name, (F.col("start") + F.col("place") - 1).cast("int"))


def ordinal_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, code, records): code is the 0-based rank of the value among the
    column's distinct non-null values in ascending binary text order."""
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    return _ranked(counts, [F.col("value")], "code").select("column_name", "value", "code", "records")


def frequency_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, records, index): index 0 is the commonest value, ties broken by
    value in ascending binary text order."""
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    return _ranked(counts, [F.desc("records"), F.col("value")], "index").select("column_name", "value", "records", "index")


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of distinct values per column: one small number per column reaches the driver."""
    rows = dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["column_name"]: int(r["n"]) for r in rows}


def apply_ordinal(
    df: DataFrame,
    dictionary: DataFrame,
    columns: list[str],
    suffix: str = "",
    unseen: str = "count",
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Replace each listed column by its ordinal code from ``dictionary``.

    Values missing from the dictionary (or null) get the number of distinct values of that
    column when ``unseen='count'``, or stay null with ``unseen='null'``.
    """
    if sizes is None:
        sizes = dictionary_sizes(dictionary)
    out = df
    for c in columns:
        d = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__code_{c}")
        )
        # The dictionary's size is already known, so the broadcast needs no extra count.
        if sizes.get(c, 0) <= BROADCAST_ROW_LIMIT:
            d = F.broadcast(d)
        out = out.join(d, out[c].cast("string") == d[f"__v_{c}"], "left").drop(f"__v_{c}")
        code = F.col(f"__code_{c}")
        if unseen == "count":
            code = F.coalesce(code, F.lit(int(sizes.get(c, 0))))
        out = out.withColumn(c + suffix, code.cast("int")).drop(f"__code_{c}")
    return out


def one_hot(df: DataFrame, column: str, dictionary: DataFrame, out_col: str, size: int | None = None) -> DataFrame:
    """Indicator vector of ``column`` over the dictionary's values in code order: 1.0 at
    the row's value, 0.0 elsewhere (last category kept)."""
    if size is None:
        size = dictionary_sizes(dictionary.where(F.col("column_name") == column)).get(column, 0)
    coded = apply_ordinal(df, dictionary, [column], suffix="__code", unseen="null")
    vec = F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)) if size > 0 else F.array().cast("array<int>"),
        lambda i: F.when(i == F.col(column + "__code"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return coded.withColumn(out_col, vec).drop(column + "__code")
