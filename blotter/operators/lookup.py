"""Joins against small lookup tables, with a checked size before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Lookups at or below this many rows are broadcast; anything larger is shuffled.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows;
    a larger table is joined by shuffling.

    The count stops early (``limit``) and nothing is cached, so a long session that runs
    many jobs does not accumulate lookup tables in memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def code_categories(codes: DataFrame, taxonomy: DataFrame, criminal_only: bool = False) -> DataFrame:
    """Map each distinct offense code to the taxonomy row whose range holds it.

    Ranges are half-open ``[range_lo, range_hi)``; where ranges nest (a single code inside a
    wider range) the narrowest range wins. ``codes`` holds an ``offense_code`` column; the
    result has one row per matched code with ``category`` and ``crime_group``. Both inputs
    are small (distinct codes and a hand-made sheet), so the range join works on them
    before any join with the feed.
    """
    tax = taxonomy
    if criminal_only:
        tax = tax.where(F.col("criminal"))
    tax = tax.withColumn("width", F.col("range_hi") - F.col("range_lo"))
    distinct_codes = codes.select("offense_code").where(F.col("offense_code").isNotNull()).distinct()
    # Equi-join on the hundred of the code: each range is listed under every hundred it spans.
    tax_b = tax.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.col("range_lo") / 100), F.floor((F.col("range_hi") - 1) / 100))),
    )
    matched = (
        distinct_codes.withColumn("bucket", F.floor(F.col("offense_code") / 100))
        .join(broadcast_if_small(tax_b), "bucket")
        .where((F.col("offense_code") >= F.col("range_lo")) & (F.col("offense_code") < F.col("range_hi")))
    )
    w = Window.partitionBy("offense_code").orderBy("width", "range_lo", "category")
    return (
        matched.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select("offense_code", "category", "crime_group", "criminal")
    )
