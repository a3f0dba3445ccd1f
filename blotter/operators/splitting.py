"""Seeded splits and folds with exact counts, computed without a global sort.

Exact positions in a seeded order come from bucket offsets: the draw's leading bits pick a
bucket, a small aggregation counts rows per bucket, a window over that small table turns
the counts into offsets, and a row's position is its bucket's offset plus its rank inside
the bucket. Rows that tie on the whole order key (copies of one offense line, say) are
further split by a hash of the row, so windows run over many small pieces, never over the
whole table, a whole class or one large group of ties.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions.draws import md5_draw
from blotter.operators.lookup import broadcast_if_small

DRAW_BITS = 32
ROWS_PER_BUCKET = 50_000
MAX_BUCKET_BITS = 20


def line_draw(seed: int = 42) -> Column:
    """The seeded draw of an offense line: MD5 of ``seed:incident_number:offense_code``."""
    return md5_draw(seed, "incident_number", "offense_code")


def _bucket_bits(n: int) -> int:
    if n <= ROWS_PER_BUCKET:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n / ROWS_PER_BUCKET)))


def positions(
    df: DataFrame,
    draw: str,
    order: list[str],
    partition: list[str] | None = None,
    n_rows: int | None = None,
    name: str = "position",
) -> DataFrame:
    """Add the 0-based ``position`` of each row within ``partition`` when rows are ordered
    by ``draw`` (a non-negative 32-bit integer column) and then by ``order``; rows equal in
    all of these are numbered by a hash of their ``record_key``, or of the whole row without one.

    Rows are first summarised per (order key, row-hash bucket), so a key shared by a large
    share of all rows becomes several summary rows. Offsets of the summary rows come from
    per-bucket sums and a running sum inside each draw bucket; a row's position is its
    summary row's offset plus its rank inside that summary row (ordered by the row hash).
    Every window therefore covers one bucket or one summary row, never a whole table,
    class or tie group.
    """
    partition = list(partition or [])
    if n_rows is None:
        n_rows = df.count()
    bits = _bucket_bits(n_rows)
    identity = ["record_key"] if "record_key" in df.columns else df.columns
    row_hash = F.pmod(F.xxhash64(*identity), F.lit(1 << DRAW_BITS))
    if bits == 0:
        # Few rows: one window per partition key is small enough.
        w0 = Window.partitionBy(*partition).orderBy(draw, *order, row_hash)
        return df.withColumn(name, (F.row_number().over(w0) - 1).cast("long"))
    keys = partition + [draw] + list(order)
    rows = df.withColumn("__h", row_hash).withColumn("__hb", F.shiftright(F.col("__h"), DRAW_BITS - bits))
    summary = rows.groupBy(*keys, "__hb").agg(F.count(F.lit(1)).alias("__n"))
    summary = summary.withColumn("__bucket", F.shiftright(F.col(draw), DRAW_BITS - bits))
    per_bucket = summary.groupBy(*partition, "__bucket").agg(F.sum("__n").alias("__bn"))
    before_bucket = Window.partitionBy(*partition).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = per_bucket.select(
        *partition, "__bucket", F.coalesce(F.sum("__bn").over(before_bucket), F.lit(0)).alias("__boff")
    )
    summary = summary.join(broadcast_if_small(bucket_offsets), partition + ["__bucket"])
    before_row = (
        Window.partitionBy(*partition, "__bucket")
        .orderBy(draw, *order, "__hb")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = summary.select(
        *keys, "__hb", (F.col("__boff") + F.coalesce(F.sum("__n").over(before_row), F.lit(0))).alias("__off")
    )
    cond = [rows[c].eqNullSafe(summary[c]) for c in keys] + [rows["__hb"] == summary["__hb"]]
    joined = rows.join(summary, cond).select(rows["*"], summary["__off"])
    inside = Window.partitionBy(*keys, "__hb").orderBy("__h")
    return joined.withColumn(name, (F.col("__off") + F.row_number().over(inside) - 1).cast("long")).drop(
        "__h", "__hb", "__off"
    )


def test_count(n: int, test_share: float) -> int:
    """ceil(n * test_share), computed exactly on the decimal value of the share."""
    return math.ceil(Fraction(str(test_share)) * n)


def exact_split(
    frame: DataFrame,
    seed: int = 42,
    test_share: float = 0.1,
    tie_order: tuple[str, ...] = ("incident_number", "label"),
) -> DataFrame:
    """Add ``split``: the ceil(n * test_share) rows with the smallest seeded draw are
    'test', the rest 'train'."""
    n = frame.count()
    m = test_count(n, test_share)
    drawn = frame.withColumn("__draw", line_draw(seed))
    placed = positions(drawn, "__draw", list(tie_order), n_rows=n)
    return placed.withColumn("split", F.when(F.col("position") < m, "test").otherwise("train")).drop(
        "position", "__draw"
    )


def stratified_folds(
    frame: DataFrame, n_folds: int = 5, seed: int = 42, label: str = "label", tie_order=("incident_number",)
) -> DataFrame:
    """Add ``fold``: within each label, rows in seeded-draw order are dealt to folds
    0, 1, ... n_folds - 1 in turn, so fold sizes of a label differ by at most one."""
    drawn = frame.withColumn("__draw", line_draw(seed))
    placed = positions(drawn, "__draw", list(tie_order), partition=[label])
    return placed.withColumn("fold", (F.col("position") % n_folds).cast("int")).drop("position", "__draw")


def bernoulli_split(frame: DataFrame, seed: int, test_share: float = 0.1) -> DataFrame:
    """Add ``split``: each row is 'test' with probability ``test_share``, decided by a
    seeded draw of its offense line (independent of partitioning and retries)."""
    u = line_draw(seed) / F.lit(float(2**32))
    return frame.withColumn("split", F.when(u < F.lit(test_share), "test").otherwise("train"))
