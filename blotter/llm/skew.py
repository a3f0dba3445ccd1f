"""Joins with a table of groups in which one group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1024


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row for each ``key`` and its
    number of rows as ``n``; ``total`` is the number of all rows. ``spread`` is a column of
    ``rows`` that differs within a group.

    A group of more than one row in SHARES is dealt over several tasks. There are fewer than
    SHARES such groups, whatever the data, so their keys can be sent to every task.
    """
    parts = F.ceil(F.col("n") * SHARES / F.lit(max(total, 1))).cast("int")
    large = groups.where(parts > 1).select(key, parts.alias("_parts"))
    drawn = F.pmod(F.hash(spread), F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(F.broadcast(large), key, "left").withColumn("_part", drawn).drop("_parts")
    return dealt.join(groups.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))), [key, "_part"]).drop("_part")
