"""Association mining over the categorical severity table.

Each transaction is one row of the transaction table, as the set of items
``column=value`` of its categorical columns. Frequent itemsets are grown item by item, as in
FP-growth: beside each itemset stand the items that may still follow it, once for all
transactions in which they are equal. These rows are spread over all tasks, and their number
depends on how many different transactions there are, not on how often each occurs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.frames import TRANSACTIONS_EXPORT_SQL, transactions
from blotter.session import cut_lineage
from blotter.sources.tables import read_feed

ITEM_COLUMNS = ["district", "street", "day_of_week", "offense_code_group", "label", "month_token", "slot_token"]


def basket(rows: DataFrame, columns=ITEM_COLUMNS) -> DataFrame:
    """One ``items`` array per row: ``column=value`` for each listed, non-null column.
    Prefixing the column name keeps equal values of different columns apart."""
    items = F.array(
        *[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in columns]
    )
    return rows.select(F.filter(items, lambda x: x.isNotNull()).alias("items"))


def grow_itemsets(baskets: DataFrame, least: int) -> DataFrame:
    """(items, freq) of every itemset that at least ``least`` of the ``baskets`` hold, items sorted.

    No basket may hold an item twice.
    """
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") >= least)
    common = [r["item"] for r in counts.collect()]  # few: each is in ``least`` baskets
    rest = F.array_sort(F.filter("items", lambda item: item.isin(common))).alias("rest")
    rows = baskets.select(F.array().cast("array<string>").alias("items"), rest).groupBy("items", "rest").agg(F.count("*").alias("freq"))
    levels = []
    while True:
        longer = rows.select("items", "rest", "freq", F.posexplode("rest").alias("at", "item"))
        longer = longer.select(F.array_append("items", F.col("item")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "freq")
        longer = cut_lineage(longer.groupBy("items", "rest").agg(F.sum("freq").alias("freq")), "grown")
        levels.append(cut_lineage(longer.groupBy("items").agg(F.sum("freq").alias("freq")).where(F.col("freq") >= least), "itemsets"))
        if levels[-1].isEmpty():
            return reduce(DataFrame.unionByName, levels)
        rows = longer.where(F.size("rest") > 0).join(levels[-1].select("items"), "items")


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    """Attribute combinations present in at least ``min_support`` of the transactions."""
    baskets = cut_lineage(basket(transactions(read_feed(spark, data_dir))), "baskets")
    n = baskets.count()
    found = grow_itemsets(baskets, max(1, math.ceil(min_support * n)))
    return found.select("items", "freq", (F.col("freq") / F.lit(n)).alias("support"))


def association_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.05, min_confidence: float = 0.3
) -> DataFrame:
    """Rules X => y between frequent combinations, with confidence, lift and support."""
    rules = set_rules(frequent_itemsets(spark, data_dir, min_support), min_confidence).where(F.size("consequent") == 1)
    return rules.select("antecedent", F.col("consequent")[0].alias("consequent"), "confidence", "lift", "support")


def set_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules X => Y with any number of items on both sides, from frequent ``itemsets`` (sorted
    items, freq, support) that hold all their own parts.

    Every itemset is parted in each possible way, numbered by the bits of X. It has at most one
    item for each column of the transactions, which bounds the number of ways.
    """
    ways = F.expr("explode(sequence(1L, shiftleft(1L, size(items)) - 2))")
    side = lambda bit: F.expr(f"filter(items, (x, k) -> (shiftright(mask, k) & 1) = {bit})")
    parted = itemsets.where(F.size("items") > 1).select("items", "freq", "support", ways.alias("mask"))
    parted = parted.select(side(1).alias("antecedent"), side(0).alias("consequent"), "freq", "support")
    known = lambda name, **columns: itemsets.select(F.col("items").alias(name), *[F.col(c).alias(new) for new, c in columns.items()])
    sure = parted.join(known("antecedent", x_freq="freq"), "antecedent").withColumn("confidence", F.col("freq") / F.col("x_freq"))
    sure = sure.where(F.col("confidence") >= min_confidence).join(known("consequent", y_support="support"), "consequent")
    return sure.select("antecedent", "consequent", "support", "confidence", (F.col("confidence") / F.col("y_support")).alias("lift"))


def attribute_set_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Which combinations of place, time, offense group and severity imply which others."""
    return set_rules(frequent_itemsets(spark, data_dir, min_support), min_confidence)


_ITEMS_SQL = ", ".join(f"'{c}=' || CAST({c} AS VARCHAR)" for c in ITEM_COLUMNS)

FREQUENT_ITEMSETS_SQL = f"""
WITH t AS ({TRANSACTIONS_EXPORT_SQL}),
n AS (SELECT count(*) AS n FROM t),
c AS (SELECT {", ".join(ITEM_COLUMNS)}, count(*) AS freq FROM t GROUP BY CUBE ({", ".join(ITEM_COLUMNS)}))
SELECT list_sort(list_filter([{", ".join(f"'{c}=' || {c}" for c in ITEM_COLUMNS)}], lambda x: x IS NOT NULL)) AS items,
       CAST(freq AS BIGINT) AS freq, freq / n AS support
FROM c, n
WHERE freq >= 0.05 * n AND len(list_filter([{", ".join(f"'{c}=' || {c}" for c in ITEM_COLUMNS)}], lambda x: x IS NOT NULL)) > 0
"""

ASSOCIATION_RULES_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL})
SELECT x.items AS antecedent, list_filter(z.items, lambda e: NOT list_contains(x.items, e))[1] AS consequent,
       z.freq / x.freq AS confidence,
       (z.freq / x.freq) / y.support AS lift,
       z.support AS support
FROM f z JOIN f x ON len(z.items) = len(x.items) + 1 AND list_has_all(z.items, x.items)
JOIN f y ON len(y.items) = 1 AND y.items[1] = list_filter(z.items, lambda e: NOT list_contains(x.items, e))[1]
WHERE z.freq / x.freq >= 0.3
"""

ATTRIBUTE_SET_RULES_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL.replace("0.05", "0.01")})
SELECT x.items AS antecedent, y.items AS consequent, z.support AS support, z.freq / x.freq AS confidence,
       (z.freq / x.freq) / y.support AS lift
FROM f z JOIN f x ON len(z.items) > len(x.items) AND list_has_all(z.items, x.items)
JOIN f y ON y.items = list_filter(z.items, lambda e: NOT list_contains(x.items, e))
WHERE z.freq / x.freq >= 0.3
"""
