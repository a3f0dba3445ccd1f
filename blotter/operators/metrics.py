"""Classification and regression metrics as aggregations.

Every metric starts from per-(group, label, prediction) counts, which a partial
aggregation produces without moving rows; the per-class arithmetic then runs on that
small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def confusion_counts(df: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(keys..., label, prediction, rows) for the pairs that occur."""
    return df.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def class_union(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., cls): the union of label and prediction values of each group."""
    return (
        counts.select(*keys, F.col("label").alias("cls"))
        .unionByName(counts.select(*keys, F.col("prediction").alias("cls")))
        .distinct()
    )


def zero_filled_confusion(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Every (label, prediction) pair over each group's classes, 0 where none occur.

    The grid is an equi-join of the small class table with itself on the group keys.
    """
    scoped = keys or ["__all"]
    if not keys:
        counts = counts.withColumn("__all", F.lit(0))
    classes = class_union(counts, scoped)
    grid = classes.select(*scoped, F.col("cls").alias("label")).join(
        classes.select(*scoped, F.col("cls").alias("prediction")), scoped
    )
    return grid.join(counts, scoped + ["label", "prediction"], "left").select(
        *keys, "label", "prediction", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def per_class(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., cls, support, predicted, correct, precision, recall, f1) for every class
    in the union of labels and predictions; undefined ratios are 0."""
    classes = class_union(counts, keys)
    support = counts.groupBy(*keys, F.col("label").alias("cls")).agg(F.sum("rows").alias("support"))
    predicted = counts.groupBy(*keys, F.col("prediction").alias("cls")).agg(F.sum("rows").alias("predicted"))
    correct = (
        counts.where(F.col("label") == F.col("prediction"))
        .groupBy(*keys, F.col("label").alias("cls"))
        .agg(F.sum("rows").alias("correct"))
    )
    k = keys + ["cls"]
    out = classes.join(support, k, "left").join(predicted, k, "left").join(correct, k, "left")
    out = out.select(
        *k,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("support", "predicted", "correct")],
    )
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(F.lit(0.0))
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def summary(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., rows, accuracy, weighted_f1): weighted F1 weights each class's F1 by its
    true count."""
    classes = per_class(counts, keys)
    return classes.groupBy(*keys).agg(
        F.sum("support").cast("long").alias("rows"),
        (F.sum("correct") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def majority_share(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., majority_share): share of rows holding the group's commonest label."""
    per_label = counts.groupBy(*keys, "label").agg(F.sum("rows").alias("n"))
    return per_label.groupBy(*keys).agg((F.max("n") / F.sum("n")).alias("majority_share"))


def regression_summary(df: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(keys..., n, r2, mse, rmse, mae); r2 is null when all labels are equal.

    The residual sums and the label's sum of squares come from one aggregation:
    sum((y - mean)^2) = sum(y^2) - n * mean^2 is avoided for stability, using the
    variance aggregate instead.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(F.abs(y - p)).alias("sae"),
        F.var_pop(y).alias("var_y"),
    )
    mse = F.col("sse") / F.col("n")
    return agg.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        F.when(F.col("var_y") > 0, 1 - F.col("sse") / (F.col("var_y") * F.col("n"))).alias("r2"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
    )


def most_common(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """(keys..., value, n): the value with the largest count (or summed weight) per group,
    ties to the lowest value."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.groupBy(*keys, value).agg(w.alias("n"))
    best = counts.groupBy(*keys).agg(F.max(F.struct(F.col("n"), F.negative(F.col(value)).alias("neg"))).alias("b"))
    return best.select(*keys, F.negative(F.col("b.neg")).alias(value), F.col("b.n").alias("n"))


def dense_rank_desc(df: DataFrame, partition: list[str], order: str, name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(F.desc(order))
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def most_common_label(counts: DataFrame, keys: list[str], label: str, count: str) -> DataFrame:
    """Per group, the label with the largest count, ties to the lowest label (any
    orderable type). ``counts`` is already aggregated, so the window runs on small groups."""
    w = Window.partitionBy(*keys).orderBy(F.desc(count), F.col(label))
    return counts.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")
