"""Crime types with probabilities, from a linear support vector classifier for each pair of types."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import metrics
from blotter.plans.knn import crime_type_split
from blotter.session import cut_lineage

ROUNDS = 50
PAIRS_AT_ONCE = 6
LEAST_CHANCE = 1e-7  # of a class in a pair, so that no pair alone rules a class out


def fit_pair(rows: DataFrame, reg: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and offset whose logistic function is the chance of ``target`` 1, from ``vector``.

    A hinge-loss classifier gives the margin, and a logistic regression on the margin alone
    turns it into a probability (Platt's method).
    """
    svm = LinearSVC(featuresCol="vector", labelCol="target", maxIter=ROUNDS, regParam=reg).fit(rows)
    margins = svm.transform(rows).select("target", vector_to_array("rawPrediction")[1].alias("margin"))
    rows = VectorAssembler(inputCols=["margin"], outputCol="one").transform(margins)
    fit = LogisticRegression(featuresCol="one", labelCol="target", maxIter=ROUNDS).fit(rows)
    slope = float(fit.coefficients[0])
    return slope * svm.coefficients.toArray(), slope * svm.intercept + fit.intercept


def couple(chances: np.ndarray) -> np.ndarray:
    """One distribution for each row from ``chances[row, i, j]``, that of class i against class j.

    Minimises the sum over pairs of (chance of j * p_i - chance of i * p_j) squared, with all
    p adding up to one (Wu, Lin and Weng, 2004).
    """
    n, k, _ = chances.shape
    off = ~np.eye(k, dtype=bool)
    system = np.zeros((n, k + 1, k + 1))
    system[:, :k, :k] = np.where(off, -chances * chances.transpose(0, 2, 1), 0)
    system[:, range(k), range(k)] = (np.where(off, chances.transpose(0, 2, 1), 0) ** 2).sum(axis=2)
    system[:, :k, k] = system[:, k, :k] = 1
    target = np.zeros((n, k + 1, 1))
    target[:, k] = 1
    found = np.clip(np.linalg.solve(system, target)[:, :k, 0], 0, None)
    return found / found.sum(axis=1, keepdims=True)


def pairwise_probabilities(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """``test`` with classes, probability and prediction, learned from ``label`` of ``train``.

    The features must be numbers without nulls. With a single class its probability is one.
    """
    classes = sorted(r["label"] for r in train.select("label").distinct().collect())
    vectors = VectorAssembler(inputCols=features, outputCol="vector").transform(train).select("vector", "label")
    vectors = cut_lineage(vectors, "pairs")
    pairs = list(combinations(range(len(classes)), 2))

    def fit(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        first, second = (classes[k] for k in pair)
        rows = vectors.where(F.col("label").isin(first, second))
        return fit_pair(rows.select("vector", (F.col("label") == first).cast("double").alias("target")))

    with ThreadPool(PAIRS_AT_ONCE) as pool:
        fits = pool.map(fit, pairs)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[features].to_numpy(dtype=float)
            chances = np.zeros((len(x), len(classes), len(classes)))
            for (i, j), (weights, offset) in zip(pairs, fits, strict=True):
                chance = 1 / (1 + np.exp(-np.clip(x @ weights + offset, -50, 50)))
                chances[:, i, j] = np.clip(chance, LEAST_CHANCE, 1 - LEAST_CHANCE)
                chances[:, j, i] = 1 - chances[:, i, j]
            yield batch.assign(probability=list(couple(chances)))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in test.schema)
    scored = test.mapInPandas(predict, f"{columns}, probability array<double>")
    names = F.array(*map(F.lit, classes))
    best = F.array_position("probability", F.array_max("probability")).cast("int")
    return scored.withColumn("classes", names).withColumn("prediction", F.element_at("classes", best))


def crime_type_svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """A probability for each crime type for every test record."""
    split = crime_type_split(spark, data_dir)
    rows = pairwise_probabilities(split.train, split.test, split.features)
    return rows.select("incident_number", "offense_code", "label", "prediction", "classes", "probability")


def probability_report(scored: DataFrame) -> DataFrame:
    """Accuracy, weighted F1 and log loss of records with a probability for each class."""
    chance = F.coalesce(F.get("probability", (F.array_position("classes", F.col("label")) - 1).cast("int")), F.lit(0.0))
    loss = scored.agg(F.avg(-F.log(F.greatest(chance, F.lit(1e-15)))).alias("log_loss"))
    summary = metrics.summary(metrics.confusion_counts(scored, []), [])
    return summary.withColumn("log_loss", F.lit(loss.first()[0]))
