"""Evaluation of stored model runs: the ``model_scores`` table holds the rows each run
scored and ``model_runs`` describes the runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.operators import metrics
from blotter.sources.tables import read_table

CLASSIFICATION_TARGETS = ("severity", "crime_type")
REGRESSION_TARGETS = ("severity_code",)


def _scores(spark: SparkSession, data_dir: str, targets, split: str | None = "test") -> DataFrame:
    """Distinct scored rows of the runs with the given targets (exact repeats once)."""
    runs = read_table(spark, data_dir, "model_runs").where(F.col("target").isin(*targets)).select("run_id")
    scores = read_table(spark, data_dir, "model_scores")
    if split is not None:
        scores = scores.where(F.col("split") == split)
    # model_runs is a small registry; the semi-join keeps only the chosen runs.
    return scores.distinct().join(F.broadcast(runs), "run_id", "left_semi")


def _class_counts(spark, data_dir, split="test", extra_keys=()):
    rows = _scores(spark, data_dir, CLASSIFICATION_TARGETS, split)
    rows = rows.withColumn("prediction", F.col("prediction").cast("int"))
    return metrics.confusion_counts(rows, ["run_id", *extra_keys])


SCORED_SQL = """
SELECT DISTINCT s.* FROM model_scores s JOIN model_runs r USING (run_id)
WHERE s.split = 'test' AND r.target IN ('severity', 'crime_type')
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled confusion counts of each classification run on its test rows."""
    return metrics.zero_filled_confusion(_class_counts(spark, data_dir), ["run_id"])


CONFUSION_MATRIX_SQL = f"""
WITH s AS ({SCORED_SQL}),
c AS (SELECT run_id, label, CAST(prediction AS INTEGER) AS prediction, count(*) AS n FROM s GROUP BY 1, 2, 3),
k AS (SELECT run_id, label AS cls FROM c UNION SELECT run_id, prediction FROM c)
SELECT a.run_id, a.cls AS label, b.cls AS prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM k a JOIN k b ON a.run_id = b.run_id
LEFT JOIN c ON c.run_id = a.run_id AND c.label = a.cls AND c.prediction = b.cls
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error rate of each classification run on its test rows."""
    s = metrics.summary(_class_counts(spark, data_dir), ["run_id"])
    return s.select(
        "run_id", F.col("rows").alias("test_rows"), "accuracy", (1 - F.col("accuracy")).alias("error_rate")
    )


ACCURACY_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT run_id, CAST(count(*) AS BIGINT) AS test_rows,
       avg(CASE WHEN CAST(prediction AS INTEGER) = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN CAST(prediction AS INTEGER) = label THEN 1.0 ELSE 0.0 END) AS error_rate
FROM s GROUP BY run_id
"""

_PER_CLASS_SQL = """
c AS (SELECT {keys}, label, CAST(prediction AS INTEGER) AS prediction, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT {keys}, label AS cls FROM c UNION SELECT {keys}, prediction FROM c),
pc AS (SELECT {kk}, k.cls,
         coalesce((SELECT sum(n) FROM c WHERE {match} AND c.label = k.cls), 0) AS support,
         coalesce((SELECT sum(n) FROM c WHERE {match} AND c.prediction = k.cls), 0) AS predicted,
         coalesce((SELECT sum(n) FROM c WHERE {match} AND c.label = k.cls AND c.prediction = k.cls), 0) AS correct
       FROM k),
pr AS (SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS precision,
              CASE WHEN support > 0 THEN correct / support ELSE 0 END AS recall FROM pc),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM pr)
"""


def _per_class_sql(keys):
    return _PER_CLASS_SQL.format(
        keys=", ".join(keys),
        kk=", ".join(f"k.{k}" for k in keys),
        match=" AND ".join(f"c.{k} = k.{k}" for k in keys),
    )


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class F1 weighted by true class size, for each classification run."""
    return metrics.summary(_class_counts(spark, data_dir), ["run_id"]).select("run_id", "weighted_f1")


WEIGHTED_F1_SQL = f"""
WITH s AS ({SCORED_SQL}),
{_per_class_sql(["run_id"])}
SELECT run_id, sum(f1 * support) / sum(support) AS weighted_f1 FROM f GROUP BY run_id
"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, support and predicted count per class of each run."""
    pc = metrics.per_class(_class_counts(spark, data_dir), ["run_id"])
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "class_names")
    out = pc.join(F.broadcast(runs), "run_id", "left")
    name = F.when(
        (F.col("cls") >= 0) & (F.col("cls") < F.size(F.col("class_names"))),
        F.try_element_at(F.col("class_names"), F.col("cls") + 1),
    )
    return out.select(
        "run_id",
        F.col("cls").cast("int").alias("class_code"),
        name.alias("class_name"),
        "precision",
        "recall",
        "f1",
        "support",
        "predicted",
    )


CLASS_REPORT_SQL = f"""
WITH s AS ({SCORED_SQL}),
{_per_class_sql(["run_id"])}
SELECT f.run_id, CAST(f.cls AS INTEGER) AS class_code,
       CASE WHEN f.cls >= 0 AND f.cls < len(r.class_names) THEN r.class_names[f.cls + 1] END AS class_name,
       precision, recall, f1, CAST(support AS BIGINT) AS support, CAST(predicted AS BIGINT) AS predicted
FROM f LEFT JOIN model_runs r USING (run_id)
"""


def train_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of every classification run within each split."""
    counts = _class_counts(spark, data_dir, split=None, extra_keys=("split",))
    return metrics.summary(counts, ["run_id", "split"]).select("run_id", "split", "rows", "accuracy", "weighted_f1")


TRAIN_TEST_SCORES_SQL = f"""
WITH s AS (SELECT DISTINCT s.* FROM model_scores s JOIN model_runs r USING (run_id)
           WHERE r.target IN ('severity', 'crime_type')),
{_per_class_sql(["run_id", "split"])}
SELECT run_id, split, CAST(sum(support) AS BIGINT) AS rows, sum(correct) / sum(support) AS accuracy,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM f GROUP BY run_id, split
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, MSE, RMSE and MAE of each regression run on its test rows."""
    return metrics.regression_summary(_scores(spark, data_dir, REGRESSION_TARGETS), ["run_id"])


REGRESSION_METRICS_SQL = """
WITH s AS (SELECT DISTINCT s.* FROM model_scores s JOIN model_runs r USING (run_id)
           WHERE s.split = 'test' AND r.target = 'severity_code')
SELECT run_id, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(label) > 0 THEN 1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)) END AS r2,
       avg((label - prediction) ^ 2) AS mse, sqrt(avg((label - prediction) ^ 2)) AS rmse,
       avg(abs(label - prediction)) AS mae
FROM s GROUP BY run_id
"""


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification runs ranked by test accuracy within their target, with weighted F1
    and the gain over always predicting the commonest label."""
    counts = _class_counts(spark, data_dir)
    s = metrics.summary(counts, ["run_id"]).join(metrics.majority_share(counts, ["run_id"]), "run_id")
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "target", "model", "feature_set")
    out = s.join(F.broadcast(runs), "run_id").withColumn("gain", F.col("accuracy") - F.col("majority_share"))
    out = metrics.dense_rank_desc(out, ["target"], "accuracy")
    return out.select(
        "run_id", "target", "model", "feature_set", "accuracy", "weighted_f1", "majority_share", "gain", "rank"
    )


RUN_LEADERBOARD_SQL = f"""
WITH s AS ({SCORED_SQL}),
{_per_class_sql(["run_id"])},
sm AS (SELECT run_id, sum(correct) / sum(support) AS accuracy, sum(f1 * support) / sum(support) AS weighted_f1
       FROM f GROUP BY run_id),
mj AS (SELECT run_id, max(support) / sum(support) AS majority_share FROM f GROUP BY run_id)
SELECT run_id, r.target, r.model, r.feature_set, accuracy, weighted_f1, majority_share,
       accuracy - majority_share AS gain,
       CAST(dense_rank() OVER (PARTITION BY r.target ORDER BY accuracy DESC) AS INTEGER) AS rank
FROM sm JOIN mj USING (run_id) JOIN model_runs r USING (run_id)
"""


def stored_vote(spark: SparkSession, data_dir: str, target: str = "crime_type") -> DataFrame:
    """Hard vote of all stored runs of one target on each scored offense line."""
    rows = _scores(spark, data_dir, (target,)).withColumn("prediction", F.col("prediction").cast("int"))
    line = ["incident_number", "offense_code"]
    per_run = metrics.most_common(rows, ["run_id", *line], "prediction")
    vote = metrics.most_common(per_run, line, "prediction").select(*line, "prediction")
    extras = rows.groupBy(*line).agg(
        F.countDistinct("run_id").alias("voters"), F.min("label").alias("label")
    )
    return vote.join(extras, line).select(*line, "voters", "prediction", "label")


STORED_VOTE_SQL = """
WITH s AS (SELECT DISTINCT s.* FROM model_scores s JOIN model_runs r USING (run_id)
           WHERE s.split = 'test' AND r.target = 'crime_type'),
p AS (SELECT run_id, incident_number, offense_code, CAST(prediction AS INTEGER) AS prediction, count(*) AS n
      FROM s GROUP BY ALL),
pr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, incident_number, offense_code
                                                    ORDER BY n DESC, prediction) AS rn FROM p) WHERE rn = 1),
v AS (SELECT incident_number, offense_code, prediction, count(*) AS runs FROM pr GROUP BY ALL),
vb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_number, offense_code
                                                    ORDER BY runs DESC, prediction) AS rn FROM v) WHERE rn = 1),
e AS (SELECT incident_number, offense_code, count(DISTINCT run_id) AS voters, min(label) AS label FROM s GROUP BY ALL)
SELECT incident_number, offense_code, CAST(voters AS BIGINT) AS voters, prediction, label
FROM vb JOIN e USING (incident_number, offense_code)
"""


def prediction_preview(spark: SparkSession, data_dir: str, run_id: str = "r01_tree_sev", n: int = 10) -> DataFrame:
    """The first ``n`` distinct scored rows of a run in a stable order."""
    order = ["incident_number", "offense_code", "split", "label", "prediction", "probability"]
    rows = read_table(spark, data_dir, "model_scores").where(F.col("run_id") == run_id).drop("run_id").distinct()
    # orderBy + limit runs as a per-partition top-n followed by a merge of n rows per task.
    top = rows.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *order)


PREDICTION_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY incident_number, offense_code, split, label, prediction,
                               probability NULLS FIRST) AS INTEGER) AS position, *
FROM (SELECT DISTINCT incident_number, offense_code, split, label, prediction, probability
      FROM model_scores WHERE run_id = 'r01_tree_sev')
ORDER BY position LIMIT 10
"""
