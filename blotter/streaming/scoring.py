"""Score feed rows with a stored severity model as they arrive.

A severity tree is trained in batch and stored with the category dictionaries it was
coded with and its class names. The streaming job cleans each arriving row with the
modelling frame's rules, codes it with the (small, checked) dictionaries, and appends the
row with its predicted part to an output table. Whether the row's own part is known makes
no difference. Rows that lack a feature are written too, with a null prediction.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import encoding, splitting
from blotter.operators import frames as fr
from blotter.operators.lookup import broadcast_if_small
from blotter.plans.knn import feature_order
from blotter.schema import FEED_COLUMNS, FEED_SCHEMA, STRING_FEATURES
from blotter.session import cut_lineage, scratch_path
from blotter.sources.tables import read_feed
from blotter.streaming.dedup import start_dedup
from blotter.streaming.source import feed_glob, feed_stream, run_to_end

FEATURES = feature_order(fr.frame_features("severity", "all"))
TEXT = [c for c in FEATURES if c in STRING_FEATURES]


def train_and_store(spark: SparkSession, data_dir: str, model_dir: str, seed: int = 42, max_depth: int = 15) -> str:
    """Fit a severity tree on the training rows of the feed and store it in ``model_dir``."""
    frame = cut_lineage(fr.model_frame(read_feed(spark, data_dir), "severity", "all", keep_ids=True))
    train = splitting.bernoulli_split(frame, seed, 0.1).where(F.col("split") == "train")
    dictionary = cut_lineage(encoding.ordinal_dictionary(train, TEXT))
    sizes = encoding.dictionary_sizes(dictionary)
    names = sorted(r["label"] for r in train.select("label").distinct().collect())
    index = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(float(i)))])
    coded = encoding.apply_ordinal(train, dictionary, TEXT, sizes=sizes)
    coded = coded.withColumn("label_idx", F.try_element_at(index, F.col("label")))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        coded.select(*[F.col(c).cast("double") for c in FEATURES], "label_idx")
    )
    model = DecisionTreeClassifier(maxDepth=max_depth, seed=seed, labelCol="label_idx").fit(vectors)
    model.write().overwrite().save(f"{model_dir}/tree")
    dictionary.write.mode("overwrite").parquet(f"{model_dir}/dictionary")
    meta = spark.createDataFrame([(json.dumps({"classes": names, "sizes": sizes, "features": FEATURES}),)], "meta string")
    meta.write.mode("overwrite").text(f"{model_dir}/meta")
    return model_dir


def _eligible() -> F.Column:
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    return fr.in_bounds() & complete


def scored(rows: DataFrame, model_dir: str) -> DataFrame:
    """Feed rows with ``predicted_part`` (null for rows that lack a feature)."""
    spark = rows.sparkSession
    meta = json.loads(spark.read.text(f"{model_dir}/meta").first()["value"])
    classes, sizes = meta["classes"], meta["sizes"]
    dictionary = spark.read.parquet(f"{model_dir}/dictionary")
    model = DecisionTreeClassificationModel.load(f"{model_dir}/tree")
    out = rows.withColumn("area_int", fr.area_number())
    for c in TEXT:
        d = broadcast_if_small(
            dictionary.where(F.col("column_name") == c).select(
                F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__c_{c}")
            )
        )
        out = out.join(d, out[c] == d[f"__v_{c}"], "left").withColumn(
            f"__c_{c}", F.coalesce(F.col(f"__c_{c}"), F.lit(int(sizes.get(c, 0))))
        )
    feature_cols = [
        (F.col("area_int") if c == "reporting_area" else F.col(f"__c_{c}") if c in TEXT else F.col(c)).cast("double")
        for c in FEATURES
    ]
    ok = F.coalesce(_eligible() & F.col("area_int").isNotNull(), F.lit(False))
    coded = out.select(*FEED_COLUMNS, ok.alias("__ok"), *[F.coalesce(c, F.lit(0.0)).alias(f"__f{i}") for i, c in enumerate(feature_cols)])
    assembler = VectorAssembler(inputCols=[f"__f{i}" for i in range(len(FEATURES))], outputCol="features", handleInvalid="keep")
    part = F.try_element_at(F.array(*[F.lit(x) for x in classes]), F.col("prediction").cast("int") + 1)
    return model.transform(assembler.transform(coded)).select(*FEED_COLUMNS, F.when(F.col("__ok"), part).alias("predicted_part"))


def start_scoring(stream: DataFrame, model_dir: str, work: str, available_now: bool = True):
    """Start the scoring query; its tables and checkpoint lie in ``work``."""

    def score(rows: DataFrame, batch_id: int) -> None:
        scored(rows, model_dir).write.mode("overwrite").parquet(f"{work}/scored/batch={batch_id}")

    return start_dedup(stream, f"{work}/rows", f"{work}/checkpoint", score, available_now)


def stream_severity_scoring(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Store a severity model trained on the feed, then score the feed as a stream and
    return the output table of rows with their predicted part."""
    work = work or scratch_path(spark, "severity-scoring")
    model_dir = train_and_store(spark, data_dir, f"{work}/model")
    run_to_end(start_scoring(feed_stream(spark, feed_glob(data_dir)), model_dir, work))
    # A new schema: StructType.add would change the shared feed schema in place.
    schema = T.StructType(FEED_SCHEMA.fields + [T.StructField("predicted_part", T.StringType())])
    return spark.read.schema(schema).parquet(f"{work}/scored")
