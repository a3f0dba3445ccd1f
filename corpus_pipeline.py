"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import bpe_encode, word_vocabulary
from blotter.llm.buckets import new_names
from blotter.llm.decontaminate import find_leaks
from blotter.llm.language import UNKNOWN, fit_language_model, predict_language
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.secret_scan import find_secrets, mask_secrets
from blotter.session import cut_lineage


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: those without a text or without a letter."""
    model = fit_language_model(docs.select("text", "lang"))
    if not model.languages:  # no label to learn from, so no language can be told
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = predict_language(docs, model)
    return predicted.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leak_id, leak_hash = new_names(docs, "id", "hash")
    leaks = leaks.select(F.col("doc_id").alias(leak_id), F.col("text_hash").alias(leak_hash)).distinct()
    same = docs["doc_id"].eqNullSafe(F.col(leak_id)) & (F.xxhash64(docs["text"]) == F.col(leak_hash))
    return docs.join(leaks, same, "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets; every document stays."""
    return mask_secrets(docs, find_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    rows = docs.select("doc_id", "lang", "source", "text")
    return bpe_encode(rows, word_vocabulary(), decoded="decoded").drop("text")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_leaks),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` through all stages; what each one keeps is stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name)
    return docs
