import os

from pyspark.sql import functions as F

from blotter.llm.language import fit_language_model, language_report, predict_language
from tests.llm.rows import documents


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = language_report(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null")
    right, score = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right > 0.97 and score >= 0


def test_odd_texts(spark):
    # Made-up phrases stand for two languages.
    langs = ["xx", "yy"] * 20 + [None] * 6
    texts = ["the cat and the dog " * 3, "der hund und die katze " * 3] * 20 + [None, "", "12 345 !?", "日本語", "THE CAT!", "katze"]
    docs = documents(spark, texts, langs=langs)
    model = fit_language_model(docs.select("text", "lang"))
    out = {r.doc_id: r for r in predict_language(docs, model).collect()}
    assert [out[k].lang_pred for k in (40, 41, 42, 44, 45)] == ["und", "und", "und", "xx", "yy"]
    assert out[43].lang_pred in ("xx", "yy") and all(0 <= r.lang_score <= 1 for r in out.values())
    assert out[44].text == "THE CAT!" and out[44].n_chars == 8
    nothing = fit_language_model(docs.where("lang is null").select("text", "lang"))
    assert {r.lang_pred for r in predict_language(docs, nothing).collect()} == {"und"}
    assert predict_language(docs.limit(0), model).count() == 0
