import os

import corpus_pipeline
from blotter.llm.bpe import word_vocabulary
from tests.llm.rows import documents


def test_each_stage_takes_effect(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, sf0001))
        counts.append(docs.count())
    _, language, distinct, clean, masked, tokens = counts
    assert counts == sorted(counts, reverse=True) and distinct < language and clean == masked == tokens > 0
    assert docs.where("size(ids) = 0").isEmpty() and os.path.exists(word_vocabulary())


def test_texts_stay_when_no_language_is_given(spark):
    docs = documents(spark, ["plain words", None, "", "12 345 !?", "日本語"])
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 4}


def test_stages_keep_columns_with_any_name(spark, sf0001):
    texts = ["a plain text of some words", "a plain text of some words", None, "", "password = hunter2secret"]  # made up
    docs = documents(spark, texts, [1, 2, None, 3, 3]).withColumnsRenamed({"source": "_id", "lang": "leak_id", "n_chars": "_secrets"})
    for stage, left in ((corpus_pipeline.remove_near_duplicates, 3), (corpus_pipeline.remove_leaks, 5), (corpus_pipeline.hide_secrets, 5)):
        rows = stage(spark, docs, sf0001)
        assert rows.columns == docs.columns
        # Rows come back with the values that they had, but for masked texts.
        kept = rows.drop("text").collect()
        assert len(kept) == left and set(kept) <= set(docs.drop("text").collect())
        assert stage(spark, docs.limit(0), sf0001).count() == 0
