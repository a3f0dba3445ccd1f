"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams of one to three bytes that both
contain (a blended spectrum of presences). Kernel ridge regression, one language against the
rest, is fitted on a few landmark texts instead of all (Nystroem's method). The landmarks'
n-grams times their weights give one weight for each n-gram and language, so that a batch of
documents is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.hashing import text_bytes
from blotter.llm.text_scores import is_held_out

TEXTS_PER_LANGUAGE = 600  # labelled texts, about, that the model is fitted on
LANDMARKS_PER_LANGUAGE = 60
PIECES = (20, 60, 250)  # bytes; short pieces of the texts teach the model short texts
RIDGE = 1e-2
CELLS_AT_ONCE = 2_000_000  # of the matrix of texts by n-grams
BYTES_AT_ONCE = 1 << 20
UNKNOWN = "und"

# Symbols of the n-grams: 0 for all of ASCII but letters, 1 to 26 for these, and one for each
# byte of other characters.
SYMBOLS = 155
SYMBOL = np.zeros(256, np.int32)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:] = np.arange(27, SYMBOLS)
TWO, THREE, CODES = SYMBOLS, SYMBOLS + SYMBOLS**2, SYMBOLS + SYMBOLS**2 + SYMBOLS**3


def grams(text: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of one to three bytes; each length has codes of its own."""
    one = np.concatenate([SYMBOL[:1], SYMBOL[text], SYMBOL[:1]])
    two = one[:-1] * SYMBOLS + one[1:]
    return np.concatenate([one, two + TWO, two[:-1] * SYMBOLS + one[2:] + THREE])


@dataclass
class LanguageModel:
    """Weights of known n-grams for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def places(self) -> np.ndarray:
        """The row of weights of each possible n-gram; unknown ones have one past the last."""
        places = np.full(CODES, len(self.codes), np.int32)
        places[self.codes] = np.arange(len(self.codes))
        return places

    def products(self, texts: list[np.ndarray], places: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each text its known n-grams, as a row of length one, times ``weights``."""
        known, out = len(self.codes), np.zeros((len(texts), weights.shape[1]))
        step = max(1, CELLS_AT_ONCE // (known + 1))
        found = np.zeros((min(step, len(texts)), known + 1), np.float32)
        for row in range(0, len(texts), step):
            part = texts[row : row + step]
            found[:] = 0
            for k, text in enumerate(part):
                for at in range(0, max(len(text), 1), BYTES_AT_ONCE):  # overlapping by a whole n-gram
                    found[k, places[grams(text[max(at - 2, 0) : at + BYTES_AT_ONCE])]] = 1
            present = found[: len(part), :known]
            out[row : row + len(part)] = present @ weights / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return out


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit on ``labelled`` (text, lang), of which a bounded number of texts is used.

    Of each language, about TEXTS_PER_LANGUAGE different texts are drawn by a hash of the text,
    and used as a whole. Rows without a text or language take no part. Without any labelled
    text, every document's language is unknown.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text", F.lit(1)).alias("draw"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()
    wanted = F.lit(False)
    for lang, n in sizes:
        limit = int((1 << 64) * min(1, TEXTS_PER_LANGUAGE / n)) - (1 << 63) - 1
        wanted = wanted | ((F.col("lang") == lang) & (F.col("draw") <= limit))
    sample = rows.where(wanted).dropDuplicates(["lang", "draw"]).orderBy("draw", "lang").toArrow()
    names = np.array(sample["lang"].to_pylist(), object)
    texts = [np.frombuffer(t.encode(), np.uint8) for t in sample["text"].to_pylist()]
    languages = sorted(set(names.tolist()))
    if not languages:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    marks = np.concatenate([np.flatnonzero(names == x)[:LANDMARKS_PER_LANGUAGE] for x in languages])
    codes = np.unique(np.concatenate([np.unique(grams(texts[k])) for k in marks]))
    model = LanguageModel(languages, codes, np.zeros((len(codes), len(languages)), np.float32))
    places = model.places()
    draws = np.random.default_rng(11)
    pieces, owners = list(texts), list(range(len(texts)))
    for size in PIECES:
        for k, text in enumerate(texts):
            at = int(draws.integers(0, max(1, len(text) - size)))
            pieces.append(text[at : at + size])
            owners.append(k)
    landmarks = np.zeros((len(marks), len(codes) + 1), np.float32)
    for row, k in enumerate(marks):
        landmarks[row, places[grams(texts[k])]] = 1
    landmarks = landmarks[:, :-1]
    landmarks /= np.sqrt(np.maximum(landmarks.sum(axis=1, keepdims=True), 1))
    between = model.products(pieces, places, landmarks.T)
    within = (landmarks @ landmarks.T).astype(float)
    target = np.where(names[owners][:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    system = between.T @ between + RIDGE * len(pieces) * within / len(marks) + 1e-6 * np.eye(len(marks))
    model.weights = (landmarks.T @ np.linalg.solve(system, between.T @ target)).astype(np.float32)
    return model


_places: dict[int, np.ndarray] = {}


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and lang_score (0 to 1) to documents, from their whole text alone.

    A text that is null or has no letter is ``und`` with score 0. If two languages fit a text
    equally well, the first one by name is taken. All other columns are
    kept; columns named like the two new ones are replaced.
    """
    keep = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(model.codes.tobytes())
        if key not in _places:
            _places.clear()
            _places[key] = model.places()
        for batch in batches:
            column = batch.column(keep.index("text"))
            data, offsets = text_bytes(column)
            names, scores = [], []
            texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            fit = model.products(texts, _places[key], model.weights)
            for k, text in enumerate(texts):
                # The rare text without a plain letter is looked at letter by letter.
                plain = model.languages and ((text | 32) - 97 < 26).any()
                if plain or model.languages and any(map(str.isalpha, text.tobytes().decode())):
                    best = int(fit[k].argmax())
                    names.append(model.languages[best])
                    scores.append(min(1.0, max(0.0, (1 + float(fit[k, best])) / 2)))
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
            new = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*keep, "lang_pred", "lang_score"])

    rows = docs.select(*keep)
    added = rows.withColumns({"lang_pred": F.lit("").cast("string"), "lang_score": F.lit(None).cast("double")})
    return rows.mapInArrow(predict, added.schema)


def labelled_rows(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.where(~held_out).select("text", "lang")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on three of four folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"), 4)
    model = fit_language_model(labelled_rows(docs, held_out))
    rows = predict_language(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
