"""Scoring text with a byte model: prediction by partial matching.

The model counts which byte follows each context of up to ORDER bytes. A byte that its
longest context has not seen is coded by an escape to the next shorter context, where the
bytes that the longer one could have coded are excluded. A text's score is the sum of the
log10 probabilities of its bytes and of its end.

Training leaves a table with one row for each distinct byte run, and scoring asks that table
for the distinct runs of each bucket of documents, so neither holds the model in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.buckets import deal
from blotter.llm.hashing import slices, text_bytes, word_hashes
from blotter.session import cut_lineage

Key = tuple[pa.Scalar, ...]
ORDER = 5
# Bytes that never occur in UTF-8 mark what stands before and after a text.
START, END = 0xFE, 0xFF
SYMBOLS = 256
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 1 << 20
BUCKET_BYTES = 16 << 20
END_WORD = 0  # stands for the end of a document among word hashes


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end of the texts with the ORDER bytes before it, as one integer, and where each text's start."""
    n, rows = len(data), len(offsets) - 1
    room = ORDER + 1  # around each text: ORDER start marks and one end mark
    padded = np.full(n + rows * room, START, np.uint8)
    at = np.repeat(np.arange(1, rows + 1) * room - 1, np.diff(offsets)) + np.arange(n)
    padded[at] = LOWER[data]
    last = offsets[1:] + np.arange(1, rows + 1) * room - 1
    padded[last] = END
    codes = np.zeros(len(padded) - ORDER if rows else 0, np.uint64)
    for k in range(room if rows else 0):
        codes = codes << np.uint64(8) | padded[k : k + len(codes)]
    starts = offsets[:-1] + np.arange(rows) * room
    wanted = np.ones(len(codes), bool)
    for k in range(1, ORDER + 1):  # runs that end in the marks before the next text
        wanted[starts[1:] - k] = False
    return codes[wanted], offsets + np.arange(rows + 1)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's values."""
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, values, len(keys))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys, 0 where a key is missing."""
    if len(keys) == 0:
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Lookup:
    """Values by 64-bit key in an open-addressed table, for many keys at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.rows = np.full(1 << bits, len(keys))  # the free places
        self.keys, self.values = np.append(keys, np.uint64(0)), np.append(values, 0.0)
        open_, at = np.arange(len(keys)), self.place(keys)
        while len(open_):
            free = self.rows[at] == len(keys)
            self.rows[at[free]] = open_[free]  # of several for one place the last one stays
            open_, at = (x[self.rows[at] != open_] for x in (open_, at))
            at = at + 1 & self.last
        self.table = self.keys[self.rows]

    def place(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The values of keys, 0 where a key is missing."""
        at = self.place(keys)
        out = self.rows[at]
        open_ = np.flatnonzero((self.table[at] != keys) & (out < len(self.keys) - 1))
        while len(open_):
            step = at[open_] + 1 & self.last
            at[open_] = step
            out[open_] = self.rows[step]
            open_ = open_[(self.table[step] != keys[open_]) & (self.rows[step] < len(self.keys) - 1)]
        return self.values[out]


def run_scores(runs: np.ndarray, counts: np.ndarray, low: tuple[np.ndarray, np.ndarray], asked: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each asked run, given the bytes before it.

    ``runs`` and ``counts`` are all trained runs whose contexts end in the same two bytes as
    the asked ones. ``low`` has the counts of all pairs of neighbouring bytes.
    """
    score, open_ = np.zeros(len(asked)), np.ones(len(asked), bool)
    longer = None  # runs of the next longer order, and their contexts' numbers of bytes seen
    for order in range(ORDER, -1, -1):
        mask = np.uint64((1 << 8 * (order + 1)) - 1)
        keys, n = _summed((runs if order > 1 else low[0]) & mask, counts if order > 1 else low[1])
        contexts, total = _summed(keys >> np.uint64(8), n)
        _, seen = _summed(keys >> np.uint64(8), np.ones(len(keys)))
        context = (asked & mask) >> np.uint64(8)
        mass, kinds = _find(contexts, total, context), _find(contexts, seen, context)
        if longer is not None:
            wide, wide_mask = longer
            excluded, lost = _summed(wide >> np.uint64(8), _find(keys, n, wide & mask))
            _, many = _summed(wide >> np.uint64(8), np.ones(len(wide)))
            above = (asked & wide_mask) >> np.uint64(8)
            mass, kinds = mass - _find(excluded, lost, above), kinds - _find(excluded, many, above)
        hit = _find(keys, n, asked & mask)
        live = open_ & (kinds > 0)
        found = live & (hit > 0)
        score[live] += np.log10(np.where(found, hit, kinds)[live] / (mass + kinds)[live])
        open_ &= ~found
        longer = keys, mask
        if order == 0:
            score[open_] -= np.log10(max(1, SYMBOLS - len(keys)))
    return score


def train_byte_model(docs: DataFrame) -> DataFrame:
    """Count each byte together with the ORDER bytes before it: (run, n), over all texts.

    A null or empty text counts its end alone. Letters A-Z count as a-z. The table is stored
    in the checkpoint folder.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for row, end in slices(offsets, SLICE_BYTES):
                codes, _ = byte_runs(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
                runs, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n)], ["run", "n"])

    rows = docs.select(F.col("text").cast("string").alias("text"))
    return cut_lineage(rows.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")), "byte-model")


def count_words(docs: DataFrame) -> DataFrame:
    """Count each word by its hash, and the ends of documents as END_WORD: (word, n).

    Letters A-Z count as a-z. The table is stored in the checkpoint folder.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            words, n = np.unique(word_hashes(LOWER[data], offsets, SLICE_BYTES)[0], return_counts=True)
            words, n = np.append(words.view(np.int64), END_WORD), np.append(n, batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    rows = docs.select(F.col("text").cast("string").alias("text"))
    return cut_lineage(rows.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")


def score_texts(docs: DataFrame, model: DataFrame, words: DataFrame) -> DataFrame:
    """Score every text with a trained byte model, beside a smoothed count of its words.

    Returns one row for each input row: doc_id, n_tokens (words and one end), n_known (those
    that ``words`` holds), train_tokens, base_score (the sum of the tokens' log10 shares,
    each count raised by one) and score (log10 probability of the text's bytes and end).
    A null text is scored as an empty one. Other columns are ignored.
    """
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = words.where(F.col("word") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pairs = model.groupBy(F.col("run").bitwiseAND(0xFFFF).alias("run")).agg(F.sum("n").alias("n"))
    # At most 256 x 256 rows, whatever the corpus.
    low = pairs.toArrow()
    low = low["run"].to_numpy().astype(np.uint64), low["n"].to_numpy().astype(float)

    def ask_runs(key: Key, table: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        runs = [np.zeros(0, np.uint64)]
        for row, end in slices(offsets, SLICE_BYTES):
            codes, _ = byte_runs(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            runs.append(np.unique(codes))
        return asked_keys(key, np.unique(np.concatenate(runs)))

    def ask_words(key: Key, table: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        return asked_keys(key, np.unique(word_hashes(LOWER[data], offsets, SLICE_BYTES)[0]))

    def asked_keys(key: Key, keys: np.ndarray) -> pa.Table:
        return pa.table({"bucket": np.full(len(keys), key[0].as_py(), np.int32), "asked": keys.view(np.int64)})

    def answer(key: Key, asked: pa.Table, trained: pa.Table) -> pa.Table:
        runs, n = trained["run"].to_numpy().astype(np.uint64), trained["n"].to_numpy().astype(float)
        distinct, at = np.unique(asked["asked"].to_numpy().view(np.uint64), return_inverse=True)
        value = run_scores(runs, n, low, distinct)[at]
        return pa.table({"bucket": asked["bucket"], "is_run": np.ones(len(value), bool), "asked": asked["asked"], "value": value})

    def score(key: Key, table: pa.Table, answers: pa.Table) -> pa.Table:
        is_run = answers["is_run"].to_numpy()
        asked, value = answers["asked"].to_numpy().view(np.uint64), answers["value"].to_numpy()
        of_run, of_word = (Lookup(asked[part], value[part]) for part in (is_run, ~is_run))
        data, offsets = text_bytes(table["text"])
        out = []
        for row, end in slices(offsets, SLICE_BYTES):
            part, cuts = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            codes, first = byte_runs(part, cuts)
            scores = np.add.reduceat(of_run(codes), first[:-1])
            hashes, before = word_hashes(LOWER[part], cuts, SLICE_BYTES)
            counts = of_word(hashes)
            sums = [np.concatenate([[0], np.cumsum(v)])[before] for v in (np.log10(counts + 1), counts > 0)]
            out.append([np.diff(before), *map(np.diff, sums), scores])
        n, logs, known, scores = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"doc_id": table["doc_id"], "n": n, "known": known.astype(np.int64), "logs": logs, "score": scores})

    dealt = deal(docs, BUCKET_BYTES)
    runs = dealt.groupBy("bucket").applyInArrow(ask_runs, "bucket int, asked long")
    counts = dealt.groupBy("bucket").applyInArrow(ask_words, "bucket int, asked long")
    context = lambda run: F.shiftright(run, 8).bitwiseAND(0xFFFF)
    runs = (
        runs.groupBy(context(F.col("asked")))
        .cogroup(model.groupBy(context(F.col("run"))))
        .applyInArrow(answer, "bucket int, is_run boolean, asked long, value double")
    )
    counts = counts.join(words, F.col("asked") == F.col("word"))
    answers = runs.unionByName(counts.select("bucket", F.lit(False).alias("is_run"), "asked", F.col("n").cast("double").alias("value")))
    rows = dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        score, "doc_id long, n long, known long, logs double, score double"
    )
    n_tokens = F.col("n") + 1
    return rows.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(total + kinds + 1))).alias("base_score"),
        "score",
    )


def is_held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to the fold kept out of training; a missing id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def text_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a byte model trained on six of seven."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    train = docs.where(~is_held_out(F.col("doc_id"), 7))
    scored = score_texts(docs, train_byte_model(train), count_words(train))
    return scored.select("doc_id", is_held_out(F.col("doc_id"), 7).alias("held_out"), *scored.columns[1:])
