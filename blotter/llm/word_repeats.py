"""Substring de-duplication on words: level-wise doubling of repeated windows.

Windows of half the wanted length are compared first, and of them only the one with the
smallest hash in each full window. Two equal full windows agree in that half window, so a
half window that stands in one place alone rules out every full window around it. Only the
windows that survive are extended to twice the length and compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.buckets import deal
from blotter.llm.hashing import fixed_runs, members, sliding, text_bytes, word_hashes

WINDOW_WORDS = 20
Key = tuple[pa.Scalar, ...]
LAST_ID = np.iinfo(np.int64).max


class _Words:
    """Word hashes of a bucket's documents in order of doc_id (null last), and its windows."""

    def __init__(self, table: pa.Table, length: int):
        ids = table["doc_id"].combine_chunks().fill_null(LAST_ID).to_numpy(zero_copy_only=False)
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        self.texts = table["text"].take(pa.array(self.order))
        self.hashes, self.before = word_hashes(*text_bytes(self.texts))
        self.length = length
        ends = np.repeat(self.before[1:], np.diff(self.before))
        #: starts of the windows that lie in one document
        self.starts = np.flatnonzero(np.arange(len(ends)) + length <= ends)

    def halves(self) -> np.ndarray:
        """For each window the smallest hash of the half windows in it."""
        half = (self.length + 1) // 2
        least = sliding(fixed_runs(self.hashes, half), self.length - half + 1)
        return least[self.starts]

    def windows(self) -> np.ndarray:
        return fixed_runs(self.hashes, self.length)[self.starts]

    def places(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """doc_id and word number in the document of window starts."""
        row = np.searchsorted(self.before, starts, "right") - 1
        return self.ids[row], starts - self.before[row]


def _rows(bucket: int, **columns) -> pa.Table:
    n = len(next(iter(columns.values())))
    return pa.table({"bucket": pa.array(np.full(n, bucket, np.int32)), **{k: pa.array(v) for k, v in columns.items()}})


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _wanted(table: pa.Table) -> np.ndarray:
    return np.sort(table["hash"].to_numpy().view(np.uint64))


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word covered by a ``window``-word sequence that also starts earlier.

    Earlier means a smaller doc_id, or an earlier word of the same document. Windows never
    cross documents and are judged on the input, not on what is left. Returns one row for
    each input row: doc_id, n_words, n_removed and text, the kept words joined by one space.

    A null or blank text has no words and gives an empty text. Documents without an id
    count as the last ones. Rows that repeat an id are judged by id and position alone, so
    exact repeats of a row don't remove each other. Other columns are ignored.
    """

    def half_windows(key: Key, table: pa.Table) -> pa.Table:
        return _rows(key[0].as_py(), hash=_signed(np.unique(_Words(table, window).halves())))

    def full_windows(key: Key, table: pa.Table, shared: pa.Table) -> pa.Table:
        words = _Words(table, window)
        alive = members(words.halves(), _wanted(shared))
        hashes, first = np.unique(words.windows()[alive], return_index=True)
        ids, at = words.places(words.starts[alive][first])
        return _rows(key[0].as_py(), hash=_signed(hashes), doc_id=ids, start=at.astype(np.int64))

    def cut(key: Key, table: pa.Table, lost: pa.Table) -> pa.Table:
        words = _Words(table, window)
        hashes = words.windows()
        _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        ids, at = words.places(words.starts)
        first = first[group]
        gone = members(hashes, _wanted(lost)) | (ids > ids[first]) | ((ids == ids[first]) & (at > at[first]))
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(depth, words.starts[gone], 1)
        np.add.at(depth, words.starts[gone] + window, -1)
        keep = np.cumsum(depth[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[words.before]
        n, left, texts = np.diff(words.before), np.diff(kept), []
        for row, text in enumerate(words.texts):
            parts = (text.as_py() or "").encode().split()
            if left[row] < n[row]:
                parts = [parts[k] for k in np.flatnonzero(keep[words.before[row] : words.before[row + 1]])]
            texts.append(b" ".join(parts).decode())
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(words.order)),
            "n_words": pa.array(n, pa.int64()),
            "n_removed": pa.array(n - left, pa.int64()),
            "text": pa.array(texts, pa.string()),
        })

    dealt = deal(docs)
    everywhere = Window.partitionBy("hash")
    halves = dealt.groupBy("bucket").applyInArrow(half_windows, "bucket int, hash long")
    # One row for each bucket that has the half window: a group is as large as the number of buckets.
    shared = halves.withColumn("n", F.count("*").over(everywhere)).where("n > 1").select("bucket", "hash")
    windows = dealt.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        full_windows, "bucket int, hash long, doc_id long, start long"
    )
    place = F.struct("doc_id", "start")
    lost = windows.withColumn("first", F.min(place).over(everywhere)).where(place > F.col("first")).select("bucket", "hash")
    return dealt.groupBy("bucket").cogroup(lost.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words removed as repeats of 20 words, and a digest of what is kept."""
    kept = remove_repeated_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
