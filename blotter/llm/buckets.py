"""Documents dealt into buckets of bounded size, the unit that corpus-wide comparisons share.

A bucket's task reduces its documents to distinct keys before anything is shuffled, so a
passage that a third of all documents share is sent once for each bucket and not once for
each document. Answers come back by bucket and meet the same documents again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 8 << 20


def bucket_count(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for the texts of ``docs``; it grows with the text, and is never below twice the session's cores."""
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(math.ceil(total / bucket_bytes), 2 * docs.sparkSession.sparkContext.defaultParallelism)


def deal(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, buckets: int | None = None) -> DataFrame:
    """(bucket, doc_id, text) with about ``bucket_bytes`` of text in a bucket, or in ``buckets`` buckets.

    The bucket follows from the row alone, so a repeated task deals in the same way.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n = buckets or bucket_count(docs, bucket_bytes)
    return rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("bucket"), "doc_id", "text")


def new_names(rows: DataFrame, *names: str) -> list[str]:
    """Column names like these that ``rows`` doesn't have, whatever their case."""
    end = "_" * (1 + max((len(c) for c in rows.columns), default=0))
    return [name + end for name in names]
