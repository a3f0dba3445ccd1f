"""Approximate nearest neighbours by inner product, with balanced posting lists.

A bounded sample of the vectors is halved again and again into clusters of equal size; their
centroids are the heads of the posting lists and the nodes of a neighbour graph that fits
into memory. Every vector goes to the list of its nearest centroid and, where others are
almost as near, to theirs too. A query walks the graph to its nearest centroids and reads
those lists whose distance stays within a ratio of the nearest one.

Vectors of different length are compared by one more component that fills them up to the
greatest length: the nearest filled-up vector has the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 50_000  # vectors, at most about, that the centroids are fitted on
LIST_SAMPLE = 100  # sampled vectors in each cluster
GRAPH_LINKS = 24
COPIES = 6  # lists that hold one vector, at most
COPY_RATIO = 1.12  # of the nearest centroid's distance
PROBES = 48  # lists that a query reads, at most
PROBE_RATIO = 1.35
BLOCK_ROWS = 4_000
Key = tuple[pa.Scalar, ...]


@dataclass
class ListIndex:
    """Centroids of the posting lists, their neighbour graph and the greatest vector length."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float

    def filled(self, vectors: np.ndarray) -> np.ndarray:
        """Scale to length one at most and fill up with one more component."""
        short = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (short * short).sum(axis=1, keepdims=True)))
        return np.hstack([short, rest]).astype(np.float32)

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point and their distances, nearest first.

        A beam search on the graph for all points at once: the nearest centroids that haven't
        been followed yet give their neighbours, until every one in the beam was followed.
        """
        n, k = len(points), len(self.centroids)
        width = min(width, k)
        far = lambda at: ((points[:, None, :] - self.centroids[at]) ** 2).sum(axis=2)
        entries = np.unique(np.linspace(0, k - 1, max(width, 16)).astype(int))
        beam = np.broadcast_to(entries, (n, len(entries)))
        distance, followed = far(beam), np.zeros(beam.shape, bool)
        rows = np.arange(n)[:, None]
        while True:
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            beam, distance, followed = beam[rows, order], distance[rows, order], followed[rows, order]
            if followed.all():
                return beam, np.sqrt(distance)
            step = np.argsort(followed, axis=1, kind="stable")[:, :4]  # the nearest open ones
            followed[rows, step] = True
            new = self.links[beam[rows, step]].reshape(n, -1)
            known = np.zeros((n, k), bool)
            known[rows, beam] = True
            fresh = ~known[rows, new]
            order = np.argsort(new, axis=1, kind="stable")  # one of each repeated neighbour
            twice = np.zeros_like(fresh)
            twice[rows, order[:, 1:]] = new[rows, order[:, 1:]] == new[rows, order[:, :-1]]
            beam = np.hstack([beam, new])
            distance = np.hstack([distance, np.where(fresh & ~twice, far(new), np.inf)])
            followed = np.hstack([followed, ~(fresh & ~twice)])


def _halve(points: np.ndarray, draws: np.random.Generator) -> list[np.ndarray]:
    """Clusters of equal size: cut each in the middle between two centres until they are small."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LIST_SAMPLE:
            done.append(rows)
            continue
        own = points[rows]
        a, b = own[draws.choice(len(own), 2, replace=False)]
        for _ in range(6):
            lean = own @ (a - b)
            near = lean > np.median(lean)
            if near.all() or not near.any():
                break
            a, b = own[near].mean(axis=0), own[~near].mean(axis=0)
        order = np.argsort(own @ (a - b), kind="stable")
        open_ += [rows[order[: len(order) // 2]], rows[order[len(order) // 2 :]]]
    return done


def fit_lists(vectors: DataFrame) -> ListIndex:
    """Fit the centroids on about SAMPLE of the rows (vec_id, vector), drawn by their id."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = vectors.agg(F.count("*"), F.max(length)).first()
    if not n:
        return ListIndex(np.zeros((0, 0), np.float32), np.zeros((0, 0), int), 1.0)
    share = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 30)) < int((1 << 30) * min(1, SAMPLE / n))
    sample = vectors.where(share).orderBy("vec_id").select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        sample = vectors.limit(1).toArrow()["vector"].combine_chunks()
    index = ListIndex(np.zeros((0, 0)), np.zeros((0, 0), int), longest)
    points = index.filled(_matrix(sample))
    index.centroids = np.stack([points[c].mean(axis=0) for c in _halve(points, np.random.default_rng(5))])
    flat, k = index.centroids, len(index.centroids)
    links = []
    for row in range(0, k, 256):
        apart = (flat * flat).sum(axis=1)[None, :] - 2 * flat[row : row + 256] @ flat.T
        links.append(np.argsort(apart, axis=1, kind="stable")[:, : min(GRAPH_LINKS + 1, k)])
    index.links = np.concatenate(links)
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that can take part, one for each id.

    Null and zero vectors, those with a null or non-finite component and those without an id
    are left out, as are vectors of another length than most. Of rows that repeat an id, the
    smallest vector counts.
    """
    value = F.col("vector")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0))
    sizes = rows.groupBy(F.size(value).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(value) == (sizes[0] if sizes else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, index: ListIndex | None = None) -> DataFrame:
    """The k vectors found with the largest inner product for each query.

    Both tables have vec_id and embedding; a query is never its own neighbour. Returns
    query_id, rank (from 1), vec_id and score, the inner product of the original vectors in
    double precision; equal scores are ranked by vec_id. ``_usable`` says which rows take
    part. Every one of them is indexed: of equal vectors only the k + 1 with the smallest ids
    can be among any query's k nearest, so the others need no entry of their own.
    """
    rows = _usable(vectors)
    index = index or fit_lists(rows)
    lists = max(1, len(index.centroids))
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")

    def assign(width: int, ratio: float, asking: bool = False):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(0, batch.num_rows, 1024):
                    part = batch.slice(row, 1024)
                    matrix = _matrix(part["vector"])
                    if asking:  # a query's own length doesn't change the order
                        unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                        points = np.hstack([unit, np.zeros((len(unit), 1))]).astype(np.float32)
                    else:
                        points = index.filled(matrix)
                    at, distance = index.nearest(points, width)
                    rows, columns = np.nonzero(distance <= ratio * distance[:, :1] + 1e-6)
                    taken = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(at[rows, columns].astype(np.int32)), *taken.columns], ["list", "vec_id", "vector"]
                    )

        return run

    schema = "list int, vec_id long, vector array<double>"
    postings = distinct.select("vec_id", "vector").mapInArrow(assign(COPIES, COPY_RATIO), schema)
    probes = _usable(queries).select("vec_id", "vector").mapInArrow(assign(PROBES, PROBE_RATIO, asking=True), schema)
    # Long lists are cut into blocks, and a query visits all blocks of its lists.
    n = rows.count()
    blocks = max(1, -(-n * 2 // (lists * BLOCK_ROWS)))
    postings = postings.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    probes = probes.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(key: Key, asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and held.num_rows:
            ids, matrix = held["vec_id"].to_numpy(), _matrix(held["vector"].combine_chunks())
            order = np.argsort(ids)
            ids, matrix = ids[order], matrix[order]
            for row in range(0, asked.num_rows, 256):
                part = asked.slice(row, 256)
                own = part["vec_id"].to_numpy()
                scores = _matrix(part["vector"].combine_chunks()) @ matrix.T
                scores[own[:, None] == ids[None, :]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, best, axis=1)
                keep = found > -np.inf
                out.append((np.repeat(own, keep.sum(axis=1)), ids[best][keep], found[keep]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    found = probes.groupBy("list", "block").cogroup(postings.groupBy("list", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    # Lists overlap; a pair found twice has one score up to rounding.
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
