"""Near-duplicate documents by weighted MinHash signatures (BagMinHash).

A document is a bag of five-word shingles, each weighted by how often it occurs. Every
shingle has one Poisson process for each octave of the weight, (0, 1], (1, 2], (2, 4] and so
on; a point counts when its place in the octave lies within the shingle's weight. A
signature holds the first counted point of each register, so two registers agree with the
probability of the bags' weighted Jaccard similarity. Points later than every register's
first are never drawn, which ends long documents after about one point for each shingle.

Documents that agree in a whole band of registers are candidates. Within such a group they
are compared with a leader and not with each other. Those in groups that still hold two classes
are grouped anew, by their rarest shingles, so that a document which differs from a large class
in much of its text needn't be compared with all of it. More leaders follow, only across classes
that aren't linked yet, until no group is left with two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.buckets import new_names
from blotter.llm.hashing import mix, run_hashes, prefix_sums, slices, text_bytes, word_hashes
from blotter.llm.skew import join_groups
from blotter.llm.text_scores import LOWER
from blotter.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 24, 6  # a pair at 0.8 shares a band with probability 0.999
REGISTERS = BANDS * BAND_SIZE
SLICE_BYTES = 4 << 20
LAST_ID = np.iinfo(np.int64).max


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle of a text column, letters A-Z as a-z.

    A text of fewer than five words is one shingle; one without words has none.
    """
    data, offsets = text_bytes(texts)
    words, before = word_hashes(LOWER[data], offsets)
    n = np.diff(before)
    count = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
    rows = np.repeat(np.arange(len(n)), count)
    starts = before[:-1][rows] + np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
    ends = np.minimum(starts + SHINGLE_WORDS, before[1:][rows])
    return rows, run_hashes(prefix_sums(words), starts, ends)


def signatures(rows: np.ndarray, items: np.ndarray, n: int) -> np.ndarray:
    """First point of each register for ``n`` bags, given the row and hash of every item."""
    first = np.full((n, REGISTERS), np.inf)
    order = np.lexsort((items, rows))
    rows, items = rows[order], items[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1])
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(rows)))
    rows, items = rows[at], items[at]
    # One process for each octave that the weight reaches into.
    octaves = np.ceil(np.log2(weight)).astype(int) + 1
    k = np.arange(octaves.sum()) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    rows, weight = np.repeat(rows, octaves), np.repeat(weight, octaves)
    state = mix(np.repeat(items, octaves) + k.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low = np.where(k > 0, 2.0 ** (k - 1), 0.0)
    length = np.where(k > 0, low, 1.0)
    inside = (weight - low) / length
    time = np.zeros(len(rows))
    flat = first.reshape(-1)
    while len(rows):
        state = mix(state + np.uint64(0xD1B54A32D192ED03))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / length
        second = mix(state ^ np.uint64(0x2545F4914F6CDD1D))
        place = (second >> np.uint64(32)).astype(float) * 2.0**-32
        hit = place < inside
        register = (second & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)
        np.minimum.at(flat, rows[hit] * REGISTERS + register[hit].astype(np.int64), time[hit])
        live = time < first.max(axis=1)[rows]
        rows, state, length, inside, time = (x[live] for x in (rows, state, length, inside, time))
    return first


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, bucket) for every band of each text that has words."""
    for batch in batches:
        _, offsets = text_bytes(batch["text"])
        for row, end in slices(offsets, SLICE_BYTES):
            rows, items = shingles(batch["text"].slice(row, end - row))
            used = np.unique(rows)
            first = signatures(np.searchsorted(used, rows), items, len(used)).view(np.uint64)
            bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (len(used), 1))
            for k in range(BAND_SIZE):
                bucket = mix(bucket * np.uint64(31) + first[:, k::BAND_SIZE])
            nodes = np.repeat(batch["node"].to_numpy()[row:end][used], BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(bucket.reshape(-1).view(np.int64))], ["node", "bucket"])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose bags overlap by at least SIMILARITY."""
    for batch in batches:
        size = sum(np.diff(text_bytes(batch[side])[1]) for side in ("text", "leader_text"))
        for row, end in slices(np.append(0, np.cumsum(size)), SLICE_BYTES):
            part = batch.slice(row, end - row)
            yield part.select(["node", "leader"]).filter(pa.array(_similar(part), pa.bool_()))


def _similar(pairs: pa.RecordBatch) -> list[bool]:
    both = []
    for side in ("text", "leader_text"):
        rows, items = shingles(pairs[side])
        order = np.lexsort((items, rows))
        rows, items = rows[order], items[order]
        both.append((items, np.searchsorted(rows, np.arange(pairs.num_rows + 1))))
    keep = []
    for k in range(pairs.num_rows):
        (a, n), (b, m) = ((np.unique(x[c[k] : c[k + 1]], return_counts=True)) for x, c in both)
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        common = np.minimum(n[i], m[j]).sum()
        keep.append(bool(common >= SIMILARITY * (n.sum() + m.sum() - common)))
    return keep


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node points to one other at most, and to none if it is pointed to."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(edges.select("b", F.lit(0)))
    both = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return both.where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("least") == 0))).isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """(node, label) of every node of an edge table (a, b): the smallest node it is linked to.

    Edges are turned towards the smallest neighbour, of larger and of smaller nodes in turn,
    until each component is a star around its smallest node. Each turn is stored.
    """
    edges, done = edges.where("a != b"), False
    while not done:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        turned = edges.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(turned.where("a != b").distinct(), "links")
        done = _are_stars(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))


def _node() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, bucket, size) for every shingle of each text, with the number of its shingles.

    A shingle that occurs again is a bucket of its own, so the buckets that two texts share
    are as many as their bags have in common.
    """
    for batch in batches:
        _, offsets = text_bytes(batch["text"])
        for row, end in slices(offsets, SLICE_BYTES):
            rows, items = shingles(batch["text"].slice(row, end - row))
            order = np.lexsort((items, rows))
            rows, items = rows[order], items[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1])
            at = np.flatnonzero(new)
            again = np.arange(len(rows)) - np.repeat(at, np.diff(np.append(at, len(rows))))
            bucket = mix(items + again.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            size = np.bincount(rows, minlength=end - row)[rows]
            nodes = batch["node"].to_numpy()[row:end][rows]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(bucket), pa.array(size)], ["node", "bucket", "size"])


def _rare_groups(texts: DataFrame) -> DataFrame:
    """(bucket, node, room, size): texts grouped by their rarest shingles.

    Similar texts have SIMILARITY of the larger one's shingles in common. So if each text leaves
    out a little less than that share, its most frequent ones, they still meet in one of the rest.
    A text that differs from all others in more shingles is in no group. ``room`` is the number
    of a text's shared shingles that are no rarer than the group's: two texts that meet here
    first have no more than that in common.
    """
    items = cut_lineage(texts.select("node", "text").mapInArrow(_items, "node long, bucket long, size long"), "items")
    shared = cut_lineage(items.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    turn = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "bucket"))
    # A hair less, so that rounding can't leave out one more.
    left_out = F.ceil(F.col("size") * SIMILARITY - 1e-6) - 1
    met = join_groups(items, shared, "bucket", "node", items.count()).withColumn("room", turn)
    return met.where(F.col("room") > left_out).select("bucket", "node", "room", "size")


def _several(table: DataFrame, value: str) -> DataFrame:
    """Buckets with more than one ``value``."""
    return table.groupBy("bucket").agg(F.min(value).alias("low"), F.max(value).alias("high")).where("low != high").select("bucket")


def _tagged(spots: DataFrame, labels: DataFrame) -> DataFrame:
    return spots.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def _unsettled(spots: DataFrame, labels: DataFrame) -> DataFrame:
    """The groups that hold two classes or more."""
    tagged = _tagged(spots, labels)
    return cut_lineage(tagged.join(_several(tagged, "label"), "bucket").select("bucket", "node", "room", "size"), "groups")


def _meet(spots: DataFrame, labels: DataFrame, texts: DataFrame, leaders: int, central: bool = False) -> tuple[DataFrame, DataFrame]:
    """Compare each group with ``leaders`` of its texts; the groups still to compare, and the new labels.

    ``central`` leaders have most in common with the others, and link many of them. Else they come
    from the group's smallest classes: once these have met all others, only the largest class is
    left, which needs no comparing.
    """
    tagged = _tagged(spots, labels).withColumn("n", F.count("*").over(Window.partitionBy("bucket", "label")))
    turn = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc(F.col("room") / F.greatest("size", F.lit(1))) if central else "n", "node"))
    chosen = tagged.withColumn("turn", turn).where(F.col("turn") <= leaders)
    chosen = cut_lineage(chosen.select("bucket", *[F.col(c).alias(f"leader_{c}") for c in ("node", "label", "room", "size")]), "leaders")
    needed = (F.col("size") + F.col("leader_size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    pairs = tagged.join(chosen, "bucket").where((F.col("label") != F.col("leader_label")) & (F.least("room", "leader_room") >= needed))
    pairs = pairs.select(F.least("node", "leader_node").alias("node"), F.greatest("node", "leader_node").alias("leader")).distinct()
    compared = pairs.join(texts, "node").join(texts.toDF("leader", "leader_text"), "leader")
    found = cut_lineage(
        compared.select("node", "leader", "text", "leader_text").mapInArrow(_overlap, "node long, leader long"), "pairs"
    )
    if not found.isEmpty():  # the classes so far stand for the links that made them
        labels = connected(labels.union(found).toDF("a", "b"))
    # A leader has met its whole group; the rest goes on where two classes are left.
    rest = spots.join(chosen.select("bucket", F.col("leader_node").alias("node")), ["bucket", "node"], "left_anti")
    return _unsettled(rest, labels), labels


def _classes(docs: DataFrame) -> DataFrame:
    """(node, doc_id, label) of each distinct text: its hash, smallest doc_id and class."""
    spark = docs.sparkSession
    rows = docs.select(_id().alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), _node().alias("node"))
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    spots = cut_lineage(rows.select("node", "text").mapInArrow(_bands, "node long, bucket long").distinct(), "bands")
    spots = cut_lineage(spots.join(_several(spots, "node"), "bucket"), "groups")
    # One row of each text that is in a group; the doc_id spreads the copies of a text.
    picks = nodes.join(spots.select("node").distinct(), "node")
    texts = cut_lineage(rows.join(picks, ["doc_id", "node"]).select("node", "text").dropDuplicates(["node"]), "texts")
    labels = spark.createDataFrame([], "node long, label long")
    spots, labels = _meet(spots.withColumns({"room": F.lit(0), "size": F.lit(0)}), labels, texts, 1)
    if not spots.isEmpty():
        texts = cut_lineage(texts.join(spots.select("node").distinct(), "node"), "texts")
        spots, labels = _meet(_unsettled(_rare_groups(texts), labels), labels, texts, 4, central=True)
    leaders = 16
    while not spots.isEmpty():
        spots, labels = _meet(spots, labels, texts, leaders)
        leaders *= 4
    return nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row for each input row: doc_id and class_id, the smallest doc_id of its class.

    Two documents are linked when their bags of five-word shingles have a weighted Jaccard
    similarity of 0.8 or more, letter case aside; linked documents are in one class. Texts
    without words, null ones among them, are only linked to texts that equal them. Rows
    without a doc_id count as the last ones, and have no class_id if nothing else is in their
    class. Other columns are ignored. Equal texts are told by a 64-bit hash.
    """
    classes = _classes(docs)
    first = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(first, "label").select("node", "class_id")
    known = lambda c: F.when(F.col(c) != LAST_ID, F.col(c)).alias(c)
    return docs.select(_id().alias("doc_id"), _node().alias("node")).join(classes, "node").select(known("doc_id"), known("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each class of ``near_duplicate_classes``, that with the smallest doc_id.

    All columns are kept as they are.
    """
    first = _classes(docs).groupBy("label").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    own_id, own_node = new_names(docs, "id", "node")
    first = first.select(F.col("first.doc_id").alias(own_id), F.col("first.node").alias(own_node))
    rows = docs.withColumns({own_id: _id(), own_node: _node()}).join(first, [own_id, own_node])
    return rows.dropDuplicates([own_id, own_node]).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
