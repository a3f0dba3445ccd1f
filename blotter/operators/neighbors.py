"""Exact k-nearest-neighbour search and voting on Spark.

Search is a distance join over the boxes of a k-d tree (``blotter.operators.boxes``):

1. Training rows are cut into boxes of about equal size, along whichever feature spreads the
   rows of a box most. Every query first meets the training rows of its own box only, which
   gives an upper bound ``radius`` on the distance of its k-th neighbour.
2. A training row can be among a query's k nearest only if its distance is at most that
   radius, and the distance is never below that to the box it lies in. So each query visits
   only the boxes that come within its radius.

Inside a box, rows are split into blocks of bounded size (a box of equal rows, which can't be
cut, becomes many blocks), and queries routed to a box are split into blocks too, so no task
holds more than one block of each side. Each
(query block, training block) pair runs in one pandas task that computes distances in
NumPy and emits only its local k nearest (with ties) per query; a window then merges the
candidates of a query. No row is collected to the driver and no pair table is built.

Neighbours of a query are all training rows whose distance is at most its k-th smallest
distance (or a given tolerance beyond it), so ties can give more than k; ``rank`` is one plus the number of strictly
closer neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from blotter.operators.boxes import box_distances, cut_boxes
from blotter.operators.lookup import broadcast_if_small
from blotter.session import cut_lineage

METRICS = ("euclidean", "manhattan")

# Rows of one side that a single pandas task holds at most.
BLOCK_ROWS = 8192
# Cells of a distance matrix computed at once inside a task.
CHUNK_CELLS = 4_000_000
# Rows of a box, about: few enough to prune well, enough to keep a task busy.
BOX_ROWS = 2048
# Boxes that one task searches, about.
BOXES_PER_TASK = 8


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Give every row a unique long id and materialise the result, so that the id stays
    fixed even if a lost partition has to be recomputed."""
    return cut_lineage(df.withColumn(name, F.monotonically_increasing_id()))


def _distances(Q: np.ndarray, Tm: np.ndarray, metric: str) -> np.ndarray:
    """Distance matrix, summing per-feature terms in feature order."""
    acc = np.zeros((Q.shape[0], Tm.shape[0]))
    for j in range(Q.shape[1]):
        diff = Q[:, j, None] - Tm[None, :, j]
        acc += diff * diff if metric == "euclidean" else np.abs(diff)
    return np.sqrt(acc) if metric == "euclidean" else acc


def _chunks(nq: int, nt: int):
    step = max(1, CHUNK_CELLS // max(nt, 1))
    for lo in range(0, nq, step):
        yield lo, min(nq, lo + step)


def _kth(D: np.ndarray, k: int) -> np.ndarray:
    if D.shape[1] < k:
        return np.full(D.shape[0], np.inf)
    return np.partition(D, k - 1, axis=1)[:, k - 1]


def _bound_udf(features: list[str], k: int, metric: str):
    def bound(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        Q = q[features].to_numpy(dtype=float)
        Tm = t[features].to_numpy(dtype=float)
        radius = np.empty(len(Q))
        for lo, hi in _chunks(len(Q), len(Tm)):
            radius[lo:hi] = _kth(_distances(Q[lo:hi], Tm, metric), k) if len(Tm) else np.inf
        return q[["qid", *features]].assign(radius=radius)

    return bound


def _search_udf(features: list[str], payload: list[str], k: int, metric: str, stretch: float = 1.0, margin: float = 0.0):
    def search(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        cols = {"qid": [], "tid": [], "distance": []}
        extra = {c: [] for c in payload}
        if not q.empty and not t.empty:
            Q = q[features].to_numpy(dtype=float)
            Tm = t[features].to_numpy(dtype=float)
            radius = q["radius"].to_numpy(dtype=float)
            qid = q["qid"].to_numpy(dtype="int64")
            tid = t["tid"].to_numpy(dtype="int64")
            for lo, hi in _chunks(len(Q), len(Tm)):
                D = _distances(Q[lo:hi], Tm, metric)
                limit = np.minimum(_kth(D, k), radius[lo:hi]) * stretch + margin
                qi, ti = np.nonzero(D <= limit[:, None])
                cols["qid"].append(qid[lo:hi][qi])
                cols["tid"].append(tid[ti])
                cols["distance"].append(D[qi, ti])
                for c in payload:
                    extra[c].append(t[c].to_numpy()[ti])
        out = {
            "qid": np.concatenate(cols["qid"]) if cols["qid"] else np.array([], dtype="int64"),
            "tid": np.concatenate(cols["tid"]) if cols["tid"] else np.array([], dtype="int64"),
            "distance": np.concatenate(cols["distance"]) if cols["distance"] else np.array([], dtype=float),
        }
        for c in payload:
            out[c] = np.concatenate(extra[c]) if extra[c] else np.array([], dtype=object)
        return pd.DataFrame(out)

    return search


def nearest_neighbors(
    queries: DataFrame,
    train: DataFrame,
    features: list[str],
    k: int,
    metric: str = "euclidean",
    payload: list[str] | None = None,
    block_rows: int = BLOCK_ROWS,
    stretch: float = 1.0,
    margin: float = 0.0,
    box_rows: int = BOX_ROWS,
) -> DataFrame:
    """All training rows within each query's k-th smallest distance, times ``stretch`` plus
    ``margin`` where rounding must not decide ties.

    ``queries`` needs a unique long ``qid`` and the feature columns; ``train`` a unique
    long ``tid``, the features and the ``payload`` columns to carry along. Features must be
    numeric and non-null. Returns ``(qid, tid, *payload, distance, rank)``.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    if k < 1:
        raise ValueError("k must be at least 1")
    payload = list(payload or [])
    feats = [F.col(c).cast("double").alias(c) for c in features]
    t = train.select(F.col("tid").cast("long"), *feats, *payload)
    q = queries.select(F.col("qid").cast("long"), *feats)

    tree = cut_boxes(t, features, "tid", min(box_rows, block_rows))
    t = cut_lineage(tree.assign(t))
    measured = tree.measure(t)
    # One row for each box, and the tree bounds their number.
    boxes = F.broadcast(measured.select("box", F.ceil(F.col("rows") / F.lit(block_rows)).cast("int").alias("t_blocks")))
    t = t.join(boxes, "box").withColumn("t_block", F.pmod(F.xxhash64("tid"), F.col("t_blocks")).cast("int")).drop("t_blocks")

    # Distances take far longer than the size of these tables suggests to Spark, which would
    # join small partitions until few tasks are left. A set number of partitions is kept.
    tasks = max(2 * t.sparkSession.sparkContext.defaultParallelism, len(tree.cuts) // BOXES_PER_TASK)

    # Phase 1: radius from one training block of the query's own box.
    q = tree.assign(q)
    q1 = q.join(boxes, "box", "left").withColumn("t_block", F.pmod(F.xxhash64("qid"), F.coalesce("t_blocks", F.lit(1))).cast("int")).drop("t_blocks")
    bound_schema = T.StructType([T.StructField("qid", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in [*features, "radius"]]])
    bounded = (
        q1.repartition(tasks, "box", "t_block").groupBy("box", "t_block")
        .cogroup(t.select("box", "t_block", *features).repartition(tasks, "box", "t_block").groupBy("box", "t_block"))
        .applyInPandas(_bound_udf(features, k, metric), bound_schema)
    )
    q2 = cut_lineage(box_distances(bounded, measured, features, metric, k, stretch, margin))

    # Query blocks per box, from the number of queries routed to it.
    q_sizes = q2.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("q_blocks"))
    small_blocks = F.broadcast(boxes.join(q_sizes, "box").select("box", "t_blocks", "q_blocks"))
    q2 = q2.join(small_blocks, "box")
    q2 = q2.withColumn("t_block", F.explode(F.sequence(F.lit(0), F.col("t_blocks") - 1)))
    q2 = q2.withColumn("q_block", F.pmod(F.xxhash64("qid"), F.col("q_blocks")).cast("int")).drop("t_blocks", "q_blocks")
    t2 = t.join(small_blocks, "box").withColumn("q_block", F.explode(F.sequence(F.lit(0), F.col("q_blocks") - 1))).drop("t_blocks", "q_blocks")

    payload_fields = [train.schema[c] for c in payload]
    search_schema = T.StructType(
        [
            T.StructField("qid", T.LongType()),
            T.StructField("tid", T.LongType()),
            T.StructField("distance", T.DoubleType()),
            *[T.StructField(f.name, f.dataType) for f in payload_fields],
        ]
    )
    keys = ["box", "t_block", "q_block"]
    candidates = (
        q2.repartition(tasks, *keys).groupBy(*keys)
        .cogroup(t2.repartition(tasks, *keys).groupBy(*keys))
        .applyInPandas(_search_udf(features, payload, k, metric, stretch, margin), search_schema)
    )
    w = Window.partitionBy("qid").orderBy("distance")
    ranked = candidates.withColumn("rank", F.rank().over(w).cast("int"))
    if stretch == 1 and margin == 0:
        ranked = ranked.where(F.col("rank") <= k)
    else:
        kth = F.max(F.when(F.col("rank") <= k, F.col("distance"))).over(Window.partitionBy("qid"))
        ranked = ranked.withColumn("kth", kth).where(F.col("distance") <= F.col("kth") * F.lit(float(stretch)) + F.lit(float(margin)))
    return ranked.select("qid", "tid", *payload, "distance", "rank")


def vote(neighbors: DataFrame, weights: str = "uniform", label: str = "label") -> DataFrame:
    """Prediction per query from its neighbours: the label with the largest total vote,
    ties to the lowest label.

    ``uniform`` gives each neighbour one vote; ``distance`` gives 1/d, except that when
    any neighbour lies at distance 0 only those at distance 0 vote, one each.
    """
    if weights == "uniform":
        w = F.lit(1.0)
        scored = neighbors.withColumn("__w", w)
    elif weights == "distance":
        zero = F.max((F.col("distance") == 0).cast("int")).over(Window.partitionBy("qid"))
        scored = neighbors.withColumn("__zero", zero).withColumn(
            "__w",
            F.when(F.col("__zero") == 1, F.when(F.col("distance") == 0, 1.0).otherwise(0.0)).otherwise(
                1.0 / F.col("distance")
            ),
        )
    else:
        raise ValueError("weights must be 'uniform' or 'distance'")
    totals = scored.groupBy("qid", label).agg(F.sum("__w").alias("__total"))
    best = Window.partitionBy("qid").orderBy(F.desc("__total"), F.col(label))
    return (
        totals.withColumn("__n", F.row_number().over(best))
        .where(F.col("__n") == 1)
        .select("qid", F.col(label).alias("prediction"))
    )


def _pattern(features: list[str]) -> F.Column:
    bits = F.lit(0).cast("long")
    for j, c in enumerate(features):
        bits = bits + F.when(F.col(c) != 0, F.lit(1 << j)).otherwise(F.lit(0)).cast("long")
    return bits


def jaccard_predict(
    queries: DataFrame, train: DataFrame, features: list[str], k: int, weights: str = "uniform", label: str = "label"
) -> DataFrame:
    """kNN prediction under Jaccard distance on the non-zero pattern of the features.

    Jaccard distance only sees which features are non-zero, so rows fall into at most
    2^d patterns. Training rows are summarised as (pattern, label, rows) — a table bounded
    by 2^d times the number of labels — and each distinct query pattern is voted on once
    in pandas; the result joins back to the queries on the pattern.
    Returns ``(qid, prediction)``.
    """
    d = len(features)
    if d > 16:
        raise ValueError("Jaccard voting works on patterns of at most 16 features")
    t = train.withColumn("__p", _pattern(features)).groupBy("__p", label).agg(F.count(F.lit(1)).alias("__n"))
    summary = t.toPandas()  # at most 2^d x labels rows
    qp = queries.withColumn("__p", _pattern(features))
    patterns = qp.select("__p").distinct()
    labels_sorted = sorted(summary[label].unique().tolist())
    tp = summary["__p"].to_numpy(dtype="int64")
    tl = summary[label].to_numpy()
    tn = summary["__n"].to_numpy(dtype=float)

    def popcount(x: np.ndarray) -> np.ndarray:
        x = x.astype("int64")
        c = np.zeros_like(x)
        for _ in range(d):
            c += x & 1
            x = x >> 1
        return c

    def decide(pdf: pd.DataFrame) -> pd.DataFrame:
        preds = []
        for p in pdf["__p"].to_numpy(dtype="int64"):
            shared = popcount(tp & p)
            either = popcount(tp | p)
            dist = np.where(either > 0, 1.0 - shared / np.maximum(either, 1), 0.0)
            order = np.argsort(dist, kind="stable")
            cum = np.cumsum(tn[order])
            idx = np.searchsorted(cum, k)  # first position whose cumulative count reaches k
            kth = dist[order][min(idx, len(order) - 1)] if len(order) else np.inf
            inside = dist <= kth
            if weights == "distance" and np.any(inside & (dist == 0)):
                wts = np.where(inside & (dist == 0), tn, 0.0)
            elif weights == "distance":
                wts = np.where(inside, tn / np.where(dist > 0, dist, 1.0), 0.0)
            else:
                wts = np.where(inside, tn, 0.0)
            totals = {lab: 0.0 for lab in labels_sorted}
            for lab, w in zip(tl, wts):
                totals[lab] += w
            best = max(labels_sorted, key=lambda lab: (totals[lab], -labels_sorted.index(lab)))
            preds.append(best)
        return pd.DataFrame({"__p": pdf["__p"].to_numpy(dtype="int64"), "prediction": preds})

    schema = T.StructType([T.StructField("__p", T.LongType()), T.StructField("prediction", T.StringType())])
    decided = patterns.mapInPandas(lambda it: (decide(b) for b in it), schema)
    return qp.join(broadcast_if_small(decided), "__p").select("qid", "prediction")


def approximate_neighbors(
    queries: DataFrame,
    train: DataFrame,
    features: list[str],
    k: int,
    bucket_width: float,
    tables: int = 6,
    projections: int = 3,
    seed: int = 42,
    payload: list[str] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Approximate k nearest training rows (Euclidean) by p-stable locality-sensitive
    hashing (Datar, Immorlica, Indyk and Mirrokni, 2004).

    Each of ``tables`` hash tables keys a row by ``projections`` random Gaussian
    projections, each cut into buckets of ``bucket_width``; rows sharing a key in any table
    are candidates. Buckets are cut into blocks of bounded size like the exact search, each
    (query block, training block) pair is searched in one pandas task, candidates found in
    several tables count once, and each query keeps those within its k-th smallest
    candidate distance. A query may find fewer than k candidates. Features should be on
    comparable scales (standardise them first). Returns ``(qid, tid, *payload, distance,
    rank)``.
    """
    payload = list(payload or [])
    d = len(features)
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((tables, projections, d))
    offsets = rng.uniform(0, bucket_width, (tables, projections))

    def keys() -> F.Column:
        per_table = []
        for t in range(tables):
            parts = []
            for p in range(projections):
                proj = sum(F.col(c) * F.lit(float(planes[t, p, j])) for j, c in enumerate(features))
                parts.append(F.floor((proj + F.lit(float(offsets[t, p]))) / F.lit(float(bucket_width))).cast("long"))
            per_table.append(F.struct(F.lit(t).alias("tbl"), F.array(*parts).alias("key")))
        return F.explode(F.array(*per_table))

    feats = [F.col(c).cast("double").alias(c) for c in features]
    t = train.select(F.col("tid").cast("long"), *feats, *payload).withColumn("__k", keys())
    t = t.select("tid", *features, *payload, F.col("__k.tbl").alias("tbl"), F.col("__k.key").alias("key"))
    q = queries.select(F.col("qid").cast("long"), *feats).withColumn("__k", keys())
    q = q.select("qid", *features, F.col("__k.tbl").alias("tbl"), F.col("__k.key").alias("key"))
    t = cut_lineage(t)
    sizes = t.groupBy("tbl", "key").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("t_blocks"))
    q_sizes = q.groupBy("tbl", "key").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("q_blocks"))
    blocks = sizes.join(q_sizes, ["tbl", "key"])
    t2 = (
        t.join(blocks, ["tbl", "key"])
        .withColumn("t_block", F.pmod(F.xxhash64("tid"), F.col("t_blocks")).cast("int"))
        .withColumn("q_block", F.explode(F.sequence(F.lit(0), F.col("q_blocks") - 1)))
        .drop("t_blocks", "q_blocks")
    )
    q2 = (
        q.join(blocks, ["tbl", "key"])
        .withColumn("t_block", F.explode(F.sequence(F.lit(0), F.col("t_blocks") - 1)))
        .withColumn("q_block", F.pmod(F.xxhash64("qid"), F.col("q_blocks")).cast("int"))
        .withColumn("radius", F.lit(float("inf")))
        .drop("t_blocks", "q_blocks")
    )
    payload_fields = [train.schema[c] for c in payload]
    schema = T.StructType(
        [
            T.StructField("qid", T.LongType()),
            T.StructField("tid", T.LongType()),
            T.StructField("distance", T.DoubleType()),
            *[T.StructField(f.name, f.dataType) for f in payload_fields],
        ]
    )
    group = ["tbl", "key", "t_block", "q_block"]
    found = (
        q2.groupBy(*group)
        .cogroup(t2.groupBy(*group))
        .applyInPandas(_search_udf(features, payload, k, "euclidean"), schema)
        .dropDuplicates(["qid", "tid"])
    )
    w = Window.partitionBy("qid").orderBy("distance")
    ranked = found.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("qid", "tid", *payload, "distance", "rank")
