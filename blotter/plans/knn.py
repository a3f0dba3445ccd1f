"""Nearest-neighbour classification jobs for crime type, severity and severity band.

Features are unscaled: coordinates, reporting area, year, month and hour as numbers, and
district, street, weekday (and offense group for severity) as ordinal codes fitted on the
training rows, with unseen values coded as the number of training values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions import geo, labels
from blotter.functions.draws import md5_draw
from blotter.operators import encoding, metrics, splitting
from blotter.operators import frames as fr
from blotter.operators.neighbors import approximate_neighbors, jaccard_predict, nearest_neighbors, vote, with_row_id
from blotter.operators.shared_values import neighbours_by_shared_values
from blotter.plans.evaluation import _per_class_sql
from blotter.plans.explore import CRIME_TYPE_CASE_SQL, GEO_SQL, RECORDS_SQL
from blotter.plans.profiling import SEVERITY_FRAME_SQL, _crime_type_frame_sql
from blotter.schema import FEATURE_SETS, FEATURE_SET_ORDER, STRING_FEATURES
from blotter.session import cut_lineage
from blotter.sources.tables import read_feed

NUMERIC_ORDER = ["lat", "lon", "reporting_area", "year", "month", "hour", "day", "night", "season", "day_slot"]
STRING_ORDER = ["district", "street", "day_of_week", "offense_code_group"]


def feature_order(features: list[str]) -> list[str]:
    """Numbers first, then coded text columns, each in a fixed order."""
    return [c for c in NUMERIC_ORDER if c in features] + [c for c in STRING_ORDER if c in features]


@dataclass
class CodedSplit:
    train: DataFrame  # tid, features..., label, ids
    test: DataFrame  # qid, features..., label, ids
    features: list[str]


def code_split(frame: DataFrame, features: list[str], train_mask, test_mask) -> CodedSplit:
    """Code text features with dictionaries fitted on training rows and give both sides
    row ids (materialised, so ids survive recomputation)."""
    features = feature_order(features)
    text = [c for c in features if c in STRING_FEATURES]
    train = frame.where(train_mask)
    test = frame.where(test_mask)
    if text:
        dictionary = encoding.ordinal_dictionary(train, text)
        sizes = encoding.dictionary_sizes(dictionary)
        train = encoding.apply_ordinal(train, dictionary, text, sizes=sizes)
        test = encoding.apply_ordinal(test, dictionary, text, sizes=sizes)
    if "rid" in frame.columns:
        # Ids were fixed when the frame was materialised.
        return CodedSplit(train=train.withColumn("tid", F.col("rid")), test=test.withColumn("qid", F.col("rid")), features=features)
    return CodedSplit(train=with_row_id(train, "tid"), test=with_row_id(test, "qid"), features=features)


def _materialise_with_ids(frame: DataFrame) -> DataFrame:
    """Materialise a frame with a unique ``rid`` per row; the stored ids stay fixed."""
    return cut_lineage(frame.withColumn("rid", F.monotonically_increasing_id()))


def _crime_frame(spark, data_dir, feature_set="all"):
    """The crime-type frame with record ids, materialised once for the passes that follow."""
    return _materialise_with_ids(fr.model_frame(read_feed(spark, data_dir), "crime_type", feature_set, keep_ids=True))


def crime_type_split(spark: SparkSession, data_dir: str, feature_set="all", seed=42, test_share=0.1) -> CodedSplit:
    """The crime-type frame split by the exact seeded rule and coded on its training rows."""
    frame = cut_lineage(splitting.exact_split(_crime_frame(spark, data_dir, feature_set), seed, test_share))
    features = fr.frame_features("crime_type", feature_set)
    return code_split(frame, features, F.col("split") == "train", F.col("split") == "test")


def predict(split: CodedSplit, k: int = 40, metric: str = "euclidean", weights: str = "uniform") -> DataFrame:
    """(qid, prediction) of every test row."""
    if metric == "jaccard":
        return jaccard_predict(split.test, split.train, split.features, k, weights)
    nb = nearest_neighbors(split.test, split.train, split.features, k, metric, payload=["label"])
    return vote(nb, weights)


def _scored(split: CodedSplit, preds: DataFrame) -> DataFrame:
    return split.test.select("qid", "incident_number", "offense_code", "label").join(preds, "qid", "left")


def _accuracy(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def _report_held_out() -> F.Column:
    """Whether a record is held out: all lines of a report fall on one side."""
    return (md5_draw(42, "incident_number") % 10) == 0


def severity_split(spark: SparkSession, data_dir: str) -> CodedSplit:
    """The severity frame, split by report and coded on its training rows."""
    frame = fr.model_frame(read_feed(spark, data_dir), "severity", "all", keep_ids=True)
    frame = _materialise_with_ids(frame.withColumn("__test", _report_held_out()))
    return code_split(frame, fr.frame_features("severity", "all"), ~F.col("__test"), F.col("__test"))


# ---------------------------------------------------------------------------------------
def severity_knn(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Severity part of held-out records by majority vote of their 40 nearest training
    records (Euclidean). A record is held out when its seeded draw is 0 mod 10."""
    split = severity_split(spark, data_dir)
    scored = _scored(split, predict(split, k, "euclidean", "uniform"))
    return scored.select("incident_number", "offense_code", "label", "prediction")


def knn_report(predictions: DataFrame) -> DataFrame:
    """Accuracy and weighted F1 of a prediction table (label, prediction)."""
    counts = metrics.confusion_counts(predictions, [])
    return metrics.summary(counts, [])


def knn_confusion(predictions: DataFrame) -> DataFrame:
    """Confusion matrix of a prediction table: (label, prediction, rows), 0 where no record falls."""
    return metrics.zero_filled_confusion(metrics.confusion_counts(predictions, []), [])


def standardised(split: CodedSplit) -> CodedSplit:
    """Every feature less its training mean and divided by its training deviation; 0 where the
    training rows all agree."""
    spread = [f(c).alias(f"{name}_{c}") for c in split.features for name, f in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]
    stats = split.train.agg(*spread).first()

    def scaled(c: str) -> F.Column:
        if stats[f"low_{c}"] == stats[f"high_{c}"]:
            return F.lit(0.0)
        return (F.col(c) - F.lit(float(stats[f"mean_{c}"]))) / F.lit(float(stats[f"sd_{c}"]))

    columns = {c: scaled(c) for c in split.features}
    return CodedSplit(split.train.withColumns(columns), split.test.withColumns(columns), split.features)


def knn_scaled_features(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Severity by 40 neighbours on unscaled and on standardised features: unscaled, the codes
    of streets outweigh coordinates by far."""
    plain = severity_split(spark, data_dir)
    out = None
    for scaling, split, stretch in (("none", plain, 1.0), ("standard", standardised(plain), 1.000000001)):
        near = nearest_neighbors(split.test, split.train, split.features, k, payload=["label"], stretch=stretch)
        counts = metrics.confusion_counts(_scored(split, vote(near)), [])
        scores = metrics.summary(counts, []).select(F.lit(scaling).alias("scaling"), F.col("rows").alias("test_rows"), "accuracy", "weighted_f1")
        out = scores if out is None else out.unionByName(scores)
    return out


def crime_type_knn_haversine(spark: SparkSession, data_dir: str, k: int = 40, margin: float = 1e-4) -> DataFrame:
    """Crime type from coordinates alone: the commonest type among the 40 nearest training
    records in metres on the ground, and how far away the 40th is.

    Records of one place are searched once, as a place with its counts of each type, so a busy
    place costs no more than a quiet one. ``knn_report`` and ``knn_confusion`` score the result.
    """
    records = fr.distinct_records(read_feed(spark, data_dir)).where(fr.in_bounds())
    records = records.withColumn("label", labels.crime_type()).where("label is not null")
    records = cut_lineage(records.select("incident_number", "offense_code", "lat", "lon", "label", _report_held_out().alias("held_out")))
    space = dict(zip(("x", "y", "z"), geo.cartesian("lat", "lon")))
    test = records.where("held_out")
    asked = with_row_id(test.select("lat", "lon").distinct().withColumns(space), "qid")
    types = records.where("not held_out").groupBy("lat", "lon", "label").agg(F.count("*").alias("n"))
    held = types.groupBy("lat", "lon").agg(F.sum("n").alias("n"), F.collect_list(F.struct("label", "n")).alias("types"))
    held = with_row_id(held.withColumns(space), "tid")
    near = nearest_neighbors(asked, held.select("tid", *space, "n"), [*space], k, payload=["n"], margin=margin)
    # The k-th record is at the first place where the places up to it hold k records.
    reach = F.sum("n").over(Window.partitionBy("qid").orderBy("distance"))
    near = near.withColumn("distance", geo.arc(F.col("distance"))).withColumn("reach", reach)
    query = Window.partitionBy("qid")
    radius = F.coalesce(F.min(F.when(F.col("reach") >= k, F.col("distance"))).over(query), F.max("distance").over(query))
    near = near.withColumn("radius_m", radius).where(F.col("distance") <= F.col("radius_m") + margin)
    votes = near.join(held.select("tid", F.explode("types").alias("type")), "tid")
    votes = votes.groupBy("qid", "radius_m", F.col("type.label").alias("prediction")).agg(F.sum("type.n").alias("votes"))
    best = metrics.most_common_label(votes, ["qid"], "prediction", "votes")
    answers = asked.select("qid", "lat", "lon").join(best, "qid")
    return test.join(answers, ["lat", "lon"], "left").select("incident_number", "offense_code", "label", "prediction", "radius_m")


def crime_type_knn_one_hot(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Crime type by the training records that share most of a record's district, area, street,
    year, month, weekday and hour. Streets and areas are names here: their order plays no role.

    ``knn_report`` gives accuracy and weighted F1 of the result.
    """
    columns = FEATURE_SETS["address_time"]
    frame = cut_lineage(fr.crime_type_frame(read_feed(spark, data_dir), keep_ids=True))
    frame = cut_lineage(splitting.exact_split(frame, 42, 0.1))
    test = frame.where(F.col("split") == "test")
    asked = with_row_id(test.select(*columns).distinct(), "qid")
    near = neighbours_by_shared_values(asked, frame.where(F.col("split") == "train"), columns, k)
    best = metrics.most_common_label(near, ["qid"], "label", "n").withColumnRenamed("label", "prediction")
    answers = asked.join(best, "qid", "left").drop("qid")
    return test.join(answers, columns).select(
        "incident_number", "offense_code", "label", "prediction", F.coalesce("neighbors", F.lit(0)).cast("long").alias("neighbors"), F.col("distance").alias("max_distance")
    )


def knn_neighbors(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """The 40 nearest training records (Manhattan, ties included) of each test record."""
    split = crime_type_split(spark, data_dir)
    nb = nearest_neighbors(
        split.test, split.train, split.features, k, "manhattan", payload=["incident_number", "offense_code", "label"]
    )
    nb = nb.select(
        "qid",
        F.col("incident_number").alias("neighbor_incident_number"),
        F.col("offense_code").alias("neighbor_offense_code"),
        "distance",
        F.col("label").alias("neighbor_label"),
        "rank",
    )
    return split.test.select("qid", "incident_number", "offense_code").join(nb, "qid").drop("qid")


def knn_variants(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Test accuracy of crime-type kNN for each distance metric and vote weighting.

    Neighbours are searched once per metric and shared by both weightings; the four
    scores are small and computed before the cached neighbour table is released.
    """
    split = crime_type_split(spark, data_dir)
    rows = []
    for metric in ("manhattan", "euclidean"):
        nb = nearest_neighbors(split.test, split.train, split.features, k, metric, payload=["label"]).cache()
        for weights in ("uniform", "distance"):
            acc = _accuracy(_scored(split, vote(nb, weights))).first()
            rows.append((metric, weights, int(acc["test_rows"]), float(acc["accuracy"])))
        nb.unpersist()
    return spark.createDataFrame(rows, "metric string, weights string, test_rows bigint, accuracy double")


K_SWEEP = list(range(5, 100, 5))


def knn_k_sweep(spark: SparkSession, data_dir: str, ks=tuple(K_SWEEP)) -> DataFrame:
    """Test error rate of Euclidean uniform kNN for each k, from one neighbour search at
    the largest k: a neighbour within rank k counts for that k and every larger one."""
    split = crime_type_split(spark, data_dir)
    kmax = max(ks)
    nb = nearest_neighbors(split.test, split.train, split.features, kmax, "euclidean", payload=["label"])
    k_list = F.array(*[F.lit(int(k)) for k in sorted(ks)])
    per_k = nb.withColumn("k", F.explode(F.filter(k_list, lambda x: x >= F.col("rank"))))
    totals = per_k.groupBy("k", "qid", "label").agg(F.count(F.lit(1)).alias("votes"))
    best = metrics.most_common_label(totals, ["k", "qid"], "label", "votes")
    truth = split.test.select("qid", F.col("label").alias("truth"))
    scored = best.join(truth, "qid")
    n_test = split.test.count()
    return scored.groupBy("k").agg(
        (F.lit(1.0) - F.sum((F.col("label") == F.col("truth")).cast("double")) / F.lit(float(n_test))).alias(
            "error_rate"
        )
    ).select(F.col("k").cast("int"), "error_rate", (1 - F.col("error_rate")).alias("accuracy"))


GRID = [("manhattan", "uniform"), ("manhattan", "distance"), ("jaccard", "uniform"), ("jaccard", "distance")]


def _cv_accuracy(spark, data_dir, grid, n_folds=3, k=40):
    """Accuracy of each grid point on each fold of the training rows of the exact split;
    each fold is coded from its own training rows and searched once per metric."""
    frame = splitting.exact_split(_crime_frame(spark, data_dir), 42, 0.1).where(F.col("split") == "train")
    frame = cut_lineage(splitting.stratified_folds(frame.drop("split"), n_folds, 42))
    features = fr.frame_features("crime_type", "all")
    results = []
    for fold in range(n_folds):
        split = code_split(frame, features, F.col("fold") != fold, F.col("fold") == fold)
        metrics_done = {}
        for metric, weights in grid:
            if metric == "jaccard":
                preds = jaccard_predict(split.test, split.train, split.features, k, weights)
            else:
                if metric not in metrics_done:
                    metrics_done[metric] = nearest_neighbors(
                        split.test, split.train, split.features, k, metric, payload=["label"]
                    ).cache()
                preds = vote(metrics_done[metric], weights)
            acc = _accuracy(_scored(split, preds)).first()["accuracy"]
            results.append((metric, weights, fold, float(acc) if acc is not None else None))
        for cached in metrics_done.values():
            cached.unpersist()
    return results


def _grid_table(spark, results, grid, n_folds=3):
    rows = []
    means = {}
    for metric, weights in grid:
        accs = [a for (m, w, f, a) in sorted(results, key=lambda r: r[2]) if m == metric and w == weights]
        means[(metric, weights)] = sum(accs) / len(accs)
        rows.append((metric, weights, *accs, means[(metric, weights)]))
    best = max(grid, key=lambda g: (means[g], -grid.index(g)))
    schema = "metric string, weights string, " + ", ".join(f"fold{i} double" for i in range(n_folds))
    schema += ", mean_accuracy double, best boolean"
    return spark.createDataFrame([(*r, (r[0], r[1]) == best) for r in rows], schema)


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated accuracy of crime-type kNN over metric and weighting."""
    return _grid_table(spark, _cv_accuracy(spark, data_dir, GRID), GRID)


def knn_random_search(spark: SparkSession, data_dir: str, draws: int = 10, seed: int = 42) -> DataFrame:
    """Random search over the kNN grid: up to ``draws`` grid points drawn without
    replacement by a seed (with four points, all are scored)."""
    import random

    rng = random.Random(seed)
    chosen = rng.sample(GRID, min(draws, len(GRID)))
    picked = [g for g in GRID if g in chosen]
    return _grid_table(spark, _cv_accuracy(spark, data_dir, picked), picked)


def cross_val_scores(spark: SparkSession, data_dir: str, n_folds: int = 5, k: int = 40) -> DataFrame:
    """Accuracy of the majority baseline and 40-neighbour kNN on five stratified folds."""
    frame = cut_lineage(splitting.stratified_folds(_crime_frame(spark, data_dir), n_folds, 42))
    features = fr.frame_features("crime_type", "all")
    out = None
    for fold in range(n_folds):
        split = code_split(frame, features, F.col("fold") != fold, F.col("fold") == fold)
        common = metrics.most_common_label(
            split.train.groupBy("label").agg(F.count(F.lit(1)).alias("n")), [], "label", "n"
        ).select(F.col("label").alias("prediction"))
        pred_label = common.first()["prediction"]
        base_scored = split.test.select("qid", "label").withColumn("prediction", F.lit(pred_label))
        knn_scored = _scored(split, predict(split, k, "euclidean", "uniform"))
        for name, scored in (("baseline", base_scored), ("knn", knn_scored)):
            acc = _accuracy(scored).select(
                F.lit(name).alias("model"), F.lit(fold).alias("fold"), "test_rows", "accuracy"
            )
            out = acc if out is None else out.unionByName(acc)
    return out


def feature_set_comparison(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Test accuracy of 40-neighbour kNN for crime type on each of the seven feature sets.
    Each set has its own frame: the bounds filter applies only when a coordinate is a
    feature and the area rule only when the reporting area is."""
    out = None
    for name in FEATURE_SET_ORDER:
        frame = _crime_frame(spark, data_dir, name)
        records = frame.count()
        split_df = cut_lineage(splitting.exact_split(frame, 42, 0.1))
        split = code_split(split_df, FEATURE_SETS[name], F.col("split") == "train", F.col("split") == "test")
        acc = _accuracy(_scored(split, predict(split, k, "euclidean", "uniform"))).select(
            F.lit(name).alias("feature_set"), F.lit(records).cast("long").alias("records"), "test_rows", "accuracy"
        )
        out = acc if out is None else out.unionByName(acc)
    return out


def severity_band_knn(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Severity band (Severe, Major, Minor) of held-out records by 40-neighbour kNN."""
    frame = _materialise_with_ids(fr.model_frame(read_feed(spark, data_dir), "severity_band", "all", keep_ids=True))
    frame = cut_lineage(splitting.exact_split(frame, 42, 0.1))
    split = code_split(frame, FEATURE_SETS["all"], F.col("split") == "train", F.col("split") == "test")
    scored = _scored(split, predict(split, k, "euclidean", "uniform"))
    return scored.select("incident_number", "offense_code", "label", "prediction")


def baseline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest training label predicted for every test record, per target."""
    feed = read_feed(spark, data_dir)
    out = None
    for target in ("severity", "crime_type"):
        frame = cut_lineage(fr.model_frame(feed, target, "all", keep_ids=True))
        frame = cut_lineage(splitting.exact_split(frame, 42, 0.1))
        counts = frame.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        pred = metrics.most_common_label(counts, [], "label", "n").first()["label"]
        test = frame.where(F.col("split") == "test").withColumn("prediction", F.lit(pred))
        s = metrics.summary(metrics.confusion_counts(test, []), []).select(
            F.lit(target).alias("target"),
            F.lit(pred).alias("prediction"),
            F.col("rows").alias("test_rows"),
            "accuracy",
            "weighted_f1",
        )
        out = s if out is None else out.unionByName(s)
    return out


# ---------------------------------------------------------------------------------------
# Brute-force DuckDB statements of the same neighbour sets, used as oracles in tests.
def _coded_sql(features: list[str], text: list[str]) -> str:
    """Coded train and test tables from tables ``train`` and ``test``."""
    dict_parts = " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM train" for c in text
    )
    joins, cols = [], []
    for c in features:
        if c in text:
            joins.append(
                f"LEFT JOIN dict d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.value = CAST(x.{c} AS VARCHAR)"
            )
            cols.append(
                f"CAST(coalesce(d_{c}.code, (SELECT count(*) FROM dict WHERE column_name = '{c}')) AS DOUBLE) AS {c}"
            )
        else:
            cols.append(f"CAST(x.{c} AS DOUBLE) AS {c}")
    body = ", ".join(cols)
    jn = " ".join(joins)
    return f"""
dict AS (SELECT column_name, value,
                row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS code
         FROM ({dict_parts})),
ctrain AS (SELECT x.rid, x.incident_number, x.offense_code, x.label, {body} FROM train x {jn}),
ctest AS (SELECT x.rid, x.incident_number, x.offense_code, x.label, {body} FROM test x {jn})"""


def _distance_sql(features: list[str], metric: str) -> str:
    if metric == "manhattan":
        return " + ".join(f"abs(q.{c} - t.{c})" for c in features)
    return "sqrt(" + " + ".join(f"(q.{c} - t.{c}) * (q.{c} - t.{c})" for c in features) + ")"


def _neighbors_sql(frame_sql: str, split_sql: str, features: list[str], k: int, metric: str) -> str:
    features = feature_order(features)
    text = [c for c in features if c in STRING_FEATURES]
    return f"""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM ({frame_sql})),
s AS ({split_sql}),
train AS (SELECT * FROM s WHERE NOT is_test),
test AS (SELECT * FROM s WHERE is_test),
{_coded_sql(features, text)},
p AS (SELECT q.rid AS qrid, q.incident_number, q.offense_code, q.label AS qlabel,
             t.incident_number AS neighbor_incident_number, t.offense_code AS neighbor_offense_code,
             t.label AS neighbor_label, {_distance_sql(features, metric)} AS distance
      FROM ctest q, ctrain t),
r AS (SELECT *, rank() OVER (PARTITION BY qrid ORDER BY distance) AS rank FROM p)
SELECT * FROM r WHERE rank <= {k}"""


def _exact_split_sql(seed=42, share=0.1):
    draw = (
        f"CAST(('0x' || substr(md5('{seed}:' || incident_number || ':' || "
        "coalesce(CAST(offense_code AS VARCHAR), '')), 1, 8)) AS BIGINT)"
    )
    return f"""SELECT *, pos <= ceil(n * {share}) AS is_test FROM (
      SELECT *, row_number() OVER (ORDER BY {draw}, incident_number COLLATE "C", label COLLATE "C") AS pos,
             count(*) OVER () AS n FROM f)"""


def _vote_sql(neighbors_sql: str) -> str:
    return f"""
WITH nb AS ({neighbors_sql}),
v AS (SELECT qrid, incident_number, offense_code, qlabel, neighbor_label, count(*) AS votes FROM nb GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY qrid ORDER BY votes DESC, neighbor_label COLLATE "C") AS rn FROM v)
SELECT incident_number, offense_code, qlabel AS label, neighbor_label AS prediction FROM b WHERE rn = 1"""


def _ids_frame_sql(target: str) -> str:
    if target == "crime_type":
        return _crime_type_frame_sql("incident_number, offense_code,")
    return SEVERITY_FRAME_SQL.replace("SELECT lat, lon,", "SELECT incident_number, offense_code, lat, lon,", 1)


KNN_NEIGHBORS_SQL = f"""
SELECT incident_number, offense_code, neighbor_incident_number, neighbor_offense_code, distance, neighbor_label,
       CAST(rank AS INTEGER) AS rank
FROM ({_neighbors_sql(_ids_frame_sql("crime_type"), _exact_split_sql(), FEATURE_SETS["all"], 40, "manhattan")})
"""

SEVERITY_KNN_SQL = _vote_sql(
    _neighbors_sql(
        _ids_frame_sql("severity"),
        "SELECT *, CAST(('0x' || substr(md5('42:' || incident_number), 1, 8)) AS BIGINT) % 10 = 0 AS is_test FROM f",
        FEATURE_SETS["all"] + ["offense_code_group"],
        40,
        "euclidean",
    )
)


# ---------------------------------------------------------------------------------------
def approx_knn_severity(
    spark: SparkSession, data_dir: str, k: int = 40, tables: int = 6, projections: int = 3, sample_queries: int = 256
) -> DataFrame:
    """Approximate 40-neighbour severity classification with locality-sensitive hashing,
    for frames too large for the exact search.

    Split and coding are those of the exact job; features are then standardised with the
    training rows' mean and deviation so that no single code dominates the hashes. The
    bucket width is twice the median exact k-th neighbour distance of a seeded sample of
    ``sample_queries`` test rows (a tuning step of bounded size). Every test row is
    scored: it votes among its approximate neighbours, and a row whose buckets hold no
    training row gets the commonest training label. ``neighbours`` says how many
    candidates voted, so callers can see the coverage.
    """
    split = standardised(severity_split(spark, data_dir))
    train, test = split.train.select("tid", *split.features, "label"), split.test.select("qid", *split.features)
    # Drawn by the records' own keys, so that the width doesn't depend on how rows are dealt.
    sample = split.test.orderBy(md5_draw(7, F.col("record_key.k1")), "record_key").limit(sample_queries).select("qid", *split.features)
    exact = nearest_neighbors(sample, train, split.features, k, "euclidean")
    radius = exact.groupBy("qid").agg(F.max("distance").alias("r")).agg(F.percentile_approx("r", 0.5)).first()[0]
    width = 2.0 * float(radius or 1.0)
    near = approximate_neighbors(
        test, train, split.features, k, width, tables=tables, projections=projections, payload=["label"]
    )
    votes = vote(near, "uniform")
    found = near.groupBy("qid").agg(F.count(F.lit(1)).alias("neighbours"))
    common = metrics.most_common_label(
        split.train.groupBy("label").agg(F.count(F.lit(1)).alias("n")), [], "label", "n"
    ).first()["label"]
    out = split.test.select("qid", "incident_number", "offense_code", "label").join(votes, "qid", "left")
    out = out.join(found, "qid", "left")
    return out.select(
        "incident_number",
        "offense_code",
        "label",
        F.coalesce(F.col("prediction"), F.lit(common)).alias("prediction"),
        F.coalesce(F.col("neighbours"), F.lit(0)).cast("long").alias("neighbours"),
    )


def _weighted_vote_sql(nb: str, weights: str) -> str:
    if weights == "uniform":
        w = "1.0"
    else:
        w = "CASE WHEN has_zero THEN CASE WHEN distance = 0 THEN 1.0 ELSE 0.0 END ELSE 1.0 / distance END"
    return f"""(
  WITH z AS (SELECT *, max(CASE WHEN distance = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY qrid) = 1 AS has_zero FROM {nb}),
  v AS (SELECT qrid, qlabel, neighbor_label, sum({w}) AS votes FROM z GROUP BY ALL),
  b AS (SELECT *, row_number() OVER (PARTITION BY qrid ORDER BY votes DESC, neighbor_label COLLATE "C") AS rn FROM v)
  SELECT qrid, qlabel, neighbor_label AS prediction FROM b WHERE rn = 1)"""


def _variants_sql() -> str:
    crime = _ids_frame_sql("crime_type")
    parts = []
    for metric in ("manhattan", "euclidean"):
        nb = f"({_neighbors_sql(crime, _exact_split_sql(), FEATURE_SETS['all'], 40, metric)})"
        for weights in ("uniform", "distance"):
            parts.append(
                f"SELECT '{metric}' AS metric, '{weights}' AS weights, CAST(count(*) AS BIGINT) AS test_rows, "
                f"avg(CASE WHEN prediction = qlabel THEN 1.0 ELSE 0.0 END) AS accuracy FROM {_weighted_vote_sql(nb, weights)}"
            )
    return " UNION ALL ".join(parts)


KNN_VARIANTS_SQL = _variants_sql()


def _k_sweep_sql() -> str:
    nb = _neighbors_sql(_ids_frame_sql("crime_type"), _exact_split_sql(), FEATURE_SETS["all"], max(K_SWEEP), "euclidean")
    ks = ", ".join(str(k) for k in K_SWEEP)
    return f"""
WITH nb AS ({nb}),
kk AS (SELECT unnest([{ks}]) AS k),
v AS (SELECT k, qrid, qlabel, neighbor_label, count(*) AS votes FROM nb JOIN kk ON nb.rank <= kk.k GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY k, qrid ORDER BY votes DESC, neighbor_label COLLATE "C") AS rn FROM v)
SELECT CAST(k AS INTEGER) AS k, 1 - avg(CASE WHEN neighbor_label = qlabel THEN 1.0 ELSE 0.0 END) AS error_rate,
       avg(CASE WHEN neighbor_label = qlabel THEN 1.0 ELSE 0.0 END) AS accuracy
FROM b WHERE rn = 1 GROUP BY k
"""


KNN_K_SWEEP_SQL = _k_sweep_sql()


def _band_frame_sql() -> str:
    band = """CASE WHEN offense_code >= 100 AND offense_code < 800 THEN 'Severe'
            WHEN offense_code >= 800 AND offense_code < 3000 THEN 'Major'
            WHEN offense_code >= 3000 AND offense_code < 3626 THEN 'Minor' END"""
    return f"""
SELECT incident_number, offense_code, lat, lon, district,
       CAST(TRY_CAST(trim(reporting_area) AS INTEGER) AS INTEGER) AS reporting_area,
       street, year, month, day_of_week, hour, label
FROM (SELECT *, {band} AS label FROM ({RECORDS_SQL}) r0 WHERE ucr_part IS NOT NULL AND ucr_part <> 'Other') r
WHERE {GEO_SQL} AND label IS NOT NULL AND TRY_CAST(trim(reporting_area) AS INTEGER) IS NOT NULL
  AND district IS NOT NULL AND street IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND day_of_week IS NOT NULL AND hour IS NOT NULL
"""


SEVERITY_BAND_KNN_SQL = _vote_sql(_neighbors_sql(_band_frame_sql(), _exact_split_sql(), FEATURE_SETS["all"], 40, "euclidean"))


def _baseline_sql() -> str:
    parts = []
    for target in ("severity", "crime_type"):
        frame = _ids_frame_sql(target)
        parts.append(
            f"""SELECT '{target}' AS target, * FROM (
  WITH f AS (SELECT * FROM ({frame})), sp AS ({_exact_split_sql()}),
  p AS (SELECT label AS prediction FROM sp WHERE NOT is_test GROUP BY label ORDER BY count(*) DESC, label COLLATE "C" LIMIT 1),
  s AS (SELECT 'x' AS run_id, sp.label, p.prediction FROM sp, p WHERE sp.is_test),
  {_per_class_sql(["run_id"]).replace("CAST(prediction AS INTEGER)", "prediction").replace("f AS (SELECT *, CASE", "fc AS (SELECT *, CASE")}
  SELECT (SELECT prediction FROM p) AS prediction, CAST(sum(support) AS BIGINT) AS test_rows,
         sum(correct) / sum(support) AS accuracy, sum(f1 * support) / sum(support) AS weighted_f1 FROM fc)"""
        )
    return " UNION ALL ".join(parts)


BASELINE_CLASSIFIER_SQL = _baseline_sql()


# Brute force over all pairs of test and training records.
CRIME_TYPE_KNN_HAVERSINE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, *, CAST(('0x' || substr(md5('42:' || incident_number), 1, 8)) AS BIGINT) % 10 = 0 AS held_out
           FROM (SELECT incident_number, offense_code, lat, lon, {CRIME_TYPE_CASE_SQL} AS label FROM ({RECORDS_SQL}) WHERE {GEO_SQL}) WHERE label IS NOT NULL),
p AS (SELECT a.rid, a.incident_number, a.offense_code, a.label, b.label AS near, {geo.HAVERSINE_SQL} AS d
      FROM r a, r b WHERE a.held_out AND NOT b.held_out),
k AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d) AS place FROM p),
m AS (SELECT rid, max(d) AS radius_m FROM k WHERE place <= 40 GROUP BY 1),
v AS (SELECT k.rid, incident_number, offense_code, label, near, radius_m, count(*) AS votes FROM k JOIN m USING (rid)
      WHERE d <= radius_m + 0.0001 GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY votes DESC, near COLLATE "C") AS place FROM v)
SELECT incident_number, offense_code, label, near AS prediction, radius_m FROM b WHERE place = 1
"""


# Brute force over all pairs of test and training records.
CRIME_TYPE_KNN_ONE_HOT_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM ({_ids_frame_sql("crime_type")})),
s AS ({_exact_split_sql()}),
p AS (SELECT a.rid, a.incident_number, a.offense_code, a.label, b.label AS near,
             {" + ".join(f"CAST(a.{c} = b.{c} AS INTEGER)" for c in FEATURE_SETS["address_time"])} AS shared
      FROM s a, s b WHERE a.is_test AND NOT b.is_test),
r AS (SELECT *, rank() OVER (PARTITION BY rid ORDER BY shared DESC) AS place FROM p),
v AS (SELECT rid, incident_number, offense_code, label, near, count(*) AS votes, min(shared) AS least FROM r WHERE place <= 40 GROUP BY ALL),
b AS (SELECT *, sum(votes) OVER w AS neighbors, min(least) OVER w AS farthest,
             row_number() OVER (PARTITION BY rid ORDER BY votes DESC, near COLLATE "C") AS best FROM v WINDOW w AS (PARTITION BY rid))
SELECT incident_number, offense_code, label, near AS prediction, CAST(neighbors AS BIGINT) AS neighbors,
       1 - farthest / (14 - farthest) AS max_distance FROM b WHERE best = 1
"""
