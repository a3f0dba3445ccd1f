"""Profiles of the raw feed: types, nulls, value ranges, dirt, lateness and versions.

Each profile is one or two aggregations over the feed, whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from blotter.functions import temporal
from blotter.operators.encoding import apply_ordinal, ordinal_dictionary
from blotter.operators.frames import distinct_records, in_bounds, model_frame
from blotter.operators.lookup import broadcast_if_small
from blotter.plans.explore import CRIME_TYPE_CASE_SQL, GEO_SQL, RECORDS_SQL
from blotter.schema import FEED_COLUMNS, FEED_SCHEMA, REPORT_COLUMNS
from blotter.sources.tables import read_feed, read_table

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _unpivot(wide: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row frame of per-column aggregates into one row per column.

    ``fields`` maps an output field to the prefix of the wide columns holding it.
    """
    rows = []
    for name in names:
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                *[F.col(f"{prefix}{name}").alias(field) for field, prefix in fields.items()],
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------------------------------
def _numeric_text(c: F.Column) -> F.Column:
    """Text that, trimmed, is a signed decimal number whose integer part fits an int."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    shape = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    int_part = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    fits = int_part.rlike(r"^[+-]?$") | int_part.try_cast("int").isNotNull()
    return shape & fits


def numeric_count(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.count(c)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # The integer part fits an int: -2147483649 < x < 2147483648.
        ok = c.isNotNull() & ~F.isnan(c) & (c > F.lit(INT_MIN - 1.0)) & (c < F.lit(INT_MAX + 1.0))
        return F.count_if(ok)
    if isinstance(field.dataType, T.StringType):
        return F.count_if(_numeric_text(c))
    return F.lit(0).cast("long")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: values, values readable as int, values not readable (nulls
    included) and whether the column is wholly numeric."""
    feed = read_feed(spark, data_dir)
    fields = [f for f in feed.schema.fields]
    wide = feed.agg(
        F.count(F.lit(1)).alias("total"),
        *[numeric_count(f).cast("long").alias(f"num_{f.name}") for f in fields],
    )
    wide = wide.select("*", *[F.col("total").alias(f"tot_{f.name}") for f in fields])
    long = _unpivot(wide, [f.name for f in fields], {"total": "tot_", "numeric": "num_"})
    return long.select(
        "column_name",
        "total",
        "numeric",
        (F.col("total") - F.col("numeric")).alias("non_numeric"),
        (F.col("numeric") == F.col("total")).alias("all_numeric"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every feed column (NaN, blanks and sentinels are not null)."""
    feed = read_feed(spark, data_dir)
    wide = feed.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in feed.columns])
    return _unpivot(wide, feed.columns, {"nulls": "n_"})


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM incident_reports"
    for c in FEED_COLUMNS
)


# ---------------------------------------------------------------------------------------
def code_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 100-wide offense-code bin over [100, 3900), empty bins omitted."""
    code = F.col("offense_code")
    start = (F.floor(code / 100) * 100).cast("int")
    counts = (
        read_feed(spark, data_dir)
        .where((code >= 100) & (code < 3900))
        .groupBy(start.alias("range_start"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    return counts.select(
        F.concat_ws("-", F.col("range_start").cast("string"), (F.col("range_start") + 100).cast("string")).alias(
            "code_range"
        ),
        "range_start",
        "incidents",
    )


CODE_HISTOGRAM_SQL = """
SELECT CAST(range_start AS VARCHAR) || '-' || CAST(range_start + 100 AS VARCHAR) AS code_range,
       range_start, incidents
FROM (SELECT CAST(floor(offense_code / 100) * 100 AS INTEGER) AS range_start, CAST(count(*) AS BIGINT) AS incidents
      FROM incident_reports WHERE offense_code >= 100 AND offense_code < 3900 GROUP BY 1)
"""


DESCRIBED = ["offense_code", "year", "month", "hour", "lat", "lon"]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the numeric feed columns."""
    feed = read_feed(spark, data_dir)
    aggs = []
    for c in DESCRIBED:
        v = F.col(c).cast("double")
        if c in ("lat", "lon"):
            v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [
            F.count(v).alias(f"count_{c}"),
            F.avg(v).alias(f"mean_{c}"),
            F.stddev_samp(v).alias(f"sd_{c}"),
            F.min(v).alias(f"min_{c}"),
            F.max(v).alias(f"max_{c}"),
        ]
    wide = feed.agg(*aggs)
    long = _unpivot(
        wide, DESCRIBED, {"count": "count_", "mean": "mean_", "stddev": "sd_", "min": "min_", "max": "max_"}
    )
    return long.select(
        "column_name",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "max",
    )


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM incident_reports {"WHERE NOT isnan(" + c + ")" if c in ("lat", "lon") else ""})"""
    for c in DESCRIBED
)


def describe_codes_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense-code summary within each severity part (null is a part of its own)."""
    code = F.col("offense_code")
    return (
        read_feed(spark, data_dir)
        .groupBy("ucr_part")
        .agg(
            F.count(code).alias("count"),
            F.avg(code.cast("double")).alias("mean"),
            F.stddev_samp(code.cast("double")).alias("sd"),
            F.min(code).alias("min"),
            F.max(code).alias("max"),
        )
        .select(
            "ucr_part",
            "count",
            "mean",
            F.when(F.col("count") >= 2, F.col("sd")).alias("stddev"),
            "min",
            "max",
        )
    )


DESCRIBE_CODES_BY_PART_SQL = """
SELECT ucr_part, CAST(count(offense_code) AS BIGINT) AS count, avg(offense_code) AS mean,
       CASE WHEN count(offense_code) >= 2 THEN stddev_samp(offense_code) END AS stddev,
       min(offense_code) AS min, max(offense_code) AS max
FROM incident_reports GROUP BY ucr_part
"""


def out_of_bounds_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coordinate values outside the city bounds (NaN included), with row counts."""
    feed = read_feed(spark, data_dir)
    lat, lon = F.col("lat"), F.col("lon")
    lat_out = lat.isNotNull() & (F.isnan(lat) | ~(lat > 42.0))
    lon_out = lon.isNotNull() & (F.isnan(lon) | ~(lon < -70.0))
    pairs = F.array(
        F.when(lat_out, F.struct(F.lit("lat").alias("axis"), lat.alias("value"))),
        F.when(lon_out, F.struct(F.lit("lon").alias("axis"), lon.alias("value"))),
    )
    long = feed.where(lat_out | lon_out).select(F.explode(pairs).alias("p")).where(F.col("p").isNotNull())
    return long.groupBy("p.axis", "p.value").agg(F.count(F.lit(1)).alias("rows"))


OUT_OF_BOUNDS_COORDINATES_SQL = """
SELECT 'lat' AS axis, lat AS value, CAST(count(*) AS BIGINT) AS rows FROM incident_reports
WHERE lat IS NOT NULL AND (isnan(lat) OR NOT (lat > 42)) GROUP BY lat
UNION ALL
SELECT 'lon', lon, CAST(count(*) AS BIGINT) FROM incident_reports
WHERE lon IS NOT NULL AND (isnan(lon) OR NOT (lon < -70)) GROUP BY lon
"""


# ---------------------------------------------------------------------------------------
def _lag_seconds() -> F.Column:
    event = temporal.event_time()
    return (F.unix_micros(F.col("extract_ts")) - F.unix_micros(event)) / F.lit(1e6)


def quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality per event year: rows, repeats, missing place, missing labels and rows
    published more than 30 days after the event."""
    copies = read_feed(spark, data_dir).groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    n = F.col("copies")
    no_coords = ~in_bounds()
    late = _lag_seconds() > F.lit(30 * 86400.0)
    return copies.groupBy("year").agg(
        F.sum(n).cast("long").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
        F.sum(F.when(no_coords, n).otherwise(0)).cast("long").alias("no_coords"),
        F.sum(F.when(F.col("ucr_part").isNull(), n).otherwise(0)).cast("long").alias("no_part"),
        F.sum(F.when(F.col("offense_code_group").isNull(), n).otherwise(0)).cast("long").alias("no_group"),
        F.sum(F.when(late, n).otherwise(0)).cast("long").alias("late_rows"),
    )


EVENT_TIME_SQL = "strptime(substr(occurred_on_date, 1, 19), '%Y-%m-%d %H:%M:%S')"
EXTRACT_UTC_SQL = "CAST(timezone('UTC', extract_ts) AS TIMESTAMP)"

QUALITY_BY_YEAR_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM incident_reports GROUP BY ALL)
SELECT year, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeat_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE NOT coalesce({GEO_SQL}, false)), 0) AS BIGINT) AS no_coords,
       CAST(coalesce(sum(copies) FILTER (WHERE ucr_part IS NULL), 0) AS BIGINT) AS no_part,
       CAST(coalesce(sum(copies) FILTER (WHERE offense_code_group IS NULL), 0) AS BIGINT) AS no_group,
       CAST(coalesce(sum(copies) FILTER (WHERE {EXTRACT_UTC_SQL} > {EVENT_TIME_SQL} + INTERVAL 30 DAY), 0) AS BIGINT) AS late_rows
FROM d GROUP BY year
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late distinct rows arrive, per calendar month of publication."""
    rows = read_feed(spark, data_dir).select(*FEED_COLUMNS).distinct()
    lag = _lag_seconds()
    day = 86400.0
    return (
        rows.groupBy(F.trunc(temporal.utc_date("extract_ts"), "month").alias("extract_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > day).alias("late_1d"),
            F.count_if(lag > 7 * day).alias("late_7d"),
            F.count_if(lag > 30 * day).alias("late_30d"),
            F.floor(F.max(lag) / F.lit(day)).cast("long").alias("max_lag_days"),
        )
    )


LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM incident_reports),
l AS (SELECT CAST(date_trunc('month', {EXTRACT_UTC_SQL}) AS DATE) AS extract_month,
             epoch({EXTRACT_UTC_SQL}) - epoch({EVENT_TIME_SQL}) AS lag FROM d)
SELECT extract_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_1d,
       CAST(count(*) FILTER (WHERE lag > 7 * 86400) AS BIGINT) AS late_7d,
       CAST(count(*) FILTER (WHERE lag > 30 * 86400) AS BIGINT) AS late_30d,
       CAST(floor(max(lag) / 86400) AS BIGINT) AS max_lag_days
FROM l GROUP BY 1
"""


# ---------------------------------------------------------------------------------------
VERSIONED = [c for c in REPORT_COLUMNS if c not in ("incident_number", "offense_code")]


def report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense lines published in several different versions, how many, over what span
    and which columns changed between them."""
    rows = read_feed(spark, data_dir).select(*FEED_COLUMNS).distinct()
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.min("extract_ts").alias("first_ts"),
        F.max("extract_ts").alias("last_ts"),
    ]
    for c in VERSIONED:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"), F.count(c).alias(f"nn_{c}")]
    lines = rows.groupBy("incident_number", "offense_code").agg(*aggs).where(F.col("versions") >= 2)
    flags = []
    for c in sorted(VERSIONED):
        changed = (F.col(f"lo_{c}") != F.col(f"hi_{c}")) | (
            (F.col(f"nn_{c}") > 0) & (F.col(f"nn_{c}") < F.col("versions"))
        )
        flags.append(F.when(changed, F.lit(c)))
    return lines.select(
        "incident_number",
        "offense_code",
        "versions",
        "first_ts",
        "last_ts",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed"),
    )


# ---------------------------------------------------------------------------------------
def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (code, group, description) of the feed whose code is not in the lookup."""
    feed = read_feed(spark, data_dir)
    known = read_table(spark, data_dir, "offense_codes").select(F.col("code").alias("offense_code")).distinct()
    combos = (
        feed.where(F.col("offense_code").isNotNull())
        .select("offense_code", "offense_code_group", "offense_description")
        .distinct()
    )
    return combos.join(broadcast_if_small(known), "offense_code", "left_anti")


UNKNOWN_CODES_SQL = """
SELECT DISTINCT offense_code, offense_code_group, offense_description FROM incident_reports r
WHERE offense_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM offense_codes c WHERE c.code = r.offense_code)
"""


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed under several different names in the lookup, with feed usage."""
    lookup = read_table(spark, data_dir, "offense_codes")
    conflicts = (
        lookup.groupBy("code")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.size("names") >= 2)
    )
    usage = (
        read_feed(spark, data_dir)
        .where(F.col("offense_code").isNotNull())
        .groupBy(F.col("offense_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("feed_rows"))
    )
    return conflicts.join(usage, "code", "left").select(
        "code", "names", F.coalesce(F.col("feed_rows"), F.lit(0)).cast("long").alias("feed_rows")
    )


CODE_NAME_CONFLICTS_SQL = """
WITH c AS (SELECT code, list_sort(list(DISTINCT name)) AS names FROM offense_codes GROUP BY code
           HAVING count(DISTINCT name) >= 2),
u AS (SELECT offense_code AS code, count(*) AS n FROM incident_reports GROUP BY 1)
SELECT c.code, c.names, CAST(coalesce(u.n, 0) AS BIGINT) AS feed_rows FROM c LEFT JOIN u USING (code)
"""


def multi_offense_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with several distinct offense codes, with the sorted list of codes."""
    pairs = (
        read_feed(spark, data_dir)
        .where(F.col("offense_code").isNotNull())
        .select("incident_number", "offense_code")
        .distinct()
    )
    return (
        pairs.groupBy("incident_number")
        .agg(F.count(F.lit(1)).cast("int").alias("codes"), F.array_sort(F.collect_list("offense_code")).alias("code_list"))
        .where(F.col("codes") >= 2)
    )


MULTI_OFFENSE_REPORTS_SQL = """
SELECT incident_number, CAST(count(DISTINCT offense_code) AS INTEGER) AS codes,
       list_sort(list(DISTINCT offense_code)) AS code_list
FROM incident_reports WHERE offense_code IS NOT NULL GROUP BY incident_number
HAVING count(DISTINCT offense_code) >= 2
"""


# ---------------------------------------------------------------------------------------
def approx_distinct_streets(spark: SparkSession, data_dir: str, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Estimated distinct streets per district (HyperLogLog++, relative error ``rsd``).

    Districts whose estimate is small are then counted exactly: their distinct
    (district, street) pairs are few, so the second pass is cheap.
    """
    rows = read_feed(spark, data_dir).where(F.col("district").isNotNull() & F.col("street").isNotNull())
    est = rows.groupBy("district").agg(F.approx_count_distinct("street", rsd).alias("estimate"))
    # Margin: an estimate this far above the cut-off cannot hide a true count below it.
    small = est.where(F.col("estimate") < F.lit(int(exact_below * 1.2) + 10)).select("district")
    exact = (
        rows.join(broadcast_if_small(small), "district", "left_semi")
        .select("district", "street")
        .distinct()
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, "district", "left").select(
        "district", F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("streets_estimate")
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival lag in hours per district.

    ``percentile_approx`` keeps a bounded summary per district; the rank error is at most
    1 / ``accuracy`` of the district's rows.
    """
    rows = read_feed(spark, data_dir).select(*FEED_COLUMNS).distinct().where(F.col("district").isNotNull())
    lag = _lag_seconds() / F.lit(3600.0)
    q = rows.groupBy("district").agg(F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(
        "district", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_streets(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Streets carrying at least ``share`` of all records.

    Counting is a partial aggregation: each task keeps one counter per street it sees, so
    even a street holding a large part of all rows costs one row per task in the shuffle.
    Counts are exact, which meets the approximate report's bounds.
    """
    recs = distinct_records(read_feed(spark, data_dir)).where(F.col("street").isNotNull())
    counts = recs.groupBy("street").agg(F.count(F.lit(1)).alias("count_estimate"))
    with_total = counts.withColumn("n", F.sum("count_estimate").over(Window.partitionBy()))
    return with_total.where(F.col("count_estimate") >= F.lit(share) * F.col("n")).select("street", "count_estimate")


# ---------------------------------------------------------------------------------------
def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per label in each modelling frame, with shares."""
    feed = read_feed(spark, data_dir)
    frames = []
    for target in ("severity", "crime_type"):
        frames.append(
            model_frame(feed, target)
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(target).alias("target"), "label", "records")
        )
    out = frames[0].unionByName(frames[1])
    return out.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("target")))


SEVERITY_FRAME_SQL = f"""
SELECT lat, lon, district, CAST(TRY_CAST(trim(reporting_area) AS INTEGER) AS INTEGER) AS reporting_area,
       street, year, month, day_of_week, hour, offense_code_group, ucr_part AS label
FROM ({RECORDS_SQL}) r
WHERE {GEO_SQL} AND ucr_part IN ('Part One', 'Part Two', 'Part Three')
  AND TRY_CAST(trim(reporting_area) AS INTEGER) IS NOT NULL
  AND district IS NOT NULL AND street IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND day_of_week IS NOT NULL AND hour IS NOT NULL AND offense_code_group IS NOT NULL
"""


def _crime_type_frame_sql(extra_cols: str = "") -> str:
    return f"""
SELECT {extra_cols} lat, lon, district, CAST(TRY_CAST(trim(reporting_area) AS INTEGER) AS INTEGER) AS reporting_area,
       street, year, month, day_of_week, hour, label
FROM (SELECT *, {CRIME_TYPE_CASE_SQL} AS label FROM ({RECORDS_SQL}) r0) r
WHERE {GEO_SQL} AND label IS NOT NULL
  AND TRY_CAST(trim(reporting_area) AS INTEGER) IS NOT NULL
  AND district IS NOT NULL AND street IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND day_of_week IS NOT NULL AND hour IS NOT NULL
"""


CRIME_TYPE_FRAME_SQL = _crime_type_frame_sql()

CLASS_COUNTS_SQL = f"""
WITH s AS (SELECT 'severity' AS target, label, CAST(count(*) AS BIGINT) AS records FROM ({SEVERITY_FRAME_SQL}) GROUP BY label),
c AS (SELECT 'crime_type' AS target, label, CAST(count(*) AS BIGINT) AS records FROM ({CRIME_TYPE_FRAME_SQL}) GROUP BY label),
u AS (SELECT * FROM s UNION ALL SELECT * FROM c)
SELECT target, label, records, records / sum(records) OVER (PARTITION BY target) AS share FROM u
"""


# ---------------------------------------------------------------------------------------
CORRELATED = [
    "lat",
    "lon",
    "reporting_area",
    "year",
    "month",
    "hour",
    "district",
    "street",
    "day_of_week",
    "offense_code_group",
    "label",
]
_TEXT = ["district", "street", "day_of_week", "offense_code_group", "label"]


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of encoded severity features and label."""
    frame = model_frame(read_feed(spark, data_dir), "severity")
    dictionary = ordinal_dictionary(frame, _TEXT)
    coded = apply_ordinal(frame, dictionary, _TEXT, unseen="null")
    coded = coded.select(*[F.col(c).cast("double").alias(c) for c in CORRELATED])
    aggs = [F.stddev_pop(c).alias(f"sd_{c}") for c in CORRELATED]
    for i, a in enumerate(CORRELATED):
        for b in CORRELATED[i + 1 :]:
            aggs.append(F.corr(a, b).alias(f"c_{a}__{b}"))
    wide = coded.agg(*aggs)
    rows = []
    for a in CORRELATED:
        for b in CORRELATED:
            constant = (F.col(f"sd_{a}") == 0) | (F.col(f"sd_{b}") == 0) | F.col(f"sd_{a}").isNull()
            if a == b:
                value = F.lit(1.0)
            else:
                x, y = sorted([a, b], key=CORRELATED.index)
                value = F.col(f"c_{x}__{y}")
            rows.append(
                F.struct(
                    F.lit(a).alias("column_a"),
                    F.lit(b).alias("column_b"),
                    F.when(~constant, value).cast("double").alias("corr"),
                )
            )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------------------------------
# DuckDB statements of the remaining profiles.
def _numeric_sql(field) -> str:
    name, kind = field.name, field.dataType
    if isinstance(kind, T.IntegerType):
        return f"count({name})"
    if isinstance(kind, T.DoubleType):
        return (
            f"count(*) FILTER (WHERE {name} IS NOT NULL AND NOT isnan({name}) "
            f"AND {name} > -2147483649.0 AND {name} < 2147483648.0)"
        )
    if isinstance(kind, T.StringType):
        t = f"regexp_replace({name}, '^\\s+|\\s+$', '', 'g')"
        ip = f"regexp_extract({t}, '^[+-]?[0-9]*', 0)"
        return (
            f"count(*) FILTER (WHERE regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"AND (regexp_full_match({ip}, '[+-]?') OR TRY_CAST({ip} AS INTEGER) IS NOT NULL))"
        )
    return "0"


def _numeric_profile_sql() -> str:
    parts = []
    for f in FEED_SCHEMA.fields:
        parts.append(
            f"SELECT '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS total, "
            f"CAST({_numeric_sql(f)} AS BIGINT) AS numeric FROM incident_reports"
        )
    return (
        "SELECT column_name, total, numeric, total - numeric AS non_numeric, numeric = total AS all_numeric FROM ("
        + " UNION ALL ".join(parts)
        + ")"
    )


NUMERIC_PROFILE_SQL = _numeric_profile_sql()


def _report_versions_sql() -> str:
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END > 1 THEN '{c}' END"
        for c in sorted(VERSIONED)
    )
    return f"""
WITH d AS (SELECT DISTINCT * FROM incident_reports)
SELECT incident_number, offense_code, CAST(count(*) AS BIGINT) AS versions, min(extract_ts) AS first_ts,
       max(extract_ts) AS last_ts, list_filter([{flags}], lambda x: x IS NOT NULL) AS changed
FROM d GROUP BY incident_number, offense_code HAVING count(*) >= 2
"""


REPORT_VERSIONS_SQL = _report_versions_sql()

HEAVY_STREETS_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT street, count(*) AS n FROM r WHERE street IS NOT NULL GROUP BY street)
SELECT street, CAST(n AS BIGINT) AS count_estimate FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""


def _feature_correlation_sql() -> str:
    coded = ", ".join(
        f"CAST(dense_rank() OVER (ORDER BY {c} COLLATE \"C\") - 1 AS DOUBLE) AS {c}" if c in _TEXT else f"CAST({c} AS DOUBLE) AS {c}"
        for c in CORRELATED
    )
    parts = []
    for a in CORRELATED:
        for b in CORRELATED:
            value = "1.0" if a == b else f"corr({a}, {b})"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
                f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN {value} END AS corr FROM e"
            )
    return f"WITH e AS (SELECT {coded} FROM ({SEVERITY_FRAME_SQL})) " + " UNION ALL ".join(parts)


FEATURE_CORRELATION_SQL = _feature_correlation_sql()
