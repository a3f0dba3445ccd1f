"""Modelling frames, labels and derived features, as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import labels, temporal
from blotter.operators import frames as fr
from blotter.operators.lookup import broadcast_if_small, code_categories
from blotter.plans.explore import DAYLIGHT_SQL, RECORDS_SQL
from blotter.plans.profiling import CRIME_TYPE_FRAME_SQL, SEVERITY_FRAME_SQL
from blotter.session import scratch_path
from blotter.sources.tables import read_feed, read_table
from blotter.sources.writers import write_csv_report


def severity_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine place and time features plus offense group, labelled by severity part."""
    return fr.severity_frame(read_feed(spark, data_dir))


SEVERITY_MODEL_FRAME_SQL = SEVERITY_FRAME_SQL


def crime_type_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine place and time features labelled with one of six crime types."""
    return fr.crime_type_frame(read_feed(spark, data_dir))


CRIME_TYPE_MODEL_FRAME_SQL = CRIME_TYPE_FRAME_SQL


def severity_subset_frame(spark: SparkSession, data_dir: str, parts=("Part One", "Part Two")) -> DataFrame:
    """The severity frame restricted to chosen parts, for a two-class study."""
    return severity_model_frame(spark, data_dir).where(F.col("label").isin(*parts))


SEVERITY_SUBSET_FRAME_SQL = f"SELECT * FROM ({SEVERITY_FRAME_SQL}) WHERE label IN ('Part One', 'Part Two')"


def year_slice_frame(spark: SparkSession, data_dir: str, y: int = 2019) -> DataFrame:
    """The crime-type frame of one year, for a single-year study."""
    return crime_type_model_frame(spark, data_dir).where(F.col("year") == F.lit(y))


YEAR_SLICE_FRAME_SQL = f"SELECT * FROM ({CRIME_TYPE_FRAME_SQL}) WHERE year = 2019"


def transactions(feed: DataFrame) -> DataFrame:
    """The unencoded severity frame with month and four-hour-slot tokens."""
    return fr.severity_frame(feed).withColumn("month_token", temporal.month_token()).withColumn(
        "slot_token", temporal.slot_token()
    )


def transactions_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the categorical transaction table as CSV with a header to a new folder and
    return the rows read back."""
    target = target or scratch_path(spark, "transactions-csv")
    return write_csv_report(transactions(read_feed(spark, data_dir)), target)


TRANSACTIONS_EXPORT_SQL = f"""
SELECT *, ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'][month] AS month_token,
       't' || CAST(CAST(floor(hour / 4) + 1 AS INTEGER) AS VARCHAR) AS slot_token
FROM ({SEVERITY_FRAME_SQL})
"""


def label_severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe, Major or Minor from offense-code bands, for records with a known part."""
    recs = fr.distinct_records(read_feed(spark, data_dir))
    return (
        recs.withColumn("band", fr.target_label("severity_band"))
        .where(F.col("band").isNotNull())
        .select("incident_number", "offense_code", "ucr_part", "band")
    )


LABEL_SEVERITY_BAND_SQL = f"""
SELECT incident_number, offense_code, ucr_part,
       CASE WHEN offense_code >= 100 AND offense_code < 800 THEN 'Severe'
            WHEN offense_code >= 800 AND offense_code < 3000 THEN 'Major'
            WHEN offense_code >= 3000 AND offense_code < 3626 THEN 'Minor' END AS band
FROM ({RECORDS_SQL}) r
WHERE ucr_part IS NOT NULL AND ucr_part <> 'Other' AND offense_code >= 100 AND offense_code < 3626
"""


def label_fine_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fine taxonomy category of each record's code (criminal ranges only; a single
    code listed inside a wider range takes its own row)."""
    recs = fr.distinct_records(read_feed(spark, data_dir)).where(F.col("offense_code").isNotNull())
    codes = recs.select("offense_code").distinct()
    cats = code_categories(codes, read_table(spark, data_dir, "offense_taxonomy"), criminal_only=True)
    return recs.join(broadcast_if_small(cats.select("offense_code", "category")), "offense_code").select(
        "incident_number", "offense_code", "category"
    )


LABEL_FINE_CATEGORY_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT DISTINCT offense_code FROM r WHERE offense_code IS NOT NULL),
m AS (SELECT c.offense_code, t.category,
             row_number() OVER (PARTITION BY c.offense_code ORDER BY t.range_hi - t.range_lo, t.range_lo) AS rn
      FROM c JOIN offense_taxonomy t ON c.offense_code >= t.range_lo AND c.offense_code < t.range_hi
      WHERE t.criminal)
SELECT r.incident_number, r.offense_code, m.category FROM r JOIN m ON r.offense_code = m.offense_code AND m.rn = 1
"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and night flags, season and four-hour slot of every distinct report."""
    recs = fr.distinct_records(read_feed(spark, data_dir))
    return recs.select(
        "incident_number",
        "offense_code",
        "month",
        "hour",
        temporal.day_flag().alias("day"),
        temporal.night_flag().alias("night"),
        temporal.season().alias("season"),
        temporal.day_slot().alias("day_slot"),
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step of both modelling frames."""
    return fr.cleaning_funnel(read_feed(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH raw AS (SELECT count(*) AS n FROM incident_reports),
r AS ({RECORDS_SQL}),
f AS (SELECT r.*, (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat > 42 AND lon < -70) AS geo,
             ucr_part IN ('Part One', 'Part Two', 'Part Three') AS sev,
             coalesce((offense_code >= 100 AND offense_code < 200) OR (offense_code >= 300 AND offense_code < 1700)
               OR (offense_code >= 1800 AND offense_code < 1900) OR (offense_code >= 2000 AND offense_code < 2300)
               OR (offense_code >= 2500 AND offense_code < 2700) OR (offense_code >= 2900 AND offense_code < 3000)
               OR offense_code = 3625, false) AS ct,
             TRY_CAST(trim(reporting_area) AS INTEGER) IS NOT NULL AS area,
             (district IS NOT NULL AND street IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
              AND day_of_week IS NOT NULL AND hour IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL) AS comp
      FROM r)
SELECT 'severity' AS target, 1 AS step, 'raw' AS step_name, CAST(n AS BIGINT) AS rows FROM raw
UNION ALL SELECT 'severity', 2, 'distinct', CAST(count(*) AS BIGINT) FROM f
UNION ALL SELECT 'severity', 3, 'geo', CAST(count(*) FILTER (WHERE geo) AS BIGINT) FROM f
UNION ALL SELECT 'severity', 4, 'label', CAST(count(*) FILTER (WHERE geo AND sev) AS BIGINT) FROM f
UNION ALL SELECT 'severity', 5, 'area', CAST(count(*) FILTER (WHERE geo AND sev AND area) AS BIGINT) FROM f
UNION ALL SELECT 'severity', 6, 'complete', CAST(count(*) FILTER (WHERE geo AND sev AND area AND comp AND offense_code_group IS NOT NULL) AS BIGINT) FROM f
UNION ALL SELECT 'crime_type', 1, 'raw', CAST(n AS BIGINT) FROM raw
UNION ALL SELECT 'crime_type', 2, 'distinct', CAST(count(*) AS BIGINT) FROM f
UNION ALL SELECT 'crime_type', 3, 'geo', CAST(count(*) FILTER (WHERE geo) AS BIGINT) FROM f
UNION ALL SELECT 'crime_type', 4, 'label', CAST(count(*) FILTER (WHERE geo AND ct) AS BIGINT) FROM f
UNION ALL SELECT 'crime_type', 5, 'area', CAST(count(*) FILTER (WHERE geo AND ct AND area) AS BIGINT) FROM f
UNION ALL SELECT 'crime_type', 6, 'complete', CAST(count(*) FILTER (WHERE geo AND ct AND area AND comp) AS BIGINT) FROM f
"""

TIME_FEATURES_SQL = f"""
SELECT incident_number, offense_code, month, hour,
       CASE WHEN month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 THEN CAST({DAYLIGHT_SQL} AS INTEGER) END AS day,
       CASE WHEN month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 THEN 1 - CAST({DAYLIGHT_SQL} AS INTEGER) END AS night,
       CAST(CASE WHEN month BETWEEN 3 AND 5 THEN 0 WHEN month BETWEEN 6 AND 8 THEN 1
            WHEN month BETWEEN 9 AND 10 THEN 2 WHEN month IN (11, 12, 1, 2) THEN 3 END AS INTEGER) AS season,
       CASE WHEN hour BETWEEN 0 AND 23 THEN CAST(floor(hour / 4) + 1 AS INTEGER) END AS day_slot
FROM ({RECORDS_SQL}) r
"""

