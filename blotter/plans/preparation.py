"""Encodings and splits of the modelling frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import encoding, splitting
from blotter.operators import frames as fr
from blotter.plans.profiling import SEVERITY_FRAME_SQL, _crime_type_frame_sql
from blotter.sources.tables import read_feed

DICTIONARY_COLUMNS = ["district", "street", "day_of_week", "offense_code_group", "label"]


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes of the severity frame's categorical columns (ascending text order)."""
    frame = fr.severity_frame(read_feed(spark, data_dir))
    return encoding.ordinal_dictionary(frame, DICTIONARY_COLUMNS)


def _long_sql(columns, frame_sql):
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM ({frame_sql})" for c in columns
    )


CATEGORY_DICTIONARY_SQL = f"""
WITH l AS ({_long_sql(DICTIONARY_COLUMNS, SEVERITY_FRAME_SQL)}),
c AS (SELECT column_name, value, count(*) AS records FROM l GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code,
       CAST(records AS BIGINT) AS records
FROM c
"""


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """District, weekday and label coded by falling frequency in the severity frame."""
    frame = fr.severity_frame(read_feed(spark, data_dir))
    return encoding.frequency_dictionary(frame, ["district", "day_of_week", "label"])


FREQUENCY_INDEX_SQL = f"""
WITH l AS ({_long_sql(["district", "day_of_week", "label"], SEVERITY_FRAME_SQL)}),
c AS (SELECT column_name, value, count(*) AS records FROM l GROUP BY ALL)
SELECT column_name, value, CAST(records AS BIGINT) AS records,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY records DESC, value COLLATE "C") - 1 AS INTEGER) AS index
FROM c
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vectors of district and weekday for every severity-frame row."""
    frame = fr.severity_frame(read_feed(spark, data_dir)).select("district", "day_of_week", "label")
    dictionary = encoding.ordinal_dictionary(frame, ["district", "day_of_week"])
    sizes = encoding.dictionary_sizes(dictionary)
    out = encoding.one_hot(frame, "district", dictionary, "district_vec", size=sizes.get("district", 0))
    out = encoding.one_hot(out, "day_of_week", dictionary, "weekday_vec", size=sizes.get("day_of_week", 0))
    return out.select("district", "day_of_week", "district_vec", "weekday_vec", "label")


def crime_type_frame_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.crime_type_frame(read_feed(spark, data_dir), keep_ids=True)


def exact_split(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.1) -> DataFrame:
    """Train/test split of the crime-type frame with an exact, seeded test count."""
    frame = crime_type_frame_with_ids(spark, data_dir)
    return splitting.exact_split(frame, seed, test_share).select("incident_number", "offense_code", "label", "split")


def _draw_sql(seed=42):
    return (
        f"CAST(('0x' || substr(md5('{seed}:' || incident_number || ':' || "
        "coalesce(CAST(offense_code AS VARCHAR), '')), 1, 8)) AS BIGINT)"
    )


CRIME_TYPE_IDS_SQL = _crime_type_frame_sql("incident_number, offense_code,")

EXACT_SPLIT_SQL = f"""
WITH f AS ({CRIME_TYPE_IDS_SQL}),
d AS (SELECT *, {_draw_sql()} AS draw FROM f),
r AS (SELECT *, row_number() OVER (ORDER BY draw, incident_number COLLATE "C", label COLLATE "C") AS pos,
             count(*) OVER () AS n FROM d)
SELECT incident_number, offense_code, label, CASE WHEN pos <= ceil(n * 0.1) THEN 'test' ELSE 'train' END AS split
FROM r
"""


def stratified_folds(spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Five folds of the crime-type frame with every class spread evenly."""
    frame = crime_type_frame_with_ids(spark, data_dir)
    return splitting.stratified_folds(frame, n_folds, seed).select("incident_number", "offense_code", "label", "fold")


STRATIFIED_FOLDS_SQL = f"""
WITH f AS ({CRIME_TYPE_IDS_SQL}),
d AS (SELECT *, {_draw_sql()} AS draw FROM f)
SELECT incident_number, offense_code, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY draw, incident_number COLLATE "C") - 1) % 5 AS INTEGER) AS fold
FROM d
"""


ONE_HOT_ENCODE_SQL = f"""
WITH f AS ({SEVERITY_FRAME_SQL}),
dd AS (SELECT district AS v, row_number() OVER (ORDER BY district COLLATE "C") - 1 AS code
       FROM (SELECT DISTINCT district FROM f)),
dw AS (SELECT day_of_week AS v, row_number() OVER (ORDER BY day_of_week COLLATE "C") - 1 AS code
       FROM (SELECT DISTINCT day_of_week FROM f)),
nd AS (SELECT count(*) AS n FROM dd), nw AS (SELECT count(*) AS n FROM dw)
SELECT f.district, f.day_of_week,
       list_transform(range((SELECT n FROM nd)), lambda i: CASE WHEN i = dd.code THEN 1.0 ELSE 0.0 END) AS district_vec,
       list_transform(range((SELECT n FROM nw)), lambda i: CASE WHEN i = dw.code THEN 1.0 ELSE 0.0 END) AS weekday_vec,
       f.label
FROM f JOIN dd ON f.district = dd.v JOIN dw ON f.day_of_week = dw.v
"""
