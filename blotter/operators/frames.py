"""Cleaning steps and the modelling frames built from the incident feed.

The pipeline is: distinct records over the 17 report columns (delivery metadata ignored),
then the city-bounds filter, the label rule of the target, the reporting-area rule and the
completeness rule. Which filters run depends on the chosen features: the bounds filter
only when a coordinate is a feature, the area rule only when the reporting area is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import labels, temporal
from blotter.schema import FEATURE_SETS, REPORT_COLUMNS

LAT_MIN = 42.0
LON_MAX = -70.0

TARGETS = ("severity", "crime_type", "severity_band")

DERIVED_TIME = {
    "day": lambda: temporal.day_flag(),
    "night": lambda: temporal.night_flag(),
    "season": lambda: temporal.season(),
    "day_slot": lambda: temporal.day_slot(),
}


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per distinct report: equal in all 17 report columns, delivery metadata
    ignored. The aggregation is partial, so repeated copies collapse before the shuffle."""
    return feed.select(*REPORT_COLUMNS).distinct()


def in_bounds(lat: str = "lat", lon: str = "lon", lat_min: float = LAT_MIN, lon_max: float = LON_MAX) -> Column:
    """Inside the city bounds: lat > lat_min and lon < lon_max, neither null nor NaN."""
    la, lo = F.col(lat), F.col(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & ~F.isnan(la)
        & ~F.isnan(lo)
        & (la > F.lit(lat_min))
        & (lo < F.lit(lon_max))
    )


def area_number(col: str = "reporting_area") -> Column:
    """The reporting area as an int: trimmed text that is a whole number fitting int."""
    return F.col(col).try_cast("int")


def target_label(target: str) -> Column:
    if target == "severity":
        return F.when(F.col("ucr_part").isin(*labels.SEVERITY_PARTS), F.col("ucr_part"))
    if target == "crime_type":
        return labels.crime_type("offense_code")
    if target == "severity_band":
        return F.when(
            F.col("ucr_part").isNotNull() & (F.col("ucr_part") != F.lit("Other")),
            labels.severity_band("offense_code"),
        )
    raise ValueError(f"unknown target {target!r}; expected one of {TARGETS}")


def frame_features(target: str, feature_set: str | list[str] = "all", offense_group: bool = True) -> list[str]:
    """The features of a frame. Severity frames add the offense group unless told otherwise."""
    if isinstance(feature_set, str):
        if feature_set not in FEATURE_SETS:
            raise ValueError(f"unknown feature set {feature_set!r}")
        features = list(FEATURE_SETS[feature_set])
    else:
        features = list(feature_set)
    if target == "severity" and offense_group and "offense_code_group" not in features:
        features.append("offense_code_group")
    return features


def model_frame(
    feed: DataFrame,
    target: str,
    feature_set: str | list[str] = "all",
    keep_ids: bool = False,
    geo_rule: bool | None = None,
    area_rule: bool | None = None,
    offense_group: bool = True,
) -> DataFrame:
    """The cleaned modelling frame of ``target`` over the given features plus ``label``.

    With ``keep_ids`` each row also carries ``incident_number`` and ``offense_code`` (and
    ``record_key``, a 128-bit hash of the whole record that identifies it uniquely).
    """
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; expected one of {TARGETS}")
    features = frame_features(target, feature_set, offense_group)
    records = distinct_records(feed)
    if geo_rule is None:
        geo_rule = "lat" in features or "lon" in features
    if area_rule is None:
        area_rule = "reporting_area" in features
    df = records
    if keep_ids:  # before any column is rewritten, so that different records keep different keys
        df = df.withColumn("record_key", record_key(REPORT_COLUMNS))
    if geo_rule:
        df = df.where(in_bounds())
    df = df.withColumn("label", target_label(target)).where(F.col("label").isNotNull())
    if area_rule:
        df = df.withColumn("reporting_area", area_number()).where(F.col("reporting_area").isNotNull())
    for name in features:
        if name in DERIVED_TIME:
            df = df.withColumn(name, DERIVED_TIME[name]())
    df = df.na.drop(subset=features)
    out = features + ["label"]
    if keep_ids:
        out = ["incident_number", "offense_code", "record_key"] + out
    return df.select(*out)


def record_key(columns) -> Column:
    """A 128-bit key of a record: two independent 64-bit hashes of all its columns."""
    cols = [F.col(c) for c in columns]
    return F.struct(
        F.xxhash64(F.lit("blotter-a"), *cols).alias("k1"),
        F.xxhash64(F.lit("blotter-b"), *cols).alias("k2"),
    )


def severity_frame(feed: DataFrame, keep_ids: bool = False) -> DataFrame:
    return model_frame(feed, "severity", "all", keep_ids=keep_ids)


def crime_type_frame(feed: DataFrame, keep_ids: bool = False) -> DataFrame:
    return model_frame(feed, "crime_type", "all", keep_ids=keep_ids)


# Codes that carry a crime type, as the funnel's label step keeps them.
def _crime_type_known() -> Column:
    return labels.crime_type("offense_code").isNotNull()


def cleaning_funnel(feed: DataFrame) -> DataFrame:
    """Rows left after each cumulative cleaning step of both modelling frames.

    One aggregation groups the feed into distinct records with their copy counts (partial
    aggregation collapses copies map-side); a second, global one counts every step.
    """
    records = feed.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    geo = in_bounds()
    area = area_number().isNotNull()
    base = ["lat", "lon", "district", "reporting_area", "street", "year", "month", "day_of_week", "hour"]
    complete = F.lit(True)
    for c in base:
        complete = complete & F.col(c).isNotNull()
    sev_label = F.col("ucr_part").isin(*labels.SEVERITY_PARTS)
    ct_label = _crime_type_known()
    sev_complete = complete & F.col("offense_code_group").isNotNull()

    def counts(label, complete_rule):
        steps = [geo, geo & label, geo & label & area, geo & label & area & complete_rule]
        return [F.count_if(s) for s in steps]

    wide = records.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[c.alias(f"sev{i}") for i, c in enumerate(counts(sev_label, sev_complete))],
        *[c.alias(f"ct{i}") for i, c in enumerate(counts(ct_label, complete))],
    )
    names = ["raw", "distinct", "geo", "label", "area", "complete"]
    rows = []
    for target, prefix in (("severity", "sev"), ("crime_type", "ct")):
        cols = ["raw_rows", "distinct_rows"] + [f"{prefix}{i}" for i in range(4)]
        for step, (name, col) in enumerate(zip(names, cols), start=1):
            rows.append(
                F.struct(
                    F.lit(target).alias("target"),
                    F.lit(step).alias("step"),
                    F.lit(name).alias("step_name"),
                    F.col(col).cast("long").alias("rows"),
                )
            )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
