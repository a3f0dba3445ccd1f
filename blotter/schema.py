"""Declared schemas and column groups of the incident feed and its companion tables."""

from pyspark.sql import types as T

# The 17 columns of an incident report as the city's feed publishes it.
REPORT_COLUMNS = [
    "incident_number",
    "offense_code",
    "offense_code_group",
    "offense_description",
    "district",
    "reporting_area",
    "shooting",
    "occurred_on_date",
    "year",
    "month",
    "day_of_week",
    "hour",
    "ucr_part",
    "street",
    "lat",
    "lon",
    "location",
]

# Delivery metadata added by the feed: when a row was published and in which extract file.
DELIVERY_COLUMNS = ["extract_ts", "source_file"]

FEED_COLUMNS = REPORT_COLUMNS + DELIVERY_COLUMNS

_TYPES = {
    "offense_code": T.IntegerType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "hour": T.IntegerType(),
    "lat": T.DoubleType(),
    "lon": T.DoubleType(),
    "extract_ts": T.TimestampType(),
}

FEED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in FEED_COLUMNS]
)

OFFENSE_CODES_SCHEMA = T.StructType(
    [T.StructField("code", T.IntegerType(), True), T.StructField("name", T.StringType(), True)]
)

OFFENSE_TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("range_lo", T.IntegerType(), True),
        T.StructField("range_hi", T.IntegerType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("crime_group", T.StringType(), True),
        T.StructField("criminal", T.BooleanType(), True),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("target", T.StringType(), True),
        T.StructField("feature_set", T.StringType(), True),
        T.StructField("class_names", T.ArrayType(T.StringType()), True),
        T.StructField("params", T.StringType(), True),
        T.StructField("trained_at", T.TimestampType(), True),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("incident_number", T.StringType(), True),
        T.StructField("offense_code", T.IntegerType(), True),
        T.StructField("split", T.StringType(), True),
        T.StructField("label", T.IntegerType(), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("probability", T.ArrayType(T.DoubleType()), True),
    ]
)

TABLE_SCHEMAS = {
    "incident_reports": FEED_SCHEMA,
    "offense_codes": OFFENSE_CODES_SCHEMA,
    "offense_taxonomy": OFFENSE_TAXONOMY_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}

# Feature sets of the modelling frames. "all" is place plus time; severity models add the
# offense group on top of it.
FEATURE_SETS = {
    "coords": ["lat", "lon"],
    "address": ["district", "reporting_area", "street"],
    "time": ["year", "month", "day_of_week", "hour"],
    "time_derived": ["year", "month", "day_of_week", "hour", "day", "night", "season", "day_slot"],
    "coords_time": ["lat", "lon", "year", "month", "day_of_week", "hour"],
    "address_time": ["district", "reporting_area", "street", "year", "month", "day_of_week", "hour"],
    "all": [
        "lat",
        "lon",
        "district",
        "reporting_area",
        "street",
        "year",
        "month",
        "day_of_week",
        "hour",
    ],
}

FEATURE_SET_ORDER = ["coords", "address", "time", "time_derived", "coords_time", "address_time", "all"]

STRING_FEATURES = {"district", "street", "day_of_week", "offense_code_group"}
