"""Filling gaps of the feed from other records of the same code or street."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.labels import SEVERITY_PARTS
from blotter.operators.frames import distinct_records, in_bounds
from blotter.operators.lookup import broadcast_if_small
from blotter.operators.metrics import most_common_label
from blotter.plans.explore import GEO_SQL, RECORDS_SQL
from blotter.schema import REPORT_COLUMNS
from blotter.session import cut_lineage
from blotter.sources.tables import read_feed


def _commonest(records: DataFrame, column: str, name: str) -> DataFrame:
    """(code, name): the commonest value of a column among the records of each offense code."""
    counts = records.where(F.col(column).isNotNull() & F.col("offense_code").isNotNull())
    counts = counts.groupBy(F.col("offense_code").alias("code"), F.col(column).alias(name)).agg(F.count("*").alias("n"))
    return broadcast_if_small(most_common_label(counts, ["code"], name, "n").select("code", name))


def fill_gaps(records: DataFrame) -> DataFrame:
    """Fill missing severity parts, offense groups and coordinates of distinct records.

    Parts and groups come from the commonest one of the same offense code, coordinates that
    are missing or outside the city from the median of the same district and street. Three
    flags tell what was filled in; without such records the value is null.
    """
    finite = (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))
    usable = F.coalesce(in_bounds() & finite, F.lit(False))
    parts = _commonest(records.where(F.col("ucr_part").isin(*SEVERITY_PARTS)), "ucr_part", "new_part")
    groups = _commonest(records, "offense_code_group", "new_group")
    places = records.where(usable & F.col("district").isNotNull() & F.col("street").isNotNull())
    places = places.groupBy("district", "street").agg(F.median("lat").alias("new_lat"), F.median("lon").alias("new_lon"))
    rows = records.withColumn("usable", usable)
    rows = rows.join(parts, rows["offense_code"] == parts["code"], "left").drop("code")
    rows = rows.join(groups, rows["offense_code"] == groups["code"], "left").drop("code")
    rows = rows.join(broadcast_if_small(places), ["district", "street"], "left")
    filled = {
        "ucr_part": F.coalesce("ucr_part", "new_part"),
        "offense_code_group": F.coalesce("offense_code_group", "new_group"),
        "lat": F.when(F.col("usable"), F.col("lat")).otherwise(F.col("new_lat")),
        "lon": F.when(F.col("usable"), F.col("lon")).otherwise(F.col("new_lon")),
    }
    return rows.select(
        *[filled[c].alias(c) if c in filled else F.col(c) for c in REPORT_COLUMNS],
        (F.col("ucr_part").isNull() & F.col("new_part").isNotNull()).alias("part_filled"),
        (F.col("offense_code_group").isNull() & F.col("new_group").isNotNull()).alias("group_filled"),
        (~F.col("usable") & F.col("new_lat").isNotNull()).alias("place_filled"),
    )


def incident_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct records with their gaps filled, so that recent years can be modelled too."""
    return fill_gaps(cut_lineage(distinct_records(read_feed(spark, data_dir)), "records"))


def _commonest_sql(column: str, where: str) -> str:
    return f"""(SELECT offense_code AS code, {column} AS value FROM r WHERE offense_code IS NOT NULL AND {where}
      GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY offense_code ORDER BY count(*) DESC, {column} COLLATE "C") = 1)"""


INCIDENT_GAP_FILL_SQL = f"""
WITH r0 AS ({RECORDS_SQL}),
r AS (SELECT *, coalesce({GEO_SQL} AND isfinite(lat) AND isfinite(lon), false) AS usable FROM r0),
p AS {_commonest_sql("ucr_part", "ucr_part IN ('Part One', 'Part Two', 'Part Three')")},
g AS {_commonest_sql("offense_code_group", "offense_code_group IS NOT NULL")},
m AS (SELECT district AS d, street AS s, median(lat) AS la, median(lon) AS lo FROM r
      WHERE usable AND district IS NOT NULL AND street IS NOT NULL GROUP BY ALL)
SELECT r.* EXCLUDE (usable) REPLACE (coalesce(ucr_part, p.value) AS ucr_part, coalesce(offense_code_group, g.value) AS offense_code_group,
         CASE WHEN usable THEN lat ELSE la END AS lat, CASE WHEN usable THEN lon ELSE lo END AS lon),
       ucr_part IS NULL AND p.value IS NOT NULL AS part_filled,
       offense_code_group IS NULL AND g.value IS NOT NULL AS group_filled,
       NOT usable AND la IS NOT NULL AS place_filled
FROM r LEFT JOIN p ON p.code = offense_code LEFT JOIN g ON g.code = offense_code LEFT JOIN m ON d = district AND s = street
"""
