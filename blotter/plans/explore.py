"""Exploratory reports: where and when incidents happen.

All reports count distinct records (equal in the 17 report columns) so that rows
delivered twice or republished with only new delivery metadata count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions import labels, temporal
from blotter.operators.frames import distinct_records, in_bounds
from blotter.operators.lookup import code_categories
from blotter.session import scratch_path
from blotter.sources.tables import read_feed, read_table
from blotter.sources.writers import write_csv_report

# DuckDB form of the record set shared by the reports below.
RECORDS_SQL = """
SELECT DISTINCT incident_number, offense_code, offense_code_group, offense_description,
       district, reporting_area, shooting, occurred_on_date, year, month, day_of_week, hour,
       ucr_part, street, lat, lon, location
FROM incident_reports
"""

CRIME_TYPE_CASE_SQL = """
CASE WHEN offense_code >= 100 AND offense_code < 200 THEN 'Murder'
     WHEN offense_code >= 300 AND offense_code < 400 THEN 'TheftFraud'
     WHEN offense_code >= 500 AND offense_code < 800 THEN 'TheftFraud'
     WHEN offense_code >= 1000 AND offense_code < 1400 THEN 'TheftFraud'
     WHEN offense_code >= 400 AND offense_code < 500 THEN 'Assault'
     WHEN offense_code >= 800 AND offense_code < 900 THEN 'Assault'
     WHEN offense_code >= 1600 AND offense_code < 1700 THEN 'Assault'
     WHEN offense_code >= 2000 AND offense_code < 2100 THEN 'Assault'
     WHEN offense_code = 3625 THEN 'Assault'
     WHEN offense_code >= 900 AND offense_code < 1000 THEN 'Vandalism'
     WHEN offense_code >= 1400 AND offense_code < 1500 THEN 'Vandalism'
     WHEN offense_code >= 2500 AND offense_code < 2600 THEN 'Kidnapping'
     WHEN offense_code >= 1500 AND offense_code < 1600 THEN 'Violation'
     WHEN offense_code >= 1800 AND offense_code < 1900 THEN 'Violation'
     WHEN offense_code >= 2100 AND offense_code < 2300 THEN 'Violation'
     WHEN offense_code >= 2600 AND offense_code < 2700 THEN 'Violation'
     WHEN offense_code >= 2900 AND offense_code < 3000 THEN 'Violation'
END"""

GEO_SQL = "lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat > 42 AND lon < -70"

SEASON_SQL = """CASE WHEN month BETWEEN 3 AND 5 THEN 0 WHEN month BETWEEN 6 AND 8 THEN 1
     WHEN month BETWEEN 9 AND 10 THEN 2 WHEN month IN (11, 12, 1, 2) THEN 3 END"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_feed(spark, data_dir))


def _share(count_col: str, *partition) -> F.Column:
    """count / total over the (small, aggregated) partition."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition))


# ---------------------------------------------------------------------------------------
def district_crime_type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which districts have the most incidents of each crime type."""
    recs = (
        _records(spark, data_dir)
        .where(in_bounds() & F.col("district").isNotNull())
        .withColumn("crime_type", labels.crime_type())
        .where(F.col("crime_type").isNotNull())
    )
    counts = recs.groupBy("crime_type", "district").agg(F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy("crime_type").orderBy(F.desc("incidents"))
    return counts.withColumn("district_rank", F.dense_rank().over(w).cast("int"))


DISTRICT_CRIME_TYPE_RANKING_SQL = f"""
WITH r AS ({RECORDS_SQL}),
t AS (SELECT district, {CRIME_TYPE_CASE_SQL} AS crime_type FROM r
      WHERE {GEO_SQL} AND district IS NOT NULL),
c AS (SELECT crime_type, district, CAST(count(*) AS BIGINT) AS incidents FROM t
      WHERE crime_type IS NOT NULL GROUP BY 1, 2)
SELECT crime_type, district, incidents,
       CAST(dense_rank() OVER (PARTITION BY crime_type ORDER BY incidents DESC) AS INTEGER) AS district_rank
FROM c
"""


# ---------------------------------------------------------------------------------------
def district_ranking_frame(feed: DataFrame) -> DataFrame:
    counts = (
        distinct_records(feed)
        .where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    return counts.select(
        "district",
        "incidents",
        (F.col("incidents") / F.sum("incidents").over(Window.partitionBy())).alias("share"),
        F.dense_rank().over(Window.orderBy(F.desc("incidents"))).cast("int").alias("district_rank"),
    )


def district_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked by incident count, with each one's share of all incidents."""
    return district_ranking_frame(read_feed(spark, data_dir))


DISTRICT_RANKING_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT district, CAST(count(*) AS BIGINT) AS incidents FROM r WHERE district IS NOT NULL GROUP BY 1)
SELECT district, incidents, incidents / sum(incidents) OVER () AS share,
       CAST(dense_rank() OVER (ORDER BY incidents DESC) AS INTEGER) AS district_rank
FROM c
"""


def report_csv_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the district ranking as CSV files with a header and return the rows read back."""
    target = target or scratch_path(spark, "district-ranking-csv")
    report = district_ranking(spark, data_dir)
    # The global rank leaves the rows in one partition; write them from several tasks.
    return write_csv_report(report, target, partitions=spark.sparkContext.defaultParallelism)


REPORT_CSV_EXPORT_SQL = DISTRICT_RANKING_SQL


# ---------------------------------------------------------------------------------------
def crimes_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and their share in each season (November counts as winter)."""
    counts = (
        _records(spark, data_dir)
        .where(F.col("month").between(1, 12))
        .groupBy(temporal.season().alias("season"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    return counts.select("season", "incidents", _share("incidents").alias("share"))


CRIMES_BY_SEASON_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT {SEASON_SQL} AS season, CAST(count(*) AS BIGINT) AS incidents
      FROM r WHERE month BETWEEN 1 AND 12 GROUP BY 1)
SELECT CAST(season AS INTEGER) AS season, incidents, incidents / sum(incidents) OVER () AS share FROM c
"""


def crimes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year with the change from the year before."""
    counts = (
        _records(spark, data_dir)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("incidents").over(w))
    out = counts.withColumn("prev", prev)
    return out.select(
        "year",
        "incidents",
        (F.col("incidents") - F.col("prev")).cast("long").alias("change"),
        ((F.col("incidents") - F.col("prev")) / F.col("prev")).alias("pct_change"),
    )


CRIMES_BY_YEAR_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT year, CAST(count(*) AS BIGINT) AS incidents FROM r WHERE year IS NOT NULL GROUP BY 1)
SELECT c.year, c.incidents, CAST(c.incidents - p.incidents AS BIGINT) AS change,
       (c.incidents - p.incidents) / p.incidents AS pct_change
FROM c LEFT JOIN c p ON p.year = c.year - 1
"""


def crimes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and their share for each hour of the day."""
    counts = (
        _records(spark, data_dir)
        .where(F.col("hour").between(0, 23))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    return counts.select("hour", "incidents", _share("incidents").alias("share"))


CRIMES_BY_HOUR_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT hour, CAST(count(*) AS BIGINT) AS incidents FROM r WHERE hour BETWEEN 0 AND 23 GROUP BY 1)
SELECT hour, incidents, incidents / sum(incidents) OVER () AS share FROM c
"""


# ---------------------------------------------------------------------------------------
def hotspot_timelapse(spark: SparkSession, data_dir: str, cell_size: float = 0.005, k: int = 10) -> DataFrame:
    """The k busiest grid cells of each (year, month)."""
    s = float(cell_size)
    cells = (
        _records(spark, data_dir)
        .where(F.col("year").isNotNull() & F.col("month").isNotNull() & in_bounds())
        .select(
            "year",
            "month",
            F.floor(F.col("lat") / F.lit(s)).alias("cell_lat"),
            F.floor(F.col("lon") / F.lit(s)).alias("cell_lon"),
        )
        .groupBy("year", "month", "cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("incidents"), "cell_lat", "cell_lon")
    top = cells.withColumn("cell_rank", F.row_number().over(w)).where(F.col("cell_rank") <= k)
    return top.select(
        "year",
        "month",
        F.col("cell_rank").cast("int").alias("cell_rank"),
        F.col("cell_lat").cast("long").alias("cell_lat"),
        F.col("cell_lon").cast("long").alias("cell_lon"),
        ((F.col("cell_lat") + F.lit(0.5)) * F.lit(s)).alias("center_lat"),
        ((F.col("cell_lon") + F.lit(0.5)) * F.lit(s)).alias("center_lon"),
        "incidents",
    )


HOTSPOT_TIMELAPSE_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT year, month, CAST(floor(lat / 0.005::DOUBLE) AS BIGINT) AS cell_lat,
             CAST(floor(lon / 0.005::DOUBLE) AS BIGINT) AS cell_lon, CAST(count(*) AS BIGINT) AS incidents
      FROM r WHERE year IS NOT NULL AND month IS NOT NULL AND {GEO_SQL} GROUP BY 1, 2, 3, 4),
k AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY incidents DESC, cell_lat, cell_lon) AS rn FROM c)
SELECT year, month, CAST(rn AS INTEGER) AS cell_rank, cell_lat, cell_lon,
       (cell_lat + 0.5::DOUBLE) * 0.005::DOUBLE AS center_lat, (cell_lon + 0.5::DOUBLE) * 0.005::DOUBLE AS center_lon, incidents
FROM k WHERE rn <= 10
"""


# ---------------------------------------------------------------------------------------
def monthly_trend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts per crime type, months without incidents filled with 0, and the mean
    of each month with the two before it."""
    recs = (
        _records(spark, data_dir)
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .withColumn("crime_type", labels.crime_type())
        .where(F.col("crime_type").isNotNull())
    )
    month_index = F.col("year") * 12 + (F.col("month") - 1)
    counts = recs.groupBy("crime_type", month_index.alias("m")).agg(F.count(F.lit(1)).alias("incidents"))
    every = Window.partitionBy()
    spans = (
        counts.groupBy("crime_type")
        .agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
        .select("crime_type", F.min("lo").over(every).alias("lo"), F.max("hi").over(every).alias("hi"))
    )
    grid = spans.select("crime_type", F.explode(F.sequence("lo", "hi")).alias("m"))
    filled = grid.join(counts, ["crime_type", "m"], "left").fillna(0, subset=["incidents"])
    w = Window.partitionBy("crime_type").orderBy("m").rowsBetween(-2, 0)
    return filled.select(
        "crime_type",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.col("incidents").cast("long").alias("incidents"),
        F.avg("incidents").over(w).alias("avg_3m"),
    )


MONTHLY_TREND_BY_TYPE_SQL = f"""
WITH r AS ({RECORDS_SQL}),
t AS (SELECT year * 12 + month - 1 AS m, {CRIME_TYPE_CASE_SQL} AS crime_type
      FROM r WHERE year IS NOT NULL AND month IS NOT NULL),
c AS (SELECT crime_type, m, count(*) AS incidents FROM t WHERE crime_type IS NOT NULL GROUP BY 1, 2),
b AS (SELECT min(m) AS lo, max(m) AS hi FROM c),
g AS (SELECT ty.crime_type, s.m FROM (SELECT DISTINCT crime_type FROM c) ty,
      (SELECT unnest(range(lo, hi + 1)) AS m FROM b) s),
f AS (SELECT g.crime_type, g.m, coalesce(c.incidents, 0) AS incidents FROM g LEFT JOIN c USING (crime_type, m))
SELECT crime_type, CAST(floor(m / 12) AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month,
       CAST(incidents AS BIGINT) AS incidents,
       avg(incidents) OVER (PARTITION BY crime_type ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3m
FROM f
"""


# ---------------------------------------------------------------------------------------
def day_night_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each district's incidents that happen in daylight hours of their month."""
    recs = _records(spark, data_dir).where(
        F.col("district").isNotNull() & F.col("month").between(1, 12) & F.col("hour").between(0, 23)
    )
    day = temporal.day_flag()
    counts = recs.groupBy("district").agg(
        F.count_if(day == 1).alias("day_incidents"), F.count_if(day == 0).alias("night_incidents")
    )
    return counts.select(
        "district",
        "day_incidents",
        "night_incidents",
        (F.col("day_incidents") / (F.col("day_incidents") + F.col("night_incidents"))).alias("day_share"),
    )


DAYLIGHT_SQL = """(hour BETWEEN
  CASE month WHEN 1 THEN 6 WHEN 2 THEN 6 WHEN 3 THEN 6 WHEN 4 THEN 5 WHEN 5 THEN 5 WHEN 6 THEN 4
             WHEN 7 THEN 5 WHEN 8 THEN 5 WHEN 9 THEN 6 WHEN 10 THEN 6 WHEN 11 THEN 6 WHEN 12 THEN 6 END
  AND
  CASE month WHEN 1 THEN 18 WHEN 2 THEN 19 WHEN 3 THEN 20 WHEN 4 THEN 20 WHEN 5 THEN 21 WHEN 6 THEN 21
             WHEN 7 THEN 21 WHEN 8 THEN 21 WHEN 9 THEN 20 WHEN 10 THEN 19 WHEN 11 THEN 17 WHEN 12 THEN 17 END)"""

DAY_NIGHT_BY_DISTRICT_SQL = f"""
WITH r AS ({RECORDS_SQL}),
f AS (SELECT district, {DAYLIGHT_SQL} AS is_day FROM r
      WHERE district IS NOT NULL AND month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23)
SELECT district, CAST(count(*) FILTER (WHERE is_day) AS BIGINT) AS day_incidents,
       CAST(count(*) FILTER (WHERE NOT is_day) AS BIGINT) AS night_incidents,
       count(*) FILTER (WHERE is_day) / count(*) AS day_share
FROM f GROUP BY district
"""


# ---------------------------------------------------------------------------------------
def top_streets_by_district(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k streets with most incidents in each district."""
    counts = (
        _records(spark, data_dir)
        .where(F.col("district").isNotNull() & F.col("street").isNotNull())
        .groupBy("district", "street")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy("district").orderBy(F.desc("incidents"), "street")
    top = counts.withColumn("street_rank", F.row_number().over(w)).where(F.col("street_rank") <= k)
    return top.select("district", F.col("street_rank").cast("int"), "street", "incidents")


TOP_STREETS_BY_DISTRICT_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT district, street, CAST(count(*) AS BIGINT) AS incidents FROM r
      WHERE district IS NOT NULL AND street IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY incidents DESC, street COLLATE "C") AS rn FROM c)
SELECT district, CAST(rn AS INTEGER) AS street_rank, street, incidents FROM k WHERE rn <= 10
"""


# ---------------------------------------------------------------------------------------
def severity_mix_by_district_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity-part mix of each district and season."""
    counts = (
        _records(spark, data_dir)
        .where(
            F.col("district").isNotNull()
            & F.col("month").between(1, 12)
            & F.col("ucr_part").isin(*labels.SEVERITY_PARTS)
        )
        .groupBy("district", temporal.season().alias("season"), "ucr_part")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    return counts.select(
        "district", "season", "ucr_part", "incidents", _share("incidents", "district", "season").alias("share")
    )


SEVERITY_MIX_BY_DISTRICT_SEASON_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (SELECT district, {SEASON_SQL} AS season, ucr_part, CAST(count(*) AS BIGINT) AS incidents FROM r
      WHERE district IS NOT NULL AND month BETWEEN 1 AND 12
        AND ucr_part IN ('Part One', 'Part Two', 'Part Three') GROUP BY 1, 2, 3)
SELECT district, CAST(season AS INTEGER) AS season, ucr_part, incidents,
       incidents / sum(incidents) OVER (PARTITION BY district, season) AS share
FROM c
"""


# ---------------------------------------------------------------------------------------
def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by crime group and fine category of the taxonomy, with group subtotals
    and a grand total.

    Records are counted per offense code first, so the range join with the taxonomy
    works on a table of distinct codes rather than on the feed.
    """
    per_code = (
        _records(spark, data_dir)
        .where(F.col("offense_code").isNotNull())
        .groupBy("offense_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cats = code_categories(per_code, read_table(spark, data_dir, "offense_taxonomy"))
    joined = per_code.join(cats, "offense_code")
    rolled = joined.rollup("crime_group", "category").agg(
        F.sum("n").cast("long").alias("incidents"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(
        "crime_group",
        "category",
        level.cast("int").alias("level"),
        (F.col("gid") == 3).alias("is_total"),
        "incidents",
    )


TAXONOMY_ROLLUP_SQL = f"""
WITH r AS ({RECORDS_SQL}),
m AS (SELECT r.offense_code, t.category, t.crime_group,
             row_number() OVER (PARTITION BY r.incident_number, r.offense_code, r.offense_code_group,
                 r.offense_description, r.district, r.reporting_area, r.shooting, r.occurred_on_date,
                 r.year, r.month, r.day_of_week, r.hour, r.ucr_part, r.street, r.lat, r.lon, r.location
               ORDER BY t.range_hi - t.range_lo, t.range_lo) AS rn
      FROM r JOIN offense_taxonomy t ON r.offense_code >= t.range_lo AND r.offense_code < t.range_hi
      WHERE r.offense_code IS NOT NULL),
b AS (SELECT crime_group, category FROM m WHERE rn = 1)
SELECT crime_group, category, 2 AS level, false AS is_total, CAST(count(*) AS BIGINT) AS incidents
FROM b GROUP BY crime_group, category
UNION ALL
SELECT crime_group, NULL, 1, false, CAST(count(*) AS BIGINT) FROM b GROUP BY crime_group
UNION ALL
SELECT NULL, NULL, 0, true, CAST(count(*) AS BIGINT) FROM b
"""
