"""What the newest counts say: months corrected for late reports, and weeks with a surge of crime."""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from blotter.functions import labels, temporal
from blotter.plans.explore import CRIME_TYPE_CASE_SQL
from blotter.session import cut_lineage
from blotter.sources.tables import read_feed

WEEKS_BEFORE = 52
RARE = 0.01


def _month_number(time: str) -> Column:
    date = temporal.utc_date(time)
    return F.year(date) * 12 + F.month(date) - 1


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of each month, and how many are to be expected once the late ones have arrived.

    Growth from one month of delay to the next is taken from all months old enough to show it,
    and a young month's count grows by what still lies before it (the chain-ladder method).
    The feed is read once; all else works on counts by month and delay.
    """
    feed = read_feed(spark, data_dir).select("incident_number", temporal.valid_event_time().alias("time"), "extract_ts")
    reports = feed.groupBy("incident_number").agg(F.min("time").alias("time"), F.min("extract_ts").alias("first"), F.max("extract_ts").alias("last"))
    month = _month_number("time")
    counts = reports.groupBy(month.alias("m"), (_month_number("first") - month).alias("delay")).agg(F.count("*").alias("n"), F.max("last").alias("last"))
    counts = cut_lineage(counts)
    newest = counts.agg(F.max("last").alias("last")).select(_month_number("last")).first()[0]
    counts = counts.where("delay >= 0").select("m", "delay", "n")
    longest = counts.agg(F.max("delay")).first()[0] or 0

    def delays(first: Column, last: Column) -> Column:
        return F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))).alias("d")

    age = F.lit(newest) - F.col("m")
    seen = counts.select("delay", "n", delays(F.greatest("delay", F.lit(1)), F.least(age, F.lit(longest))))
    before = F.sum(F.when(F.col("delay") < F.col("d"), F.col("n")))
    growth = seen.groupBy("d").agg(F.when(before > 0, F.sum("n") / before).otherwise(1.0).alias("growth"))
    months = counts.groupBy("m").agg(F.sum("n").alias("reported"))
    ahead = months.select("m", delays(age + 1, F.lit(longest))).join(growth, "d").groupBy("m").agg(F.product("growth").alias("growth"))
    rows = months.join(ahead, "m", "left").withColumn("expected", F.col("reported") * F.coalesce("growth", F.lit(1.0)))
    first_day = F.make_date(F.floor(F.col("m") / 12).cast("int"), F.pmod("m", F.lit(12)) + 1, F.lit(1))
    return rows.select(first_day.alias("month"), "reported", "expected", (F.col("reported") / F.col("expected")).alias("completeness"))


LATE_REPORT_NOWCAST_SQL = """
WITH r AS (SELECT incident_number, min(try_strptime(substr(occurred_on_date, 1, 19), '%Y-%m-%d %H:%M:%S')) AS t,
                  min(extract_ts) AS e FROM incident_reports GROUP BY 1),
m AS (SELECT year(t) * 12 + month(t) - 1 AS m, year(e) * 12 + month(e) - 1 AS a FROM r WHERE t IS NOT NULL),
c AS (SELECT m, a - m AS delay, count(*) AS n FROM m WHERE a >= m GROUP BY ALL),
n AS (SELECT max(year(extract_ts) * 12 + month(extract_ts) - 1) AS t FROM incident_reports),
d AS (SELECT unnest(range(1, (SELECT max(delay) + 1 FROM c))) AS d),
s AS (SELECT d, sum(CASE WHEN delay <= d THEN n ELSE 0 END) AS upto, sum(CASE WHEN delay < d THEN n ELSE 0 END) AS before
      FROM d JOIN c ON m + d <= (SELECT t FROM n) GROUP BY d),
g AS (SELECT d, CASE WHEN before > 0 THEN upto / before ELSE 1 END AS growth FROM s),
k AS (SELECT m, CAST(sum(n) AS BIGINT) AS reported FROM c GROUP BY 1),
x AS (SELECT m, reported, reported * coalesce((SELECT product(growth) FROM g WHERE d > (SELECT t FROM n) - m), 1) AS expected FROM k)
SELECT make_date(m // 12, m % 12 + 1, 1) AS month, reported, expected, reported / expected AS completeness FROM x
"""


@F.pandas_udf(T.DoubleType())
def _chance_to_reach(count: pd.Series, mean: pd.Series) -> pd.Series:
    """Probability that a Poisson variable reaches a count above its mean."""
    n, m = count.to_numpy(float), mean.to_numpy(float)
    term = np.exp(n * np.log(m) - m - np.array([lgamma(c + 1) for c in n]))
    total = term.copy()
    while (term > total * 1e-16).any():
        n = n + 1
        term = term * m / n
        total += term
    return pd.Series(total)


def crime_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a district had more crimes of one type than the 52 weeks before it explain:
    at their mean, so many reports have a chance below 1%."""
    days = F.unix_date(temporal.utc_date("time"))
    reports = (
        read_feed(spark, data_dir)
        .select("incident_number", "district", labels.crime_type().alias("crime_type"), temporal.valid_event_time().alias("time"))
        .where("district is not null and crime_type is not null and time is not null")
        # Day 0 was a Thursday, and weeks start on Monday.
        .select("incident_number", "district", "crime_type", F.floor((days + 3) / 7).cast("int").alias("week")).distinct()
    )
    counts = cut_lineage(reports.groupBy("district", "crime_type", "week").agg(F.count("*").alias("incidents")))
    first = counts.agg(F.min("week")).first()[0] or 0
    year = Window.partitionBy("district", "crime_type").orderBy("week").rangeBetween(-WEEKS_BEFORE, -1)
    rows = counts.withColumn("expected", F.sum("incidents").over(year) / WEEKS_BEFORE)
    rows = rows.where((F.col("week") >= first + WEEKS_BEFORE) & (F.col("incidents") > F.col("expected")))
    start = F.date_from_unix_date(F.col("week") * 7 - 3)
    return rows.where(_chance_to_reach("incidents", "expected") < RARE).select("district", "crime_type", start.alias("week_start"), "incidents", "expected")


CRIME_SURGE_ALERTS_SQL = f"""
WITH r AS (SELECT DISTINCT incident_number, district, {CRIME_TYPE_CASE_SQL} AS crime_type,
                  CAST(date_trunc('week', try_strptime(substr(occurred_on_date, 1, 19), '%Y-%m-%d %H:%M:%S')) AS DATE) AS week_start
           FROM incident_reports WHERE district IS NOT NULL),
c AS (SELECT district, crime_type, week_start, count(*) AS incidents FROM r
      WHERE crime_type IS NOT NULL AND week_start IS NOT NULL GROUP BY ALL),
e AS (SELECT a.*, (SELECT sum(b.incidents) FROM c b WHERE b.district = a.district AND b.crime_type = a.crime_type
                   AND b.week_start < a.week_start AND b.week_start >= a.week_start - 364) / 52 AS expected
      FROM c a WHERE week_start >= (SELECT min(week_start) FROM c) + 364)
SELECT * FROM e WHERE expected > 0
  AND 1 - list_sum([exp(i * ln(expected) - expected - lgamma(i + 1)) for i in range(0, incidents)]) < 0.01
"""
