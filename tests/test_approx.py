"""Approximate reports stay within their stated error bounds."""

import bisect

from blotter.plans import profiling
from blotter.streaming import scoring
from tests.duck import connect

LAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM incident_reports)
SELECT district, (epoch(CAST(timezone('UTC', extract_ts) AS TIMESTAMP))
        - epoch(strptime(substr(occurred_on_date, 1, 19), '%Y-%m-%d %H:%M:%S'))) / 3600.0 AS lag
FROM d WHERE district IS NOT NULL
"""


def test_lag_quantile_ranks(spark, sf001):
    con = connect(sf001)
    lags = {}
    for district, lag in con.sql(LAG_SQL).fetchall():
        lags.setdefault(district, []).append(lag)
    for r in profiling.approx_lag_quantiles(spark, sf001).collect():
        values = sorted(v for v in lags[r["district"]] if v is not None)
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_streets_bounds(spark, sf001):
    con = connect(sf001)
    exact = dict(
        con.sql(
            "SELECT district, count(DISTINCT street) FROM incident_reports "
            "WHERE district IS NOT NULL AND street IS NOT NULL GROUP BY district"
        ).fetchall()
    )
    for r in profiling.approx_distinct_streets(spark, sf001).collect():
        truth = exact[r["district"]]
        if truth < 100:
            assert r["streets_estimate"] == truth
        else:
            assert abs(r["streets_estimate"] - truth) <= 0.05 * truth


def test_stream_scoring_covers_every_row(spark, sf0001, tmp_dir):
    out = scoring.stream_severity_scoring(spark, sf0001, work=tmp_dir + "/scoring")
    con = connect(sf0001)
    assert out.count() == con.sql("SELECT count(*) FROM (SELECT DISTINCT * FROM incident_reports)").fetchall()[0][0]
    parts = {r[0] for r in out.select("predicted_part").distinct().collect()}
    assert parts <= {None, "Part One", "Part Two", "Part Three"}
    assert parts - {None}


def test_scoring_leaves_feed_schema_alone(spark, sf0001, tmp_dir):
    from blotter.schema import FEED_COLUMNS, FEED_SCHEMA

    scoring.stream_severity_scoring(spark, sf0001, work=tmp_dir + "/scoring2")
    assert FEED_SCHEMA.fieldNames() == FEED_COLUMNS
