"""Run SQL in DuckDB over the same Parquet tables and compare result multisets."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["incident_reports", "offense_codes", "offense_taxonomy", "model_runs", "model_scores"]


def connect(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def multiset_spark(df):
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def multiset_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    return Counter(tuple(norm(dict(zip(names, r))[c]) for c in cols) for r in rel.fetchall())


def assert_same(df, con, sql):
    a = multiset_spark(df)
    b = multiset_duck(con, sql, df.columns)
    assert a == b, f"spark-only {list((a - b).items())[:3]} duck-only {list((b - a).items())[:3]}"
