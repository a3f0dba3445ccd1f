"""Boundary tests of the column expressions."""

from pyspark.sql import functions as F

from blotter.functions import crime_type, day_flag, day_slot, month_token, night_flag, season, severity_band, slot_token
from blotter.functions.temporal import DAYLIGHT_FIRST_HOUR, DAYLIGHT_LAST_HOUR


def test_daylight_all_month_hour_pairs(spark):
    rows = [(m, h) for m in range(1, 13) for h in range(24)] + [(None, 5), (13, 5), (0, 5), (3, None), (3, 24), (3, -1)]
    df = spark.createDataFrame(rows, "month int, hour int")
    got = {(r["month"], r["hour"]): (r["day"], r["night"]) for r in df.select("month", "hour", day_flag().alias("day"), night_flag().alias("night")).collect()}
    for m in range(1, 13):
        for h in range(24):
            day = int(DAYLIGHT_FIRST_HOUR[m - 1] <= h <= DAYLIGHT_LAST_HOUR[m - 1])
            assert got[(m, h)] == (day, 1 - day)
    for bad in [(None, 5), (13, 5), (0, 5), (3, None), (3, 24), (3, -1)]:
        assert got[bad] == (None, None)


def test_season_slot_tokens(spark):
    df = spark.createDataFrame([(m, h) for m, h in zip(list(range(0, 14)), list(range(-1, 25, 2)))], "month int, hour int")
    rows = df.select("month", "hour", season().alias("s"), day_slot().alias("d"), month_token().alias("mt"), slot_token().alias("st")).collect()
    expect_season = {1: 3, 2: 3, 3: 0, 4: 0, 5: 0, 6: 1, 7: 1, 8: 1, 9: 2, 10: 2, 11: 3, 12: 3}
    names = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    for r in rows:
        assert r["s"] == expect_season.get(r["month"])
        assert r["mt"] == (names[r["month"] - 1] if 1 <= r["month"] <= 12 else None)
        if 0 <= r["hour"] <= 23:
            assert r["d"] == r["hour"] // 4 + 1 and r["st"] == f"t{r['hour'] // 4 + 1}"
        else:
            assert r["d"] is None and r["st"] is None


def test_crime_type_and_band_edges(spark):
    codes = [None, 99, 100, 199, 200, 299, 300, 399, 400, 499, 500, 799, 800, 899, 900, 999, 1000, 1399, 1400,
             1499, 1500, 1599, 1600, 1699, 1700, 1799, 1800, 1899, 1900, 1999, 2000, 2099, 2100, 2299, 2300, 2499,
             2500, 2599, 2600, 2699, 2700, 2899, 2900, 2999, 3000, 3624, 3625, 3626, 3831, 99999]
    df = spark.createDataFrame([(c,) for c in codes], "offense_code int")
    got = {r[0]: (r[1], r[2]) for r in df.select("offense_code", crime_type(), severity_band()).collect()}

    def want_type(c):
        if c is None:
            return None
        table = [("Murder", 100, 200), ("TheftFraud", 300, 400), ("Assault", 400, 500), ("TheftFraud", 500, 800),
                 ("Assault", 800, 900), ("Vandalism", 900, 1000), ("TheftFraud", 1000, 1400), ("Vandalism", 1400, 1500),
                 ("Violation", 1500, 1600), ("Assault", 1600, 1700), ("Violation", 1800, 1900), ("Assault", 2000, 2100),
                 ("Violation", 2100, 2300), ("Kidnapping", 2500, 2600), ("Violation", 2600, 2700), ("Violation", 2900, 3000),
                 ("Assault", 3625, 3626)]
        for name, lo, hi in table:
            if lo <= c < hi:
                return name
        return None

    def want_band(c):
        if c is None:
            return None
        return "Severe" if 100 <= c < 800 else "Major" if 800 <= c < 3000 else "Minor" if 3000 <= c < 3626 else None

    for c in codes:
        assert got[c] == (want_type(c), want_band(c)), c


def test_md5_draw_matches_definition(spark):
    import hashlib

    from blotter.functions import md5_draw

    df = spark.createDataFrame([("I1", 3), ("I2", None)], "incident_number string, offense_code int")
    got = [r[0] for r in df.select(md5_draw(42, "incident_number", "offense_code")).collect()]
    want = [int(hashlib.md5(b"42:I1:3").hexdigest()[:8], 16), int(hashlib.md5(b"42:I2:").hexdigest()[:8], 16)]
    assert got == want
    assert df.select(F.lit(1)).count() == 2
