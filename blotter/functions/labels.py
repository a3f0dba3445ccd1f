"""Labels derived from offense codes and severity parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six crime types over half-open offense-code ranges [lo, hi); code 3625 alone is Assault.
CRIME_TYPE_RULES = [
    ("Murder", 100, 200),
    ("TheftFraud", 300, 400),
    ("TheftFraud", 500, 800),
    ("TheftFraud", 1000, 1400),
    ("Assault", 400, 500),
    ("Assault", 800, 900),
    ("Assault", 1600, 1700),
    ("Assault", 2000, 2100),
    ("Assault", 3625, 3626),
    ("Vandalism", 900, 1000),
    ("Vandalism", 1400, 1500),
    ("Kidnapping", 2500, 2600),
    ("Violation", 1500, 1600),
    ("Violation", 1800, 1900),
    ("Violation", 2100, 2300),
    ("Violation", 2600, 2700),
    ("Violation", 2900, 3000),
]

# Severity bands over offense-code ranges [lo, hi).
SEVERITY_BAND_RULES = [
    ("Severe", 100, 800),
    ("Major", 800, 3000),
    ("Minor", 3000, 3626),
]

# The three severity parts that label the severity frame, and their numbers for regression.
SEVERITY_PARTS = ["Part One", "Part Two", "Part Three"]
SEVERITY_NUMBERS = {"Part One": 1, "Part Two": 2, "Part Three": 3}


def range_label(code: Column | str, rules) -> Column:
    """First rule whose half-open range holds the code, else null (also for a null code)."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for label, lo, hi in rules:
        cond = (code >= F.lit(lo)) & (code < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def crime_type(code: Column | str = "offense_code", rules=CRIME_TYPE_RULES) -> Column:
    return range_label(code, rules)


def severity_band(code: Column | str = "offense_code", rules=SEVERITY_BAND_RULES) -> Column:
    return range_label(code, rules)


def severity_number(part: Column | str = "ucr_part") -> Column:
    part = F.col(part) if isinstance(part, str) else part
    expr = None
    for name, number in SEVERITY_NUMBERS.items():
        cond = part == F.lit(name)
        expr = F.when(cond, F.lit(float(number))) if expr is None else expr.when(cond, F.lit(float(number)))
    return expr
