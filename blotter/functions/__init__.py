"""Column expressions: labels from offense codes, calendar features, seeded draws and
text tests. All are native Spark expressions, so they stay inside whole-stage codegen."""

from blotter.functions.draws import md5_draw, unit_draw
from blotter.functions.labels import (
    CRIME_TYPE_RULES,
    SEVERITY_BAND_RULES,
    SEVERITY_NUMBERS,
    SEVERITY_PARTS,
    crime_type,
    range_label,
    severity_band,
    severity_number,
)
from blotter.functions.temporal import (
    day_flag,
    day_slot,
    event_time,
    month_token,
    night_flag,
    season,
    slot_token,
)

__all__ = [
    "CRIME_TYPE_RULES",
    "SEVERITY_BAND_RULES",
    "SEVERITY_NUMBERS",
    "SEVERITY_PARTS",
    "crime_type",
    "day_flag",
    "day_slot",
    "event_time",
    "md5_draw",
    "month_token",
    "night_flag",
    "range_label",
    "season",
    "severity_band",
    "severity_number",
    "slot_token",
    "unit_draw",
]
