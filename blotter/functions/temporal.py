"""Calendar features: daylight flags, seasons, four-hour slots and month tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last daylight hour (both inclusive) of months 1 to 12.
DAYLIGHT_FIRST_HOUR = [6, 6, 6, 5, 5, 4, 5, 5, 6, 6, 6, 6]
DAYLIGHT_LAST_HOUR = [18, 19, 20, 20, 21, 21, 21, 21, 20, 19, 17, 17]

# Lower-case three-letter month names, January first.
MONTH_TOKENS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def _month_map(values) -> Column:
    pairs = []
    for month, value in enumerate(values, start=1):
        pairs += [F.lit(month), F.lit(value)]
    return F.create_map(*pairs)


def _valid_month(month: Column) -> Column:
    return month.between(1, 12)


def _valid_hour(hour: Column) -> Column:
    return hour.between(0, 23)


def day_flag(month="month", hour="hour") -> Column:
    """1 when the hour lies inside the month's daylight hours, 0 otherwise; null when month
    or hour is null or out of range."""
    month, hour = _c(month), _c(hour)
    first = F.try_element_at(_month_map(DAYLIGHT_FIRST_HOUR), month)
    last = F.try_element_at(_month_map(DAYLIGHT_LAST_HOUR), month)
    return F.when(
        _valid_month(month) & _valid_hour(hour), hour.between(first, last).cast("int")
    )


def night_flag(month="month", hour="hour") -> Column:
    return F.lit(1) - day_flag(month, hour)


def season(month="month") -> Column:
    """Spring (March-May) 0, summer (June-August) 1, autumn (September-October) 2,
    winter (November-February) 3."""
    month = _c(month)
    return (
        F.when(month.between(3, 5), F.lit(0))
        .when(month.between(6, 8), F.lit(1))
        .when(month.between(9, 10), F.lit(2))
        .when(month.isin(11, 12, 1, 2), F.lit(3))
    )


def day_slot(hour="hour") -> Column:
    """Four-hour slot 1 to 6 of the day."""
    hour = _c(hour)
    return F.when(_valid_hour(hour), (F.floor(hour / 4) + 1).cast("int"))


def month_token(month="month") -> Column:
    return F.try_element_at(_month_map(MONTH_TOKENS), _c(month))


def slot_token(hour="hour") -> Column:
    return F.concat(F.lit("t"), day_slot(hour).cast("string"))


def event_time(occurred="occurred_on_date") -> Column:
    """The event time: the first 19 characters of the occurrence text read as UTC, whatever
    the session's time zone."""
    text = F.concat(F.substring(_c(occurred), 1, 19), F.lit("Z"))
    return F.to_timestamp(text, "yyyy-MM-dd HH:mm:ssX")


def valid_event_time(occurred="occurred_on_date") -> Column:
    """The event time as in :func:`event_time`, but null where the text is no time."""
    text = F.concat(F.substring(_c(occurred), 1, 19), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssX"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session's time zone."""
    days = F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / F.lit(3600)) * F.lit(3600))
