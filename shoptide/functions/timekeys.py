"""Time keys computed from epoch numbers, independent of the session time zone.

Logs carry epoch milliseconds, change records epoch seconds, and order rows
``yyyy-MM-dd HH:mm:ss`` text meant as UTC.  Day and hour keys are derived
arithmetically so a job gives the same answer whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
LONGEST_MS = 2**63 - 1  # stands for every longer time
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


# First second of year 1 and of year 10000: what dates and timestamps can hold and print.
FIRST_SECOND, END_SECOND = -62_135_596_800, 253_402_300_800


def _in_calendar(number: Column, per_second: int, key: Column) -> Column:
    """``key`` where an epoch number lies in years 1 to 9999, else null: clients send any number."""
    return F.when((number >= FIRST_SECOND * per_second) & (number < END_SECOND * per_second), key)


def date_of_days(days: Column) -> Column:
    """The date of a number of days since 1970; null outside years 1 to 9999."""
    return F.when((days >= FIRST_SECOND // 86_400) & (days < END_SECOND // 86_400), F.date_from_unix_date(days.try_cast("int")))


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date (DateType) of epoch milliseconds; null outside years 1 to 9999."""
    return date_of_days(F.floor(ms / F.lit(MS_PER_DAY)))


def day_key(ms: Column) -> Column:
    """UTC day of epoch milliseconds as ``yyyyMMdd`` text."""
    return F.date_format(utc_date_of_millis(ms), "yyyyMMdd")


def utc_hour_of_millis(ms: Column) -> Column:
    """Start of the epoch-aligned UTC hour holding epoch milliseconds; null outside years 1 to 9999."""
    return _in_calendar(ms, 1000, F.timestamp_seconds(F.floor(ms / F.lit(MS_PER_HOUR)) * 3600))


def utc_hour_of_seconds(sec: Column) -> Column:
    return _in_calendar(sec, 1, F.timestamp_seconds(F.floor(sec / F.lit(3600)) * 3600))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC date of a timestamp instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def datetime_text_to_seconds(text: Column) -> Column:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss`` UTC text; null when malformed or impossible."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(DATETIME_TEXT), F.unix_seconds(parsed))


def seconds_to_date_text(sec: Column) -> Column:
    """``yyyy-MM-dd`` of epoch seconds in UTC."""
    return F.date_format(date_of_days(F.floor(sec / F.lit(86400))), "yyyy-MM-dd")


def seconds_to_hour_text(sec: Column) -> Column:
    """``HH`` of epoch seconds in UTC."""
    return F.lpad(F.pmod(F.floor(sec / F.lit(3600)), F.lit(24)).cast("string"), 2, "0")
