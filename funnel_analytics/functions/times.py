"""UTC date and time helpers that use epoch offsets to be independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
SECOND_MICROS = 1_000_000
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS
DAY_MICROS = DAY_SECONDS * SECOND_MICROS

# `to_json` options that write full-precision timestamps readable by `parse_iso_timestamp`.
JSON_TIME_FORMAT = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_LOCAL_DATETIME_PATTERN = _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(\.\d+)?"


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch; naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date; null for any other format or an invalid date."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp; values without an offset are treated as UTC."""
    with_offset = F.when(
        text.rlike(rf"\A{_LOCAL_DATETIME_PATTERN}(Z|[+-]\d{{2}}:\d{{2}})\z"), text
    ).when(text.rlike(rf"\A{_LOCAL_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def time_bucket_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of `seconds` that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket of `seconds` that contains the timestamp."""
    return F.timestamp_seconds(time_bucket_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's hour in UTC, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR_SECONDS), F.lit(24))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day).cast("long") + 1


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * SECOND_MICROS
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))
