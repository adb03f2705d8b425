"""Date and timestamp column expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` timestamp, returning null for other formats and invalid timestamps.

    Extracting the fields by position is several times faster than parsing with a format pattern.
    """
    hours, minutes, seconds = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    epoch_days = unix_date(text.substr(1, 10).try_cast("date")).cast("long")
    timestamp = timestamp_seconds(
        epoch_days * DAY + hours * HOUR + minutes * MINUTE + seconds
    )
    return when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), timestamp)


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its fixed-length period."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def day_of(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def millis_between(start: Column | str, end: Column | str) -> Column:
    return unix_millis(end) - unix_millis(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_seconds(end) - unix_seconds(start)
