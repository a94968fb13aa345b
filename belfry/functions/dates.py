"""Calendar arithmetic. Timestamps are instants, their dates are UTC, and weeks start on Monday."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    extract,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_seconds,
    weekofyear,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_timestamp(day: date, time_of_day: time = time.min) -> Column:
    """Return a timestamp literal for `day` at `time_of_day` in UTC."""
    return lit(f"{datetime.combine(day, time_of_day).isoformat()}Z").cast("timestamp")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def local_date(instant: Column | str, zone: str) -> Column:
    """Return the local date of a timestamp in `zone`."""
    return utc_date(from_utc_timestamp(instant, zone))


def local_timestamp(local_seconds: Column, zone: str) -> Column:
    """Convert wall-clock seconds since 1970-01-01 00:00 in `zone` to a timestamp.

    A time in a DST overlap resolves to the earlier instant. One in a gap shifts forward an hour.
    """
    return to_utc_timestamp(timestamp_seconds(local_seconds), zone)


def midnight_seconds(day: Column | str) -> Column:
    """Return the wall-clock seconds from 1970-01-01 to the start of `day`."""
    return unix_date(day).cast("long") * SECONDS_PER_DAY


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year of `day`."""
    return extract(lit("YEAROFWEEK"), day).cast("long")


def iso_week(day: Column | str) -> Column:
    """Return the ISO week number of `day`."""
    return weekofyear(day).cast("long")


def days_between(start: Column | str, end: Column | str | date) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return datediff(lit(end) if isinstance(end, date) else end, start).cast("long")
