"""Date and time expressions, all independent of the session time zone and locale."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_sub,
    dayofmonth,
    expr,
    get,
    lit,
    month,
    quarter,
    regexp_replace,
    timestamp_add,
    weekday,
    weekofyear,
    when,
    year,
)

# Epoch seconds of 1900-01-01 00:00:00 and 9999-12-31 23:59:59 UTC. Epochs sent in milliseconds are out of range.
MIN_EPOCH_SECONDS = -2_208_988_800
MAX_EPOCH_SECONDS = 253_402_300_799

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def epoch_to_utc_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``, or null outside the years 1900 to 9999."""
    seconds = when(epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch)
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def to_local_date(utc_timestamp: Column, time_zone: Column) -> Column:
    """Convert a UTC timestamp to the local date in ``time_zone``."""
    return convert_timezone(lit("UTC"), time_zone, utc_timestamp).cast("date")


def date_id(date: Column) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast("bigint")


def python_date_to_id(date: dt.date) -> int:
    """Convert a Python date to a yyyymmdd integer key."""
    return date.year * 10_000 + date.month * 100 + date.day


def date_from_id(date_id: Column) -> Column:
    """Convert a yyyymmdd integer key to a date, or null if it is invalid."""
    digits = when(date_id.between(10_000_101, 99_991_231), date_id).cast("string")
    return regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast("date")


def date_position(dates: Sequence[dt.date], column: str) -> Column:
    """Return the 1-based index of the column's value in a short list of dates. Any other value fails the job."""
    date_literals = ", ".join(f"DATE '{date.isoformat()}'" for date in dates)
    position_sql = (
        f"array_position(CAST(array({date_literals}) AS ARRAY<DATE>), {column})"
    )
    return expr(
        f"coalesce(nullif(int({position_sql}), 0), raise_error('the batch has rows from other runs'))"
    )


def is_weekend(date: Column) -> Column:
    return weekday(date) >= WEEKDAY_NAMES.index("Saturday")


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def month_index(date: Column) -> Column:
    """Return the number of months since year 0, so that consecutive calendar months differ by one."""
    return year(date) * 12 + month(date) - 1


def date_dimension_columns(date: Column) -> list[Column]:
    """Build the date dimension columns for a date. Week and weekday numbers follow ISO 8601."""
    return [
        date_id(date).alias("date_id"),
        date.alias("date"),
        year(date).alias("year"),
        month(date).alias("month"),
        dayofmonth(date).alias("day"),
        get(lit(list(WEEKDAY_NAMES)), weekday(date)).alias("weekday"),
        (weekday(date) + 1).alias("day_of_week"),
        weekofyear(date).alias("week_of_year"),
        quarter(date).alias("quarter"),
        is_weekend(date).alias("is_weekend"),
    ]
