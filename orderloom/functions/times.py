"""Helpers for timezone-naive timestamps (`timestamp_ntz`) and their calendar attributes.

This module avoids `date_format` and `timestampdiff` because they convert through the session time zone
and shift timestamps that fall in a DST transition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    make_dt_interval,
    month,
    quarter,
    substring_index,
    trunc,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
    year,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def parse_timestamp(text: Column) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` text as `timestamp_ntz`, returning null for any other input."""
    return when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def to_iso_format(text: Column, pattern: str) -> Column:
    """Reformat text matching a Spark datetime pattern as `yyyy-MM-dd HH:mm:ss`. Other text is left unchanged."""
    timestamp_utc = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    timestamp_ntz = lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
        secs=unix_seconds(timestamp_utc)
    )
    return coalesce(timestamp_ntz.cast("string"), text)


def weekday_number(timestamp: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp.cast("date")) + 1


def weekday_name(iso_weekday: Column) -> Column:
    return get(lit(list(DAY_NAMES)), iso_weekday - 1)


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def calendar_attributes(timestamp: Column) -> dict[str, Column]:
    """Derive the time dimension attributes from a timestamp. `order_hour` holds the full time of day."""
    date = timestamp.cast("date")
    return {
        "order_day": weekday_name(weekday_number(date)),
        "order_month": get(lit(list(MONTH_NAMES)), month(date) - 1),
        "order_trimester": quarter(date),
        "order_year": year(date),
        "order_date": date,
        "order_hour": substring_index(timestamp.cast("string"), " ", -1),
    }
