"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(period_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")
