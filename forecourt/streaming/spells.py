"""Sessionize on-sale intervals in Spark's state store, so each micro-batch looks up only the ads it contains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    concat,
    greatest,
    inline_outer,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from forecourt.functions.dates import HOUR_SECONDS

_HOUR_MICROSECONDS = HOUR_SECONDS * 1_000_000


def sessionize_stream(intervals_df: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge a stream of partial intervals into sessions, emitting all sessions of each ad that has a new interval.

    Intervals that overlap or are at most ``max_gap_hours`` apart are merged, regardless of arrival order.
    An ad's intervals go to one task and remain in state, so pre-aggregate sightings with ``history.merge_intervals``.
    """
    interval = struct("first_seen", "last_seen", "sightings", "low_price")
    ads_df = intervals_df.groupBy("link").agg(
        sort_array(collect_list(interval)).alias("pieces")
    )
    return ads_df.select(
        "link",
        inline_outer(
            _merge_intervals(col("pieces"), max_gap_hours * _HOUR_MICROSECONDS)
        ),
    )


def _merge_intervals(intervals: Column, max_gap_micros: int) -> Column:
    """Merge a sorted array of intervals into sessions. The gap is in microseconds, so it is time zone independent."""

    def merge_next(acc: Column, interval: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = struct(
            last["first_seen"].alias("first_seen"),
            greatest(last["last_seen"], interval["last_seen"]).alias("last_seen"),
            (last["sightings"] + interval["sightings"]).alias("sightings"),
            least(last["low_price"], interval["low_price"]).alias("low_price"),
        )
        is_within_gap = (
            unix_micros(interval["first_seen"]) - unix_micros(last["last_seen"])
            <= max_gap_micros
        )
        preceding = F.slice(acc, 1, array_size(acc) - 1)
        return when(is_within_gap, concat(preceding, array(merged))).otherwise(
            concat(acc, array(interval))
        )

    return aggregate(intervals, F.slice(intervals, 1, 0), merge_next)
