"""Track ads over time. One promoted ad can account for a large share of all sightings, so sightings
are pre-aggregated to limit skew, and only the aggregated rows are sorted per ad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    spark_partition_id,
    struct,
    try_subtract,
    unix_micros,
    when,
)

from forecourt.functions.dates import HOUR_SECONDS, period_index, utc_week
from forecourt.functions.listing import normalize_ad_url
from forecourt.functions.text import or_unknown
from forecourt.sources.storage import materialize

_MICROSECONDS_PER_SECOND = 1_000_000


def get_ad_sightings(listings: DataFrame) -> DataFrame:
    """Normalize ``link`` and drop rows that have none."""
    return listings.withColumn("link", normalize_ad_url(col("link"))).filter(
        col("link").isNotNull()
    )


def price_periods(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per link and run of consecutive sightings at the same price.

    Sightings are range-partitioned evenly, which also splits a burst on one link. Only a link's first and
    last runs in a partition can cross a partition boundary, so only those are merged per link; interior
    runs just need a version number.
    """
    runs = materialize(_price_runs_per_partition(sightings))
    price = col("price")
    run_number = col("number")
    is_boundary = (run_number == 1) | col("valid_to").isNull()

    link_window = Window.partitionBy("link").orderBy("range", "number")
    previous_price = coalesce("previous", lag(price).over(link_window))
    version_increment = when(
        run_number == 1, (~price.eqNullSafe(col("previous"))).cast("int")
    ).otherwise(run_number - 1)
    boundary_runs = (
        runs.filter(is_boundary)
        .withColumns(
            {
                "previous": previous_price,
                "valid_to": coalesce("valid_to", lead("seen_at").over(link_window)),
            }
        )
        .withColumn("version", F.sum(version_increment).over(link_window))
    )
    sort_key = struct("range", "number")
    merged_runs = boundary_runs.groupBy("link", "version", "price").agg(
        F.min("seen_at").alias("seen_at"),
        max_by("valid_to", sort_key).alias("valid_to"),
        F.sum("sightings").alias("sightings"),
        min_by("previous", sort_key).alias("previous"),
    )

    base_versions = boundary_runs.filter((run_number == 1) & (col("runs") > 2)).select(
        "link", "range", "version"
    )
    version = col("version") + run_number - 1
    interior_runs = (
        runs.filter(~is_boundary)
        .join(base_versions, ["link", "range"])
        .withColumn("version", version)
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns)).select(
        "link",
        col("version").cast("int"),
        "price",
        col("seen_at").alias("valid_from"),
        "valid_to",
        "sightings",
        try_subtract("price", "previous").alias("change"),
    )


def _price_runs_per_partition(sightings: DataFrame) -> DataFrame:
    """Return each price run's first sighting, with its number, length, previous price and end time within the partition."""
    records = (
        sightings.filter(col("price").isNotNull())
        .select("link", "seen_at", "record_id", "price")
        .distinct()
        .repartitionByRange("link", "seen_at", "record_id")
        .withColumn("range", spark_partition_id())
    )
    partition_window = Window.partitionBy("link", "range")
    ordered_window = partition_window.orderBy("seen_at", "record_id")
    run_starts = records.withColumns(
        {
            "previous": lag("price").over(ordered_window),
            "place": row_number().over(ordered_window),
            "records": count("*").over(partition_window),
        }
    ).filter(~col("price").eqNullSafe(col("previous")))
    return run_starts.withColumns(
        {
            "number": row_number().over(ordered_window),
            "runs": count("*").over(partition_window),
            "valid_to": lead("seen_at").over(ordered_window),
            "sightings": coalesce(
                lead("place").over(ordered_window), col("records") + 1
            )
            - col("place"),
        }
    ).drop("record_id", "place", "records")


def stock_turnover(sightings: DataFrame) -> DataFrame:
    """Count active ads per source and week, with week-over-week additions, removals and price changes."""
    stock = sightings.groupBy("source", "link", utc_week("seen_at").alias("week")).agg(
        max_by("price", struct("seen_at", "record_id")).alias("price")
    )
    previous_week = date_sub("week", 7)
    ad_window = Window.partitionBy("source", "link").orderBy("week")
    is_retained = lag("week").over(ad_window) == previous_week
    with_previous = stock.withColumns(
        {
            "stayed": is_retained,
            "old_price": when(is_retained, lag("price").over(ad_window)),
        }
    )
    weekly_counts = with_previous.groupBy("source", "week").agg(
        count("*").alias("ads"),
        count_if("stayed").alias("stayed"),
        count_if(col("price") < col("old_price")).alias("cheaper"),
        count_if(col("price") > col("old_price")).alias("dearer"),
    )
    source_window = Window.partitionBy("source").orderBy("week")
    previous_ad_count = when(
        lag("week").over(source_window) == previous_week, lag("ads").over(source_window)
    ).otherwise(0)
    return weekly_counts.select(
        "source",
        "week",
        "ads",
        (col("ads") - col("stayed")).alias("added"),
        (previous_ad_count - col("stayed")).alias("removed"),
        "cheaper",
        "dearer",
    )


def sightings_to_intervals(sightings: DataFrame) -> DataFrame:
    """Convert each sighting to a zero-length interval."""
    return sightings.select(
        "link",
        col("seen_at").alias("first_seen"),
        col("seen_at").alias("last_seen"),
        lit(1).cast("bigint").alias("sightings"),
        when(col("price") > 0, col("price")).alias("low_price"),
    )


def merge_intervals(intervals: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge each link's intervals that overlap or are at most ``max_gap_hours`` apart.

    Intervals that start in the same time bucket of that length always merge, so they are
    pre-aggregated. This leaves at most one row per link and bucket.
    """
    gap_seconds = max_gap_hours * HOUR_SECONDS
    aggregates = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.min("low_price").alias("low_price"),
    ]
    bucketed = intervals.groupBy(
        "link", period_index("first_seen", gap_seconds).alias("period")
    ).agg(*aggregates)
    link_window = Window.partitionBy("link").orderBy("period")
    previous_max_end = F.max("last_seen").over(
        link_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("first_seen") - unix_micros(previous_max_end)
        > gap_seconds * _MICROSECONDS_PER_SECOND
    )
    sessionized = bucketed.withColumn("after_gap", exceeds_gap).withColumn(
        "spell", count_if("after_gap").over(link_window)
    )
    return sessionized.groupBy("link", "spell").agg(*aggregates).drop("spell")


def survival_curves(listings: DataFrame, max_gap_hours: int) -> DataFrame:
    """Compute Kaplan-Meier curves per brand and model: the share of ads still listed after ``weeks`` on sale.

    An ad has ended if it was last seen more than ``max_gap_hours`` before the latest input row. All other
    ads are right-censored and count as at risk for as long as they were observed.
    """
    ads = (
        get_ad_sightings(listings)
        .groupBy("link")
        .agg(
            F.min(struct("seen_at", "record_id", "brand", "model")).alias("first"),
            F.max("seen_at").alias("last"),
        )
    )
    inactive_micros = unix_micros(
        listings.agg(F.max("seen_at")).scalar()
    ) - unix_micros("last")
    durations = ads.select(
        *(or_unknown(col("first")[name]).alias(name) for name in ("brand", "model")),
        (date_diff(utc_week("last"), utc_week("first.seen_at")) / 7 + 1)
        .cast("int")
        .alias("weeks"),
        (
            inactive_micros > max_gap_hours * HOUR_SECONDS * _MICROSECONDS_PER_SECOND
        ).alias("over"),
    )
    ended = col("ended")
    censored = col("still_open")
    counts = durations.groupBy("brand", "model", "weeks").agg(
        count_if("over").alias("ended"), count_if(~col("over")).alias("still_open")
    )
    model_window = Window.partitionBy("brand", "model")
    at_risk = (
        F.sum(ended + censored)
        .over(model_window.orderBy(desc("weeks")))
        .alias("at_risk")
    )
    survival = product(1 - ended / col("at_risk")).over(model_window.orderBy("weeks"))
    return counts.select(
        "brand", "model", "weeks", at_risk, ended, censored
    ).withColumn("remaining_share", survival)
