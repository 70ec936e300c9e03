"""Jobs that track ads and cars across crawls and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from forecourt.operators.dedupe import fingerprint_listings
from forecourt.operators.history import (
    price_periods,
    get_ad_sightings,
    stock_turnover,
    survival_curves,
)
from forecourt.sources.storage import output_folder, write_table
from forecourt.sources.tables import read_table, repartition_small_scan


def price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 price history from each ad's sightings, with a validity interval per price.

    Writes ``price_history``.
    """
    periods = price_periods(
        get_ad_sightings(read_table(spark, data_dir, "feed_listings"))
    )
    return write_table(periods, f"{output_folder(spark, out_dir)}/price_history")


def weekly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads added, removed and repriced week over week for each source."""
    return stock_turnover(
        get_ad_sightings(read_table(spark, data_dir, "feed_listings"))
    )


def time_on_market(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 240
) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve per car model: the share of ads still listed after N weeks."""
    return survival_curves(read_table(spark, data_dir, "feed_listings"), max_gap_hours)


def cross_source_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and cheapest source for each car listed by multiple sources."""
    car_keys = ["title_key", "year", "mileage_km"]
    valid_listings = read_table(spark, data_dir, "feed_listings").filter(
        col("year").isNotNull() & (col("mileage_km") > 0) & (col("price") > 0)
    )
    latest_prices = (
        fingerprint_listings(repartition_small_scan(valid_listings))
        .groupBy(*car_keys, "source")
        .agg(max_by("price", struct("seen_at", "record_id")).alias("price"))
        .filter(col("title_key") != "")
    )
    return (
        latest_prices.groupBy(*car_keys)
        .agg(
            count("*").cast("int").alias("sources"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.min(struct("price", "source"))["source"].alias("cheapest_source"),
        )
        .filter(col("sources") >= 2)
    )
