"""Market analysis jobs: price levels, price drivers, outliers and best-value listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    exp,
    log,
    lower,
    rint,
    trim,
    when,
)

from forecourt.functions.numbers import is_finite
from forecourt.functions.text import null_if_empty, or_unknown
from forecourt.ml.features import (
    AS_OF_YEAR,
    MIN_VALID_PRICE,
    derive_age,
    drop_incomplete,
    fill_categoricals,
)
from forecourt.ml.linear import fit_level_effects, fit_bivariate_ols
from forecourt.operators.clipping import clip_prices
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.similar import nearest_listings, pareto_optimal_listings
from forecourt.sources.storage import output_folder, write_by_brand, write_table
from forecourt.sources.tables import read_table

PLAUSIBLE_YEARS = (1980, 2026)
MAX_PLAUSIBLE_KM = 1_000_000
OUTLIER_FACTOR = 10

_MODEL_KEYS = ["brand", "model"]
_MODEL_YEAR_KEYS = [*_MODEL_KEYS, "year"]


def price_guide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact asking price quartiles and median mileage per brand, model and year.

    Writes ``price_guide``, partitioned by brand.
    """
    listings = fill_categoricals(
        _read_priced_listings(spark, data_dir).filter(col("year").isNotNull()),
        _MODEL_KEYS,
    )
    measures = listings.withColumn(
        "km", when(col("mileage_km") >= 0, col("mileage_km"))
    ).unpivot(_MODEL_YEAR_KEYS, ["price", "km"], "measure", "value")
    quartiles = exact_quantiles(
        measures, [*_MODEL_YEAR_KEYS, "measure"], "value", p25=0.25, p50=0.5, p75=0.75
    )

    def pivot_statistic(measure: str, statistic: str) -> Column:
        return F.max(when(col("measure") == measure, col(statistic)))

    guide = quartiles.groupBy(*_MODEL_YEAR_KEYS).agg(
        pivot_statistic("price", "count").alias("listings"),
        pivot_statistic("price", "p25").alias("p25"),
        pivot_statistic("price", "p50").alias("median_price"),
        pivot_statistic("price", "p75").alias("p75"),
        pivot_statistic("km", "p50").alias("median_km"),
    )
    return write_by_brand(guide, f"{output_folder(spark, out_dir)}/price_guide")


def depreciation_rates(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Estimate the share of value each car model retains per year of age and per 10,000 km."""
    listings = _read_plausible_listings(spark, data_dir).filter(
        col("mileage_km") <= MAX_PLAUSIBLE_KM
    )
    observations = listings.withColumns(
        {"log_price": log("price"), "age": derive_age(col("year"), as_of_year)}
    )
    return (
        fit_bivariate_ols(observations, _MODEL_KEYS, "log_price", "age", "mileage_km")
        .filter(col("rows") >= 5)
        .select(
            *_MODEL_KEYS,
            col("rows").alias("listings"),
            exp("intercept").alias("new_price"),
            exp("age_slope").alias("kept_per_year"),
            exp(col("mileage_km_slope") * 10_000).alias("kept_per_10000_km"),
        )
    )


def price_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices with the brand/model/year median, by location, fuel, transmission, deal tag and source."""
    attributes = ["province_city", "fuel", "transmission", "deal_tag", "source"]
    listings = drop_incomplete(_read_priced_listings(spark, data_dir), _MODEL_YEAR_KEYS)
    listings = listings.select("listing_id", "price", *_MODEL_YEAR_KEYS, *attributes)
    peer_medians = (
        exact_quantiles(listings, _MODEL_YEAR_KEYS, "price", median=0.5)
        .filter(col("count") > 1)
        .drop("count")
    )
    ratios = (
        fill_categoricals(
            lookup_join(listings, peer_medians, _MODEL_YEAR_KEYS, "inner"), attributes
        )
        .withColumn("ratio", col("price") / col("median"))
        .unpivot("ratio", attributes, "attribute", "value")
    )
    keys = ["attribute", "value"]
    below_peer_counts = ratios.groupBy(*keys).agg(
        count_if(col("ratio") < 1).alias("below_peers")
    )
    median_ratios = exact_quantiles(ratios, keys, "ratio", median_ratio=0.5)
    return median_ratios.join(below_peer_counts, keys).select(
        *keys, col("count").alias("listings"), "below_peers", "median_ratio"
    )


def price_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine price outliers such as placeholders, instalments and amounts with cents parsed as extra digits.

    Writes the flagged listings to ``quarantine`` and all others to ``clean``.
    """
    folder = output_folder(spark, out_dir)
    listings = read_table(spark, data_dir, "market_listings")
    group_keys = [f"group_{name}" for name in _MODEL_KEYS]
    keyed = listings.withColumns(dict(zip(group_keys, map(or_unknown, _MODEL_KEYS))))
    price = col("price").cast("double")
    median = col("median_price")
    medians = exact_quantiles(
        keyed.filter(col("price") > 0), group_keys, "price", median_price=0.5
    ).drop("count")
    reason = (
        when(price <= 0, "not_positive")
        .when(price * OUTLIER_FACTOR < median, "too_low")
        .when(price > median * OUTLIER_FACTOR, "too_high")
    )
    classified = lookup_join(keyed, medians, group_keys).select(
        *listings.columns, median, reason.alias("reason")
    )
    write_table(
        classified.filter(col("reason").isNull()).select(*listings.columns),
        f"{folder}/clean",
    )
    outliers = write_table(
        classified.filter(col("reason").isNotNull()), f"{folder}/quarantine"
    )
    return outliers.select("listing_id", "price", "median_price", "reason")


def clipped_mean_prices(
    spark: SparkSession, data_dir: str, deviations: float = 2.5
) -> DataFrame:
    """Compute a robust mean price per car model by iteratively removing outliers until none remain."""
    return clip_prices(
        fill_categoricals(_read_priced_listings(spark, data_dir), _MODEL_KEYS),
        _MODEL_KEYS,
        deviations,
    )


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of car model, year and location as multipliers of a common base price."""
    listings = read_table(spark, data_dir, "market_listings")
    observations = listings.filter(
        (col("price") >= MIN_VALID_PRICE) & col("year").isNotNull()
    ).select(
        concat_ws("/", *map(or_unknown, _MODEL_KEYS)).alias("model"),
        col("year").cast("string"),
        or_unknown("province_city").alias("place"),
        log("price").alias("log_price"),
    )
    return fit_level_effects(
        observations, ["model", "year", "place"], "log_price"
    ).select(
        "factor",
        "level",
        col("rows").alias("listings"),
        exp("effect").alias("multiplier"),
        exp("mean").alias("base_price"),
    )


def comparable_listings(
    spark: SparkSession, data_dir: str, count: int = 5, km_per_year: int = 20_000
) -> DataFrame:
    """Find each request's nearest neighbors by year and mileage among listings of the same brand and model."""
    normalized_keys = [
        null_if_empty(lower(trim(name))).alias(name) for name in _MODEL_KEYS
    ]
    requests = (
        read_table(spark, data_dir, "price_requests")
        .filter(is_finite(col("year")) & is_finite(col("mileage")))
        .select(
            "request_id",
            *normalized_keys,
            *(_floor_as_double(col(name)).alias(name) for name in ("year", "mileage")),
        )
    )
    listings = _read_priced_listings(spark, data_dir).select(
        "listing_id",
        "price",
        *normalized_keys,
        col("year").cast("double"),
        col("mileage_km").cast("double").alias("mileage"),
    )
    nearest = nearest_listings(
        requests.dropna().distinct(), listings.dropna(), count, km_per_year
    )
    return nearest.select("request_id", "rank", "listing_id", "price", "distance")


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car model's Pareto-optimal listings by price, mileage and year."""
    columns = ["listing_id", *_MODEL_YEAR_KEYS, "mileage_km", "price"]
    return pareto_optimal_listings(
        _read_plausible_listings(spark, data_dir).select(*columns)
    ).select(*columns)


def _read_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_listings").filter(col("price") > 0)


def _read_plausible_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read listings with a non-null brand and model and a plausible price, year and mileage."""
    return read_table(spark, data_dir, "market_listings").filter(
        col("brand").isNotNull()
        & col("model").isNotNull()
        & (col("price") >= MIN_VALID_PRICE)
        & col("year").between(*PLAUSIBLE_YEARS)
        & (col("mileage_km") >= 0)
    )


def _floor_as_double(number: Column) -> Column:
    """Round down like ``floor``, but return a double so that no finite input overflows."""
    return rint(number) - (rint(number) > number).cast("int")
