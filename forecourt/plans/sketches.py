"""Single-pass approximate aggregations that use fixed-size sketches with a small, bounded error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_format,
    explode,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from forecourt.functions.dates import utc_month
from forecourt.functions.listing import normalize_ad_url
from forecourt.functions.text import or_unknown
from forecourt.ml import features
from forecourt.operators.dedupe import fingerprint_listings
from forecourt.operators.grouping import summarize_columns
from forecourt.sources.storage import output_folder, write_table
from forecourt.sources.tables import read_table, repartition_small_scan

# Sketch sizes and their error bounds.
_THETA_LOG_ENTRIES = 14  # 0.8% standard error on distinct counts
_KLL_SIZE = 1600  # 0.2% rank error
_TRACKED_VALUES = 2000  # count error below 0.1% of the total row count
_MEDIAN_ACCURACY = 10_000  # 0.01% rank error

# Midpoint between the 1% frequency that must be reported and the 0.5% that must not.
_FREQUENT_SHARE = 0.0075


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and overall price percentiles per brand from mergeable KLL sketches.

    Writes one sketch per brand and month to ``price_sketches``.
    """
    monthly_df = (
        read_table(spark, data_dir, "market_listings")
        .filter(col("price") > 0)
        .groupBy(
            or_unknown("brand").alias("brand"), utc_month("listed_at").alias("month")
        )
        .agg(
            count("*").alias("listings"),
            kll_sketch_agg_bigint("price", _KLL_SIZE).alias("prices"),
        )
    )
    sketches_df = write_table(
        monthly_df, f"{output_folder(spark, out_dir)}/price_sketches"
    )
    periods_df = (
        _explode_periods(sketches_df)
        .groupBy("brand", "period")
        .agg(
            F.sum("listings").alias("listings"),
            kll_merge_agg_bigint("prices", _KLL_SIZE).alias("prices"),
        )
    )
    percentiles = [
        kll_sketch_get_quantile_bigint("prices", lit(p / 100)).alias(f"p{p}")
        for p in (10, 50, 90)
    ]
    return periods_df.select("brand", "period", "listings", *percentiles)


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each source's distinct ads and offers per month and overall, without running the merge.

    Writes two Theta sketches per source and month to ``distinct_sketches`` and computes the estimates from them.
    """
    monthly_df = (
        fingerprint_listings(
            repartition_small_scan(read_table(spark, data_dir, "feed_listings"))
        )
        .groupBy("source", utc_month("seen_at").alias("month"))
        .agg(
            count("*").alias("delivered"),
            theta_sketch_agg(normalize_ad_url(col("link")), _THETA_LOG_ENTRIES).alias(
                "links"
            ),
            theta_sketch_agg("fingerprint", _THETA_LOG_ENTRIES).alias("offers"),
        )
    )
    sketches_df = write_table(
        monthly_df, f"{output_folder(spark, out_dir)}/distinct_sketches"
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _THETA_LOG_ENTRIES)).alias(name)
        for name in ("links", "offers")
    ]
    return (
        _explode_periods(sketches_df)
        .groupBy("source", "period")
        .agg(F.sum("delivered").alias("delivered"), *estimates)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links, models and locations with a frequency of at least 1% in the feeds, using approximate top-k."""
    max_frequent_items = int(1 / _FREQUENT_SHARE) + 1

    def build_aggregations(field: str) -> list[Column]:
        top_k = call_function(
            "approx_top_k", col(field), lit(max_frequent_items), lit(_TRACKED_VALUES)
        )
        return [count(field).alias("total"), top_k.alias("leaders")]

    listings_df = read_table(spark, data_dir, "feed_listings")
    return (
        summarize_columns(
            listings_df, ("link", "model", "province_city"), "field", build_aggregations
        )
        .select("field", inline("leaders").alias("value", "estimate"), "total")
        .filter(
            col("value").isNotNull()
            & (col("estimate") >= col("total") * _FREQUENT_SHARE)
        )
    )


def approx_impute_medians(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric features with single-pass approximate medians, for tables too large for exact ones.

    Writes the medians to ``fill_values`` and the imputed rows to ``filled``.
    """
    folder = output_folder(spark, out_dir)
    df = features.split_train_test(
        features.prepare_comparison_rows(read_table(spark, data_dir, "market_listings"))
    )

    def build_aggregations(feature: str) -> list[Column]:
        training_value = when(features.is_training(), col(feature))
        return [
            count(training_value).alias("train_values"),
            count_if(col(feature).isNull()).alias("to_fill"),
            percentile_approx(training_value, 0.5, _MEDIAN_ACCURACY).alias(
                "fill_value"
            ),
        ]

    summary_df = summarize_columns(
        df, features.COMPARISON_FEATURES.numbers, "feature", build_aggregations
    )
    fill_values_df = write_table(summary_df, f"{folder}/fill_values")
    medians = {row.feature: row.fill_value for row in fill_values_df.collect()}
    write_table(features.impute_median(df, medians), f"{folder}/filled")
    return fill_values_df


def _explode_periods(monthly_df: DataFrame) -> DataFrame:
    """Explode each monthly row into two, with ``period`` set to ``YYYY-MM`` and ``all``."""
    return monthly_df.withColumn(
        "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
    )
