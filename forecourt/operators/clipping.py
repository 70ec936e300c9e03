"""Sigma clipping: iteratively remove price outliers from each group until none remain."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log, sqrt, stddev_pop

from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize, releases_scratch


@releases_scratch
def clip_prices(
    listings: DataFrame, keys: Sequence[str], deviations: float
) -> DataFrame:
    """Sigma-clip each group's positive prices on a log scale and summarize the remaining prices.

    Each iteration removes all prices more than ``deviations`` standard deviations from the mean; ``rounds``
    counts the iterations that removed any. The remaining prices always form a contiguous range, so an iteration
    only needs to read the count of each distinct price and write one row per group that has not yet converged.
    """
    price = col("price")
    log_mean = col("centre")
    threshold = deviations * col("deviation")
    price_counts = materialize(
        listings.groupBy(*keys, price).agg(count("*").alias("copies"))
    )
    group_stats = listings.groupBy(*keys).agg(
        count("*").alias("listings"),
        *_price_summary(lit(1)),
        avg(log(price)).alias("centre"),
        stddev_pop(log(price)).alias("deviation"),
    )
    max_distance = greatest(log("max_price") - log_mean, log_mean - log("min_price"))
    has_outlier = (col("min_price") < col("max_price")) & (max_distance > threshold)
    is_inlier = price.between(col("min_price"), col("max_price")) & (
        F.abs(log(price) - log_mean) <= threshold
    )

    converged_dfs = []
    while True:
        group_stats = materialize(group_stats)
        converged_dfs.append(
            group_stats.filter(~has_outlier).withColumn(
                "rounds", lit(len(converged_dfs))
            )
        )
        if group_stats.filter(has_outlier).isEmpty():
            break
        inliers = lookup_join(
            price_counts, group_stats.filter(has_outlier), keys, "inner", stored=True
        ).filter(is_inlier)
        group_stats = inliers.groupBy(*keys, "listings").agg(
            *_price_summary(col("copies")), *_updated_mean_and_stddev()
        )
    summary_cols = [
        "listings",
        "kept",
        "rounds",
        "mean_price",
        "min_price",
        "max_price",
    ]
    return materialize(
        reduce(DataFrame.unionByName, converged_dfs).select(*keys, *summary_cols)
    )


def _price_summary(weight: Column) -> list[Column]:
    return [
        F.sum(weight).alias("kept"),
        (F.sum(col("price").cast("double") * weight) / F.sum(weight)).alias(
            "mean_price"
        ),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def _updated_mean_and_stddev() -> list[Column]:
    """Return the weighted mean and stddev of log prices, computed around the previous mean for numerical stability."""
    offset = log("price") - col("centre")
    weight = col("copies")
    mean_offset, mean_sq_offset = (
        F.sum(value * weight) / F.sum(weight) for value in (offset, offset * offset)
    )
    stddev = sqrt(greatest(mean_sq_offset - mean_offset * mean_offset, lit(0.0)))
    return [(F.max("centre") + mean_offset).alias("centre"), stddev.alias("deviation")]
