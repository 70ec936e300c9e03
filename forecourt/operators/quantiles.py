"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when
from pyspark.sql.types import IntegralType

from forecourt.functions.numbers import log_bucket

# Buckets per unit on the log scale. A coarse bucket is 0.4% wide, so it holds few distinct integers.
_COARSE_BUCKET_SCALE = 1 << 8
_FINE_BUCKET_SCALE = 1 << 22


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Compute the non-null ``count`` and the named quantiles per key, using linear interpolation.

    Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This uses a
    histogram to find the bucket containing each target position, and sorts only those buckets.
    Non-integer types get a second, finer bucketing pass. Keys must not be null, and values must be finite.
    """
    positions = {
        name: (col("count") - 1) * quantile for name, quantile in quantiles.items()
    }
    value_counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, col(value).cast("double").alias("_value"))
        .agg(count("*").alias("_copies"))
        .withColumn("_start", lit(0))
    )
    partition_keys = list(keys)
    for resolution in (
        (_COARSE_BUCKET_SCALE,)
        if isinstance(rows.schema[value].dataType, IntegralType)
        else (_COARSE_BUCKET_SCALE, _FINE_BUCKET_SCALE)
    ):
        bucket_col = f"_band_{resolution}"
        bucketed = value_counts.withColumn(
            bucket_col, log_bucket(col("_value"), resolution)
        )
        value_counts = _filter_to_target_buckets(
            bucketed, partition_keys, bucket_col, positions.values()
        )
        partition_keys = [*partition_keys, bucket_col]
    ranked = value_counts.withColumn(
        "_start", _start_position(partition_keys, "_value")
    )
    return ranked.groupBy(*keys, "count").agg(
        *(_interpolate(position).alias(name) for name, position in positions.items())
    )


def _start_position(partition_keys: Sequence[str], order_col: str) -> Column:
    """Return a row's starting position in its group, given its window partition's offset in ``_start``."""
    return (
        col("_start")
        + F.sum("_copies").over(Window.partitionBy(*partition_keys).orderBy(order_col))
        - col("_copies")
    )


def _filter_to_target_buckets(
    value_counts: DataFrame,
    partition_keys: Sequence[str],
    bucket_col: str,
    positions: Iterable[Column],
) -> DataFrame:
    """Keep values whose bucket contains a target position, with the bucket's ``_start`` and the group's ``count``."""
    existing_cols = [
        name for name in ("_start", "count") if name in value_counts.columns
    ]
    histogram = value_counts.groupBy(*partition_keys, bucket_col, *existing_cols).agg(
        F.sum("_copies").alias("_copies")
    )
    if "count" not in existing_cols:
        histogram = histogram.withColumn(
            "count", F.sum("_copies").over(Window.partitionBy(*partition_keys))
        )
    start = col("_start")
    end = col("_start") + col("_copies")
    is_target = reduce(
        or_,
        [(start <= ceil(position)) & (floor(position) < end) for position in positions],
    )
    target_buckets = histogram.withColumn(
        "_start", _start_position(partition_keys, bucket_col)
    ).filter(is_target)
    return value_counts.drop(*existing_cols).join(
        target_buckets.drop("_copies"), [*partition_keys, bucket_col]
    )


def _interpolate(position: Column) -> Column:
    low, high = (
        F.max(when(col("_start") <= index, col("_value")))
        for index in (floor(position), ceil(position))
    )
    return low + (high - low) * (position - floor(position))
