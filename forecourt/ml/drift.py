"""Measure feature drift in each period against a baseline of all earlier periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from forecourt.ml.features import FeatureSet
from forecourt.operators.grouping import sum_before, with_running_aggregates
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize

_COMPARISON_KEYS = ["period", "feature"]


def drift_by_period(rows: DataFrame, features: FeatureSet) -> DataFrame:
    """Return ``rows``, ``earlier_rows``, ``distance`` and ``unseen`` per ``feature`` and ``period`` after the first.

    The distance is exact: Kolmogorov-Smirnov for numeric features and total variation for categorical ones. ``unseen``
    counts rows with a category missing from the baseline or a numeric value outside its range. Values must not be null.
    Rows are pre-aggregated by value, and cumulative distributions are computed over balanced ranges to avoid a
    single-partition sort.
    """
    periods = sorted(row.period for row in rows.select("period").distinct().collect())
    comparison_periods = lit(periods[1:]).cast(f"array<{dict(rows.dtypes)['period']}>")
    current_count = col("now")
    baseline_count = col("before")

    def abs_proportion_diff(current: Column, baseline: Column) -> Column:
        return F.abs(current / col("rows") - baseline / col("earlier_rows"))

    def aggregate_drift(
        counts_df: DataFrame, distance: Column, is_unseen: Column
    ) -> DataFrame:
        unseen_count = F.sum(when(is_unseen, current_count).otherwise(0)).alias(
            "unseen"
        )
        return counts_df.groupBy(*_COMPARISON_KEYS, "rows", "earlier_rows").agg(
            distance.alias("distance"), unseen_count
        )

    numeric_df = _count_current_and_baseline(rows, features.numbers, comparison_periods)
    numeric_df = with_running_aggregates(
        numeric_df,
        _COMPARISON_KEYS,
        ["value"],
        now_below=sum_before(current_count),
        before_below=sum_before(baseline_count),
    )
    current_cumulative = col("now_below") + current_count
    baseline_cumulative = col("before_below") + baseline_count
    is_out_of_range = (baseline_cumulative == 0) | (
        col("before_below") == col("earlier_rows")
    )
    return aggregate_drift(
        numeric_df,
        F.max(abs_proportion_diff(current_cumulative, baseline_cumulative)),
        is_out_of_range,
    ).unionByName(
        aggregate_drift(
            _count_current_and_baseline(rows, features.categories, comparison_periods),
            F.sum(abs_proportion_diff(current_count, baseline_count)) / 2,
            baseline_count == 0,
        )
    )


def _count_current_and_baseline(
    rows: DataFrame, feature_names: Sequence[str], periods: Column
) -> DataFrame:
    """Count rows per feature ``value`` in each period (``now``) and its baseline (``before``), with totals for both."""
    source_period = col("own_period")
    count = col("count")
    counts_df = materialize(
        rows.unpivot("period", list(feature_names), "feature", "value")
        .groupBy(col("period").alias("own_period"), "feature", "value")
        .count()
        .withColumn(
            "period", explode(F.filter(periods, lambda period: period >= source_period))
        )
        .groupBy(*_COMPARISON_KEYS, "value")
        .agg(
            F.sum(when(source_period == col("period"), count).otherwise(0)).alias(
                "now"
            ),
            F.sum(when(source_period < col("period"), count).otherwise(0)).alias(
                "before"
            ),
        )
    )
    totals_df = counts_df.groupBy(*_COMPARISON_KEYS).agg(
        F.sum("now").alias("rows"), F.sum("before").alias("earlier_rows")
    )
    return lookup_join(counts_df, totals_df, _COMPARISON_KEYS)
