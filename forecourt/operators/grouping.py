"""Per-group ranking and aggregation that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from forecourt.sources.storage import materialize


def top_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies a window group limit on both sides of the shuffle, so a hot key
    shuffles at most ``limit`` rows per input partition.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def summarize_columns(
    rows: DataFrame,
    columns: Sequence[str],
    label_col: str,
    build_aggregates: Callable[[str], Sequence[Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``columns`` in a single pass into one row per key and column, with the column name in ``label_col``."""
    summaries = array(
        *(
            struct(lit(name).alias(label_col), *build_aggregates(name))
            for name in columns
        )
    )
    return (
        rows.groupBy(*keys)
        .agg(summaries.alias("_summaries"))
        .select(*keys, inline("_summaries"))
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's rows that precede the current row, or follow it if ``after`` is set."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    after: bool = False

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        # Reverse the sort for ``after``: an unbounded preceding frame is computed in one pass; a following one is not.
        window = Window.partitionBy(*keys).orderBy(
            *(desc(name) if self.after else name for name in order)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, returning 0 for a group's first row."""
    return RunningAggregate(
        F.sum,
        lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
        value,
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows, giving the row's zero-based index in its group."""
    return sum_before(lit(1))


def min_before(value: Column) -> RunningAggregate:
    return RunningAggregate(F.min, least, value)


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, value)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(F.min, least, value, after=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, in ascending ``order``, without sorting a hot key in one task.

    Rows are range-partitioned evenly, so a hot key spans several partitions. Each partition is sorted
    independently and combined with the key's partial aggregates from the others. Keys must not be null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]
    partials = partitioned.groupBy(*partition_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover = partials.select(
        *partition_keys,
        count("*").over(Window.partitionBy(*keys)).alias("_ranges"),
        *(
            agg.over(col(name), keys, ["_range"]).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    running_cols = [
        agg.combine(
            agg.over(agg.value, partition_keys, order), col(f"_carried_{name}")
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    # Only a partition's first and last keys can span partitions, so this broadcasts at most two rows per partition.
    boundary_carryover = broadcast(carryover.filter(col("_ranges") > 1))
    return partitioned.join(boundary_carryover, partition_keys, "left").select(
        *rows.columns, *running_cols
    )
