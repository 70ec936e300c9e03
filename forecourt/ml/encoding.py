"""Encode listing features as integer codes for tree models.

Numeric features are encoded as quantile bins, computed from counts over all training rows. Categorical features are
encoded as 64-bit hashes of their text, and trees split on them by equality only. In effect, every category gets its own
indicator however rare it is, unseen categories match none, and there is no vocabulary to collect or broadcast.

A table can hold multiple samples, such as folds, brands or months. Preprocessing and training are independent for each
sample, but all samples share each pass over the table.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from forecourt.functions.numbers import (
    is_finite,
    log_bucket,
    stable_sum,
    widen_to_decimal,
)
from forecourt.ml.features import PREDICTOR_FEATURES, FeatureSet
from forecourt.ml.histograms import Block, index_codes, quantize
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import exact_quantiles
from forecourt.sources.journal import Journal, entry_name
from forecourt.sources.storage import enable_checkpoints

MAX_BINS = 255
DEFAULT_SAMPLE = ""

# Log buckets are narrow enough to distinguish model years. Each bin is a union of these buckets.
_BUCKETS_PER_LOG_UNIT = 1 << 13
_MAX_BLOCK_ROWS = 100_000


@dataclass(frozen=True)
class Preparation:
    """Feature and label preprocessing settings for a model.

    The label is ``price``, or ``ln(1 + price)`` with ``log_target``. With ``impute``, missing or non-finite numeric
    values are replaced by the training median, or 0 if there is none. Otherwise, rows with such values are excluded
    from training and get no prediction.
    """

    features: FeatureSet = PREDICTOR_FEATURES
    log_target: bool = False
    impute: bool = False
    max_bins: int = MAX_BINS

    def encode(
        self, rows: DataFrame, by: str | None, profiles_df: DataFrame
    ) -> DataFrame:
        """Add each row's sample ``_profile`` and feature ``_codes``, using null where either is unavailable."""
        keyed_df = rows.withColumn("_sample", _sample_name(by))
        numeric_cols = self.features.numbers
        encoded_df = lookup_join(keyed_df, profiles_df, ["_sample"], stored=True)
        temp_cols = {}
        for name in numeric_cols:
            value = when(is_finite(col(name)), col(name).cast("double"))
            feature_stats = try_element_at("_profile.scales", lit(name))
            value = (
                coalesce(value, feature_stats["median"], lit(0.0))
                if self.impute
                else value
            )
            temp_cols |= {
                f"_value_{name}": value,
                f"_edges_{name}": feature_stats["edges"],
                f"_below_{name}": lit(0),
            }

        # Binary search with one projection per step. Spark's codegen fuses these into the join and reads the bin edges
        # in place, whereas a higher-order function would copy all the edges into every row.
        encoded_df = encoded_df.withColumns(temp_cols)
        for bit in reversed(range(self.max_bins.bit_length())):
            encoded_df = encoded_df.withColumns(
                {
                    f"_below_{name}": _bin_search_step(name, 1 << bit)
                    for name in numeric_cols
                }
            )
        bins = (
            when(isnotnull(f"_value_{name}"), col(f"_below_{name}").cast("bigint"))
            for name in numeric_cols
        )
        codes = array(*bins, *map(xxhash64, self.features.categories))
        is_encodable = col("_profile").isNotNull() & self.can_read()
        profile = col("_profile").dropFields("scales")
        return encoded_df.withColumns(
            {"_codes": when(is_encodable, codes), "_profile": profile}
        ).drop("_sample", *temp_cols)

    def can_read(self) -> Column:
        return lit(self.impute) | least(
            lit(True), *(is_finite(col(name)) for name in self.features.numbers)
        )

    def label(self) -> Column:
        return log1p("price") if self.log_target else col("price")

    def price(self, label: Column) -> Column:
        """Convert a label to a price, clipped to the range in the sample profile added by ``encode``."""
        price = expm1(label) if self.log_target else label
        min_price = col("_profile.low")
        max_price = col("_profile.high")
        return when(label.isNotNull(), greatest(min_price, least(max_price, price)))


class SampleSummary(NamedTuple):
    """A sample's row count, label ``mean``, price range and order-independent content ``digest``."""

    name: str
    rows: int
    mean: float
    low: float
    high: float
    digest: str


class TrainingSet:
    """Rows labeled with a price, grouped into one sample per value of the ``by`` column and indexed by sorted name.

    The driver holds one summary row per sample. Medians and bin edges are stored in a journal table.
    """

    def __init__(
        self,
        rows: DataFrame,
        preparation: Preparation,
        by: str | None,
        journal: Journal,
    ) -> None:
        features = preparation.features
        self.preparation = preparation
        self.by = by
        self.journal = journal
        self._rows = rows.filter(
            col("price").isNotNull() & preparation.can_read()
        ).select(
            _sample_name(by).alias("name"),
            *(col(name).cast("double") for name in ("price", *features.numbers)),
            *features.categories,
        )
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = (
            expr for name in ("price", *features.names) for expr in (isnull(name), name)
        )
        summaries_df = (
            self._rows.dropna(subset="name")
            .groupBy("name")
            .agg(
                count("*"),
                stable_sum(preparation.label()) / count("*"),
                F.min("price"),
                F.max("price"),
                F.sum(widen_to_decimal(xxhash64(*hash_inputs))).cast("string"),
            )
        )
        self.samples = sorted(
            SampleSummary(*summary) for summary in summaries_df.collect()
        )
        self.profiles = entry_name("profiles", preparation, self.samples)
        journal.record_table(self.profiles, self._profiles)

    def identity(self, sample: int) -> tuple:
        """Return a cache key covering all inputs to a fit on this sample except the learner."""
        return self.preparation, self.samples[sample].rows, self.samples[sample].digest

    @contextmanager
    def blocks(
        self, samples: Sequence[int], min_block_rows: int
    ) -> Iterator[tuple[RDD[tuple], int]]:
        """Yield the samples' rows as a cached, checkpointed RDD of blocks, and the maximum block count per sample.

        Duplicate rows are aggregated into counts before hash partitioning, so data skew cannot create oversized blocks.
        When samples span multiple blocks, they are concatenated and split evenly to balance the load across cores.
        """
        spark = self.journal.spark
        sizes = np.array([self.samples[sample].rows for sample in samples])
        num_cores = spark.sparkContext.defaultParallelism
        target_blocks = num_cores * math.ceil(
            sizes.sum() / (num_cores * _MAX_BLOCK_ROWS)
        )
        block_rows = min(
            max(math.ceil(sizes.sum() / target_blocks), min_block_rows), _MAX_BLOCK_ROWS
        )
        starts = (
            np.cumsum(sizes) - sizes
            if sizes.max() > block_rows
            else np.arange(len(sizes)) * block_rows
        )
        first_blocks = starts // block_rows
        last_blocks = (starts + sizes - 1) // block_rows
        num_partitions = int(
            min(last_blocks[-1] + 1, max(2 * num_cores, 2 * sizes.sum() // block_rows))
        )
        layout = pa.table(
            {
                "sample": list(samples),
                "start": starts,
                "size": sizes,
                "first": first_blocks,
            }
        )
        deduplicated_df = (
            self.preparation.encode(
                self._rows, "name", self.journal.table(self.profiles)
            )
            .groupBy(
                col("_profile.sample").alias("sample"),
                "_codes",
                self.preparation.label().alias("label"),
            )
            .agg(count("*").alias("copies"))
            .withColumn("key", xxhash64("_codes", "label"))
        )
        blocks_df = (
            deduplicated_df.join(spark.createDataFrame(layout), "sample")
            .withColumn(
                "block",
                floor((col("start") + pmod("key", "size")) / block_rows).cast("int"),
            )
            .withColumn("shard", col("block") - col("first"))
            .select("block", "sample", "shard", "_codes", "label", "copies", "key")
            .repartitionById(num_partitions, "block")
            .groupBy("block", "sample")
            .applyInArrow(lambda rows: _serialize_block(rows), "block binary")
        )
        enable_checkpoints(spark)
        blocks = blocks_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        blocks.checkpoint()
        try:
            yield blocks, int((last_blocks - first_blocks).max()) + 1
        finally:
            blocks.unpersist()

    def _profiles(self) -> DataFrame:
        """Build each sample's profile: index, row count, price range, and numeric feature medians and bin edges."""
        numeric_cols = list(self.preparation.features.numbers)
        values_df = self._rows.unpivot("name", numeric_cols, "feature", "value").filter(
            is_finite(col("value"))
        )
        stats_df = _compute_bin_edges(values_df, self.preparation.max_bins)
        if self.preparation.impute:
            stats_df = stats_df.join(
                exact_quantiles(values_df, ["name", "feature"], "value", median=0.5),
                ["name", "feature"],
            )
        else:
            stats_df = stats_df.withColumn("median", lit(None).cast("double"))
        map_entries = collect_list(struct("feature", struct("median", "edges")))
        summaries = pa.Table.from_pylist(
            [
                {"sample": sample_idx, **sample._asdict()}
                for sample_idx, sample in enumerate(self.samples)
            ],
            pa.schema(
                {
                    "name": "string",
                    "sample": "int64",
                    "rows": "int64",
                    "low": "double",
                    "high": "double",
                }
            ),
        )
        return (
            self.journal.spark.createDataFrame(summaries)
            .join(
                stats_df.groupBy("name").agg(
                    map_from_entries(map_entries).alias("scales")
                ),
                "name",
                "left",
            )
            .select("name", struct("sample", "rows", "low", "high", "scales"))
            .toDF("_sample", "_profile")
            .hint("rebalance")
        )


def _sample_name(by: str | None) -> Column:
    return col(by).cast("string") if by else lit(DEFAULT_SAMPLE)


def _bin_search_step(number: str, step: int) -> Column:
    """Advance a feature's bin index by ``step`` if that many more edges are below its value. Null edges add nothing."""
    bin_idx, edges, value = (
        col(f"_{prefix}_{number}") for prefix in ("below", "edges", "value")
    )
    return bin_idx + when(get(edges, bin_idx + (step - 1)) < value, step).otherwise(0)


def _compute_bin_edges(values: DataFrame, max_bins: int) -> DataFrame:
    """Compute the ``edges`` of approximately equal-frequency bins. Low-cardinality features get a bin per log bucket."""
    feature_window = Window.partitionBy("name", "feature")
    ordered_window = feature_window.orderBy("band")
    row_count = col("rows")
    quantile_bin = floor(
        (F.sum(row_count).over(ordered_window) - row_count / 2)
        * max_bins
        / F.sum(row_count).over(feature_window)
    )
    midpoint = lag("high").over(ordered_window) / 2 + col("low") / 2
    return (
        values.groupBy(
            "name",
            "feature",
            log_bucket(col("value"), _BUCKETS_PER_LOG_UNIT).alias("band"),
        )
        .agg(
            count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "bin",
            when(count("*").over(feature_window) <= max_bins, col("band")).otherwise(
                quantile_bin
            ),
        )
        .withColumn(
            "edge", when(lag("bin").over(ordered_window) != col("bin"), midpoint)
        )
        .groupBy("name", "feature")
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )


def _serialize_block(rows: pa.Table) -> pa.Table:
    """Pickle a block into a single binary value to avoid creating a Python object per row."""
    rows = rows.sort_by("key")
    codes = np.ascontiguousarray(
        rows["_codes"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).T
    )
    labels, weights, keys = (
        rows[name].to_numpy() for name in ("label", "copies", "key")
    )
    block_key = rows["sample"][0].as_py(), rows["shard"][0].as_py()
    block = Block(
        *block_key,
        codes,
        *index_codes(codes),
        quantize(labels),
        weights,
        keys.view(np.uint64),
    )
    return pa.table({"block": [pickle.dumps(tuple(block))]})
