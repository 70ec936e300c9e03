"""Feature engineering for the price models: derive, impute, split, scale and encode."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    desc,
    explode,
    from_json,
    greatest,
    lit,
    md5,
    stddev_pop,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from forecourt.functions.numbers import is_finite
from forecourt.functions.text import UNKNOWN, null_if_empty, or_unknown
from forecourt.operators.grouping import (
    sum_before,
    summarize_columns,
    with_running_aggregates,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import exact_quantiles

SEED = 42
NUM_FOLDS = 3
AS_OF_YEAR = 2025
TOP_MODELS = 40
OTHER = "Other"

# Asking prices below this are placeholders.
MIN_VALID_PRICE = 500

# Default values for columns missing from a request.
REQUEST_DEFAULTS = {
    "fuel": "Gas",
    "transmission": "Automatic",
    "province_city": UNKNOWN,
}

_TEST_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class FeatureSet:
    """The numeric and categorical input columns of a model."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.numbers + self.categories

    def without(self, feature: str | None) -> FeatureSet:
        return FeatureSet(
            numbers=tuple(name for name in self.numbers if name != feature),
            categories=tuple(name for name in self.categories if name != feature),
        )


PREDICTOR_FEATURES = FeatureSet(
    numbers=("year", "mileage_km"),
    categories=("brand", "model", "fuel", "transmission", "deal_tag", "province_city"),
)
COMPARISON_FEATURES = FeatureSet(
    numbers=("age", "mileage", "price_per_km"),
    categories=(
        "brand",
        "model_reduced",
        "fuel",
        "transmission",
        "deal_tag",
        "province_city",
    ),
)


def fill_categoricals(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls and missing columns with ``Unknown``."""
    return rows.withColumns(
        {
            name: or_unknown(name) if name in rows.columns else lit(UNKNOWN)
            for name in columns
        }
    )


def drop_incomplete(
    listings: DataFrame, required: Sequence[str] = ("price", "year", "mileage_km")
) -> DataFrame:
    for name in required:
        listings = listings.filter(col(name).isNotNull())
    return listings


def derive_age(year: Column, as_of_year: int) -> Column:
    """Return whole years since the model year: 0 for a future year, null for a missing or non-finite one."""
    return when(is_finite(year), greatest(as_of_year - year.cast("double"), lit(0.0)))


def derive_price_per_km(price: Column, mileage: Column) -> Column:
    """Return the price per kilometre. This leaks the label, so a model that uses it cannot score unpriced cars."""
    return when(mileage > 0, price / mileage)


def prepare_predictor_rows(listings: DataFrame) -> DataFrame:
    """Drop incomplete listings and fill missing categoricals for training the predictor."""
    return fill_categoricals(drop_incomplete(listings), PREDICTOR_FEATURES.categories)


def prepare_scoring_rows(cars: DataFrame) -> DataFrame:
    """Add the predictor's features to requests or listings. Empty categoricals and all deal tags become ``Unknown``."""
    raw_columns = {
        name: col(name) if name in cars.columns else lit(REQUEST_DEFAULTS.get(name, ""))
        for name in PREDICTOR_FEATURES.categories
    }
    filled = {
        name: or_unknown(null_if_empty(value)) for name, value in raw_columns.items()
    }
    return cars.withColumnRenamed("mileage", "mileage_km").withColumns(
        {**filled, "deal_tag": lit(UNKNOWN)}
    )


def top_categories(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """Return a column's most frequent values with their ``listings`` count, breaking ties by ascending value."""
    return (
        rows.groupBy(column)
        .agg(count("*").alias("listings"))
        .orderBy(desc("listings"), column)
        .limit(limit)
    )


def get_frequent_models(listings: DataFrame, limit: int = TOP_MODELS) -> list[str]:
    """Return the most frequent car models among priced listings."""
    priced_df = fill_categoricals(drop_incomplete(listings, ["price"]), ["model"])
    return [row.model for row in top_categories(priced_df, "model", limit).collect()]


def bucket_rare_categories(
    rows: DataFrame, column: str, top_values: Sequence[str]
) -> DataFrame:
    """Add ``<column>_reduced``, replacing values outside ``top_values`` with ``Other``."""
    return rows.withColumn(
        f"{column}_reduced",
        when(col(column).isin(top_values), col(column)).otherwise(OTHER),
    )


def add_comparison_features(
    cars: DataFrame, as_of_year: int, models: Sequence[str]
) -> DataFrame:
    """Add ``age``, ``mileage`` and ``model_reduced``, the derived features that do not depend on price."""
    derived = {
        "age": derive_age(col("year"), as_of_year),
        "mileage": col("mileage_km").cast("double"),
    }
    return bucket_rare_categories(cars, "model", models).withColumns(derived)


def prepare_comparison_rows(
    listings: DataFrame, as_of_year: int = AS_OF_YEAR, top_models: int = TOP_MODELS
) -> DataFrame:
    """Return the id, ``COMPARISON_FEATURES``, title and price of every priced listing."""
    filled_df = fill_categoricals(
        drop_incomplete(listings, ["price"]), [*PREDICTOR_FEATURES.categories, "title"]
    )
    features_df = add_comparison_features(
        filled_df, as_of_year, get_frequent_models(listings, top_models)
    )
    features_df = features_df.withColumn(
        "price_per_km", derive_price_per_km(col("price"), col("mileage_km"))
    )
    return features_df.select(
        "listing_id", *COMPARISON_FEATURES.names, "title", "price"
    )


def assign_fold(seed: int = SEED) -> Column:
    return (_listing_hash(f"fold:{seed}:") % NUM_FOLDS).cast("int")


def replicate_to_other_folds(listings: DataFrame) -> DataFrame:
    """Replicate each listing to every ``fold`` except its own, giving each fold its out-of-fold training rows."""
    return listings.withColumn(
        "fold", explode(array_remove(lit(list(range(NUM_FOLDS))), col("fold")))
    )


def split_train_test(listings: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``split`` column and assign a ``fold`` to training rows.

    Both are derived from a hash of the listing id. Unlike ``randomSplit``, the assignment is the same on any
    cluster and stays stable when other rows are added or removed.
    """
    is_test = _listing_hash(f"{seed}:") % _TEST_SPLIT_MODULUS == 0
    split_df = listings.withColumn("split", when(is_test, "test").otherwise("train"))
    return split_df.withColumn("fold", when(is_training(), assign_fold(seed)))


def prepare_log_price_rows(
    listings: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return comparison rows with a non-negative price and a train/test split, for modelling ``ln(1 + price)``."""
    return split_train_test(
        prepare_comparison_rows(listings, as_of_year).filter(col("price") >= 0)
    )


def is_training() -> Column:
    return col("split") == "train"


def feature_medians(
    train_df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median`` of each ``feature`` per key, omitting features with no values."""
    long_df = train_df.unpivot(list(keys), list(features), "feature", "value")
    return exact_quantiles(long_df, [*keys, "feature"], "value", median=0.5).drop(
        "count"
    )


def fit_medians(train_df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    return dict(feature_medians(train_df, features).collect())


def impute_median(rows: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    return rows.withColumns(
        {name: coalesce(name, lit(median)) for name, median in medians.items()}
    )


def fit_scaler(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the ``median`` per ``feature``, then its ``mean`` and population ``deviation`` after imputation."""
    medians = fit_medians(train_df, features)

    def build_aggregates(name: str) -> list[Column]:
        median = lit(medians.get(name)).cast("double")
        return [
            median.alias("median"),
            avg(name).alias("mean"),
            stddev_pop(name).alias("deviation"),
        ]

    return summarize_columns(
        impute_median(train_df, medians), features, "feature", build_aggregates
    )


def standardize(rows: DataFrame, scaler_stats: DataFrame) -> DataFrame:
    """Add the imputed ``<feature>_filled`` and z-score ``<feature>_z`` for each row returned by ``fit_scaler``."""
    columns = {}
    for stats in scaler_stats.collect():
        filled = (
            lit(None).cast("double")
            if stats.median is None
            else coalesce(stats.feature, lit(stats.median))
        )
        columns[f"{stats.feature}_filled"] = filled
        columns[f"{stats.feature}_z"] = (filled - (stats.mean or 0.0)) / (
            stats.deviation or 1.0
        )
    return rows.withColumns(columns)


def index_values(
    df: DataFrame, key_col: str, value_col: str, condition: Column
) -> DataFrame:
    """Add ``slot``, a per-key index of the values matching ``condition`` in code point order; null for the rest."""
    indexed_df = with_running_aggregates(
        df, [key_col], [value_col], slot=sum_before(condition.cast("int"))
    )
    return indexed_df.withColumn("slot", when(condition, col("slot").cast("int")))


def fit_vocabulary(split_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``slot`` and row counts per ``feature`` and ``value``. Test-only values get a null slot."""
    counts_df = (
        split_df.unpivot("split", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count_if(is_training()).alias("train_rows"),
            count_if(~is_training()).alias("test_rows"),
        )
    )
    indexed_df = index_values(counts_df, "feature", "value", col("train_rows") > 0)
    return indexed_df.select("feature", "value", "slot", "train_rows", "test_rows")


def one_hot_encode(
    rows: DataFrame, vocabulary: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_slot``, the active one-hot index, or null for a value outside the stored vocabulary."""
    for name in features:
        slots_df = (
            vocabulary.filter(col("feature") == name)
            .select("value", "slot")
            .toDF(name, f"{name}_slot")
        )
        rows = lookup_join(rows, slots_df, [name], stored=True)
    return rows


def assemble_features(
    rows: DataFrame, vocabulary: DataFrame, features: FeatureSet
) -> DataFrame:
    """Add the sparse vector ``features``: numeric features, then a one-hot block per categorical feature.

    ``entries`` holds the same data as (position, name, value) structs. Numeric features are read from ``<name>_z``.
    """
    cardinalities = dict(vocabulary.groupBy("feature").agg(count("slot")).collect())

    def build_entry(position: Column, name: Column, value: Column) -> Column:
        return struct(
            position.alias("position"), name.alias("name"), value.alias("value")
        )

    entries = [
        build_entry(lit(i), lit(name), col(f"{name}_z"))
        for i, name in enumerate(features.numbers)
    ]
    size = len(entries)
    for name in features.categories:
        entries.append(
            build_entry(
                col(f"{name}_slot") + size, concat(lit(f"{name}="), name), lit(1.0)
            )
        )
        size += cardinalities.get(name, 0)
    active_entries = F.filter(
        array(*entries), lambda entry: entry["position"].isNotNull()
    )
    encoded_df = one_hot_encode(rows, vocabulary, features.categories).withColumn(
        "entries", active_entries
    )
    values = transform(
        "entries.value", lambda value: coalesce(value, lit(float("nan")))
    )
    return encoded_df.withColumn(
        "features", sparse_vector(size, col("entries.position"), values)
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector. A struct cannot be cast to one, but ``from_json`` builds it within the JVM."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


def _listing_hash(salt: str) -> Column:
    digest = md5(concat(lit(salt), col("listing_id").cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")
