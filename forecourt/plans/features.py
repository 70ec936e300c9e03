"""Jobs that build and profile features for the price models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expm1,
    inline_outer,
    log1p,
    lower,
    min_by,
    row_number,
    struct,
    trim,
)

from forecourt.ml import features
from forecourt.ml.evaluation import regression_metrics
from forecourt.ml.features import (
    AS_OF_YEAR,
    COMPARISON_FEATURES,
    PREDICTOR_FEATURES,
    SEED,
    TOP_MODELS,
    is_training,
)
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import output_folder, releases_scratch, write_table
from forecourt.sources.tables import read_requests, read_table


def comparison_frame(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Build model comparison features for priced listings: age, price per km, imputed and bucketed categories."""
    rows = features.prepare_comparison_rows(_read_listings(spark, data_dir), as_of_year)
    return rows.withColumn("price", col("price").cast("double"))


def top_models(
    spark: SparkSession, data_dir: str, limit: int = TOP_MODELS
) -> DataFrame:
    """Rank the most frequent car models among priced listings, with their cumulative market share."""
    priced = features.fill_categoricals(
        features.drop_incomplete(_read_listings(spark, data_dir), ["price"]), ["model"]
    )
    top_counts = features.top_categories(priced, "model", limit).withColumn(
        "market", priced.agg(count("*")).scalar()
    )
    rank_window = Window.partitionBy("market").orderBy(desc("listings"), "model")
    rank = row_number().over(rank_window)
    share = F.sum("listings").over(rank_window) / col("market")
    return top_counts.select(
        rank.alias("rank"), "model", "listings", share.alias("cumulative_share")
    )


def split_train_test(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign the 80/20 train/test split and the three cross-validation folds shared by all model jobs."""
    priced = features.drop_incomplete(_read_listings(spark, data_dir), ["price"])
    return features.split_train_test(priced, seed).select("listing_id", "split", "fold")


def impute_and_standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric features with training medians, then standardize using training statistics.

    Writes the statistics to ``scales`` for reuse on new data.
    """
    scaled = _fit_and_standardize(
        _read_split_rows(spark, data_dir), output_folder(spark, out_dir)
    )
    columns = [
        f"{name}_{suffix}"
        for suffix in ("filled", "z")
        for name in COMPARISON_FEATURES.numbers
    ]
    return scaled.select("listing_id", "split", *columns)


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index each categorical feature's training values for one-hot encoding. Test-only values get a null index.

    Writes ``vocabulary`` for reuse on new data.
    """
    return _fit_and_write_vocabulary(
        _read_split_rows(spark, data_dir), output_folder(spark, out_dir)
    )


@releases_scratch
def assemble_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble standardized and one-hot features into a vector per listing, and return one row per vector entry.

    Writes ``vectors``, with price, split and named entries, plus the fitted ``scales`` and ``vocabulary``.
    """
    folder = output_folder(spark, out_dir)
    rows = _read_split_rows(spark, data_dir)
    assembled = features.assemble_features(
        _fit_and_standardize(rows, folder),
        _fit_and_write_vocabulary(rows, folder),
        COMPARISON_FEATURES,
    )
    vectors = write_table(
        assembled.select("listing_id", "split", "price", "features", "entries"),
        f"{folder}/vectors",
    )
    return vectors.select("listing_id", inline_outer("entries"))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate baselines that predict each car model's mean training price, averaged on the raw and log scales."""
    group_keys = ["brand", "model"]
    priced = (
        _read_listings(spark, data_dir)
        .filter(col("price") >= 0)
        .select("listing_id", "price", *group_keys)
    )
    rows = features.split_train_test(
        features.fill_categoricals(priced, group_keys)
    ).drop("fold")
    training = rows.filter(is_training())
    means = struct(
        avg(col("price").cast("double")).alias("plain"),
        expm1(avg(log1p("price"))).alias("log"),
    )
    predictions = (
        lookup_join(
            rows, training.groupBy(*group_keys).agg(means.alias("means")), group_keys
        )
        .withColumn("means", coalesce("means", training.agg(means).scalar()))
        .select("split", "price", "means.*")
        .unpivot(["split", "price"], ["plain", "log"], "target", "predicted")
    )
    return regression_metrics(predictions, ["target", "split"])


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen categories in requests, which the predictor ignores, and suggest a known spelling if one exists."""
    categorical_cols = list(PREDICTOR_FEATURES.without("deal_tag").categories)
    category_keys = ["feature", "value"]
    known = (
        features.prepare_predictor_rows(_read_listings(spark, data_dir))
        .unpivot([], categorical_cols, *category_keys)
        .groupBy(*category_keys)
        .count()
    )
    requested = (
        features.prepare_scoring_rows(read_requests(spark, data_dir))
        .unpivot([], categorical_cols, *category_keys)
        .groupBy(*category_keys)
        .agg(count("*").alias("requests"))
    )
    normalized_value = lower(trim("value")).alias("plain")
    most_frequent_value = min_by("value", struct(-col("count"), "value"))
    suggestions = known.groupBy("feature", normalized_value).agg(
        most_frequent_value.alias("suggestion")
    )
    unseen = requested.join(known, category_keys, "left_anti").select(
        "*", normalized_value
    )
    return unseen.join(suggestions, ["feature", "plain"], "left").select(
        *category_keys, "requests", "suggestion"
    )


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_listings")


def _read_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_train_test(
        features.prepare_comparison_rows(_read_listings(spark, data_dir))
    )


def _fit_and_standardize(rows: DataFrame, folder: str) -> DataFrame:
    scaler_stats = write_table(
        features.fit_scaler(rows.filter(is_training()), COMPARISON_FEATURES.numbers),
        f"{folder}/scales",
    )
    return features.standardize(rows, scaler_stats)


def _fit_and_write_vocabulary(rows: DataFrame, folder: str) -> DataFrame:
    return write_table(
        features.fit_vocabulary(rows, COMPARISON_FEATURES.categories),
        f"{folder}/vocabulary",
    )
