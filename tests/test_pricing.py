"""Tests that price models satisfy their invariants and outperform simple baselines on held-out listings."""

import json
import math
from functools import reduce
from statistics import mean, median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from forecourt.ml.features import (
    PREDICTOR_FEATURES,
    prepare_scoring_rows,
    prepare_predictor_rows,
    split_train_test,
)
from forecourt.ml.learners import Forest
from forecourt.ml.predictor import (
    fit_predictor,
    fit_price_model,
    load_model,
    save_model,
    score_listings,
)
from forecourt.plans import features, features_sql
from forecourt.sources.tables import read_requests, read_table
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, group_rows, collect_rows
from tests.support.tables import Tables

REQUIRED_FIELDS_NOT_NULL = (
    "price IS NOT NULL AND year IS NOT NULL AND mileage_km IS NOT NULL"
)


def split_listings(tables, condition=REQUIRED_FIELDS_NOT_NULL):
    rows = tables.sql(
        f"FROM market_listings JOIN ({features_sql.SPLIT_TRAIN_TEST}) USING (listing_id) WHERE {condition}"
    )
    return [
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    ]


def has_valid_features(request):
    return all(
        request[name] is not None and math.isfinite(request[name])
        for name in ("year", "mileage")
    )


def assert_price_in_training_range(request, training_prices):
    if training_prices and has_valid_features(request):
        assert min(training_prices) <= request["fair_price"] <= max(training_prices)
    else:
        assert request["fair_price"] is None


def join_with_inputs(result, rows, key):
    """Join each result row to its input row on `key`, asserting exactly one result per input."""
    inputs, result = {row[key]: row for row in rows}, collect_rows(result)
    assert sorted(row[key] for row in result) == sorted(inputs)
    return [inputs[row[key]] | row for row in result]


def median_absolute_error(rows, estimate):
    return median(abs(row["price"] - row.get(estimate, estimate)) for row in rows)


@pytest.fixture(scope="module")
def learnable(tmp_path_factory):
    """Create edge-case tables with 1% price outliers. At 10%, outliers heavily bias every mean log price."""
    rows = generate_edge_case_tables()
    rows["market_listings"] = [
        row
        for row in rows["market_listings"]
        if 500 < (row["price"] or 0) < 1_000_000 or row["listing_id"] % 10 == 0
    ]
    return Tables.create(tmp_path_factory.mktemp("learnable"), **rows)


def test_missing_request_columns_get_defaults_but_null_values_do_not(spark, tmp_path):
    tables = Tables.create(tmp_path, price_requests=[{"request_id": 1, "model": ""}])
    file = tmp_path / "price_requests.parquet" / "0.parquet"
    pq.write_table(pq.read_table(file).drop_columns(["fuel", "province_city"]), file)
    scoring_row = (
        prepare_scoring_rows(read_requests(spark, tables.path))
        .select(*PREDICTOR_FEATURES.categories)
        .first()
    )
    assert scoring_row.asDict() == dict.fromkeys(
        PREDICTOR_FEATURES.categories, "Unknown"
    ) | {"fuel": "Gas"}


def test_predictions_are_unchanged_by_row_order_and_save_load_round_trip(
    spark, awkward, tmp_path
):
    training_df = prepare_predictor_rows(
        read_table(spark, awkward.path, "market_listings")
    )
    scoring_df = prepare_scoring_rows(read_requests(spark, awkward.path))
    save_model(fit_price_model(training_df.repartition(5), Forest(5, 6)), str(tmp_path))
    models = load_model(spark, tmp_path), fit_price_model(training_df, Forest(5, 6))
    assert_same_rows(
        *(
            score_listings(model, scoring_df).select("request_id", "fair_price")
            for model in models
        ),
        tolerance=0,
    )


def test_duplicate_listings_contribute_to_sample_weight(spark):
    rows = [(2020, "Arlo", 30_000)] * 90 + [(2020, "Lo", 20_000)] * 10
    rows += [(2010, "Arlo", 6_000), (2010, "Arlo", 3_000)] * 20
    listings_df = spark.createDataFrame(rows, "year int, model string, price long")
    listings_df = prepare_predictor_rows(listings_df.withColumn("mileage_km", lit(1)))
    stumps = Forest(trees=200, max_depth=1)
    avg_price_df = (
        score_listings(fit_price_model(listings_df, stumps), listings_df)
        .groupBy("year")
        .avg("fair_price")
    )
    # The tolerance allows for resampling noise. If duplicates counted once, the 2020 mean would be 25,000.
    assert dict(avg_price_df.collect()) == pytest.approx(
        {2020: 29_000, 2010: 4_500}, abs=500
    )


def test_predicts_price_for_rare_category_in_high_cardinality_feature(spark):
    model_code = when(col("id") < 12, 700).otherwise(col("id") % 1500 * 2 + 1)
    columns = {
        "model": model_code.cast("string"),
        "price": 5000 + 10 * model_code,
        "year": lit(2020),
        "mileage_km": lit(1),
    }
    listings_df = prepare_predictor_rows(spark.range(24_000).withColumns(columns))
    predictions = score_listings(
        fit_price_model(listings_df, Forest(trees=20)),
        listings_df.drop("id").distinct(),
    ).collect()
    assert len(predictions) == 1501 and [
        row.fair_price for row in predictions
    ] == pytest.approx([row.price for row in predictions])


def test_single_training_row_gives_constant_predictions(spark, awkward):
    training_df = prepare_predictor_rows(
        spark.sql("SELECT 900 AS price, 2020 AS year, 1 AS mileage_km")
    )
    predictions_df = score_listings(
        fit_predictor(training_df),
        prepare_scoring_rows(read_requests(spark, awkward.path)),
    )
    assert {row.fair_price for row in predictions_df.collect()} == {900, None}


def test_stored_vectors_match_feature_entries(spark, awkward, tmp_path):
    entries = group_rows(
        collect_rows(features.assemble_features(spark, awkward.path, tmp_path)),
        "listing_id",
    )
    vectors = spark.read.parquet(str(tmp_path / "vectors")).collect()
    vocabulary_size = spark.read.parquet(str(tmp_path / "vocabulary")).dropna().count()
    assert len(vectors) == len(entries) and {row.features.size for row in vectors} == {
        3 + vocabulary_size
    }
    for row in vectors:
        stored = dict(zip(row.features.indices.tolist(), row.features.values))
        assert stored == {
            entry["position"]: entry["value"] for entry in entries[row.listing_id,]
        }
