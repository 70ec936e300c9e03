"""Test that features are encoded with their sample's bins and that encoded rows omit the bin edges."""

import numpy as np
from pyspark.sql.functions import col, lit

from forecourt.ml.encoding import Preparation, TrainingSet
from forecourt.ml.features import FeatureSet
from forecourt.ml.histograms import Block
from forecourt.sources.journal import Journal


def test_encode_assigns_bin_indices_and_drops_bin_edges(spark):
    config = Preparation(FeatureSet(("mileage_km",), ()))
    listings = spark.range(1000).select(
        col("id").alias("mileage_km"), lit(900).alias("price")
    )
    training_set = TrainingSet(listings, config, None, Journal.at(spark))
    profiles = training_set.journal.table(training_set.profiles)
    bin_edges = profiles.first()["_profile"].scales["mileage_km"].edges

    cars = spark.range(-4, 2004).select((col("id") / 2).alias("mileage_km"))
    encoded = config.encode(cars, None, profiles)
    assert all(
        row["_codes"] == [np.searchsorted(bin_edges, row.mileage_km)]
        for row in encoded.collect()
    )
    assert (
        len(bin_edges) == 254 and "scales" not in encoded.select("_profile.*").columns
    )


def test_binning_uses_whole_stage_codegen(spark):
    config = Preparation(FeatureSet(("mileage_km",), ()))
    listings = spark.range(50).select(
        col("id").alias("mileage_km"), lit(900).alias("price")
    )
    training_set = TrainingSet(listings, config, None, Journal.at(spark))
    encoded = config.encode(
        listings, None, training_set.journal.table(training_set.profiles)
    )
    assert [row["_codes"] for row in encoded.collect()] == [
        [code] for code in range(50)
    ]
    plan = (
        encoded._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert all("*(" in line for line in plan.splitlines() if "Project [" in line)


def test_blocks_are_columnar_and_count_duplicate_rows(spark):
    listings = spark.range(90).select(
        (col("id") % 30).alias("mileage_km"), (col("id") % 30 + 500).alias("price")
    )
    training_set = TrainingSet(
        listings, Preparation(FeatureSet(("mileage_km",), ())), None, Journal.at(spark)
    )
    with training_set.blocks([0], min_block_rows=100) as (blocks, _):
        block = Block(*blocks.first())
        rows_sent_to_python = blocks.prev.count()
    assert sorted(zip(block.codes[0], block.labels, block.copies)) == [
        (code, code + 500, 3) for code in range(30)
    ]
    assert rows_sent_to_python == 1
