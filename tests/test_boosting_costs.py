"""Test the cost, partition balance and histogram correctness of boosting passes on synthetic data."""

import pickle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from forecourt.ml import boosting, encoding, histograms
from forecourt.ml.histograms import (
    LEAF,
    LEAF_CODE,
    Block,
    HistogramBuilder,
    histogram,
    index_codes,
    quantize,
    to_local_indices,
)
from tests.test_trees import build_training_set


def generate_block(rows, cardinalities=(30, 300, 1, 3, 5, 40)):
    rng = np.random.default_rng(7)
    codes = np.stack(
        [3 * rng.integers(0, cardinality, rows) for cardinality in cardinalities]
    )
    labels = quantize(rng.normal(0, 2, rows))
    weights = rng.integers(1, 4, rows)
    return Block(
        0,
        0,
        codes,
        *index_codes(codes),
        labels,
        weights,
        np.arange(rows, dtype=np.uint64),
    )


@pytest.mark.parametrize("rows", [1, 50, 20_000])
@pytest.mark.parametrize(
    ("outlier", "most_copies"), [(0, 1), (-1000.25, 1), (2.0**62, 1), (0, 10**12)]
)
def test_histogram_builder_matches_direct_histogram(rows, outlier, most_copies):
    block = generate_block(rows)
    nodes = (np.arange(rows) % 11 * 2).astype(np.uint8)
    block.labels[0], block.copies[-1] = outlier, most_copies
    builder = HistogramBuilder(
        block.alphabets, to_local_indices(block.alphabets, block.slots), block.copies
    )
    expected = histogram(
        block.alphabets,
        block.slots,
        nodes.astype(np.int64) + 256,
        block.copies,
        block.labels,
    )
    assert np.array_equal(builder.histogram(nodes, 256, block.labels)[1:], expected[1:])


def test_boosting_pass_uses_compact_blocks_and_crosses_low_cardinality_features(
    monkeypatch,
):
    block = generate_block(20_000)
    residual_block = boosting._init_residuals([0], [0.0], tuple(block))
    assert len(pickle.dumps(residual_block)) < 22 * 20_000
    assert histograms._group_features_to_cross(
        list(map(len, block.alphabets)), 100
    ) == [[2, 3, 4], [0], [5], [1]]

    monkeypatch.setattr(histograms, "_tally", lambda *_: 1 / 0)
    first_tree = boosting._init_ensemble(boosting.Boosting(rounds=1))
    [(_, root_histogram)] = boosting._count(
        {0: (np.array([0]), *first_tree)}, 2, residual_block
    )
    assert root_histogram[2].sum() == len(block.alphabets) * block.copies.sum()


def test_local_indices_predict_same_leaves_even_if_block_lacks_split_codes():
    block = generate_block(500)
    rng = np.random.default_rng(1)
    shape = (60, 16)
    features = rng.integers(LEAF, len(block.alphabets), shape, np.int8)
    split_codes = np.where(features == LEAF, LEAF_CODE, rng.integers(-4, 130, shape))
    trees = boosting.Ensemble(features, split_codes, np.zeros(shape))
    remapped_inputs = boosting._remap_split_codes(
        trees, block.alphabets, 2
    ), to_local_indices(block.alphabets, block.slots)
    assert np.array_equal(
        boosting.predict_leaves(*remapped_inputs, 2),
        boosting.predict_leaves(trees, block.codes, 2),
    )


def test_multi_block_samples_are_partitioned_evenly_across_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    row_id = col("id")
    monkeypatch.setattr(encoding, "_MAX_BLOCK_ROWS", 1000)
    columns = {
        "year": row_id % 20,
        "mileage_km": row_id,
        "model": lit("a"),
        "price": row_id,
        "third": row_id % 3,
    }
    training_set = build_training_set(
        spark.range(1900 * cores).withColumns(columns), by="third"
    )
    with training_set.blocks([0, 1, 2], min_block_rows=1) as (blocks, num_shards):
        partitions = (
            blocks.map(lambda block: (*block[:2], len(block[-1]))).glom().collect()
        )
    assert [
        sum(rows for *_, rows in partition) for partition in partitions
    ] == pytest.approx([950] * 2 * cores, rel=0.2)
    block_keys = [block[:2] for partition in partitions for block in partition]
    assert (
        len(set(block_keys)) == len(block_keys)
        and max(shard for _, shard in block_keys) == num_shards - 1
    )
