"""Tests that batch scoring needs few traversal steps per tree and avoids redundant work, using synthetic data."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from forecourt.ml import forest
from forecourt.ml.histograms import index_codes
from forecourt.ml.learners import Forest
from forecourt.ml.packing import dictionary_encode, dictionary_decode
from forecourt.ml.predictor import fit_price_model
from tests.test_tree_costs import grow_branches, generate_car_data
from tests.test_trees import TOY_PREPARATION, predict_prices


@pytest.fixture(scope="module")
def listings(spark):
    """Create listings with a unique combination of features per row."""
    row_id = col("id")
    columns = {
        "year": 2000 + row_id % 20,
        "mileage_km": row_id % 7,
        "model": (row_id % 9).cast("string"),
    }
    return spark.range(1260).withColumns(
        columns | {"price": 5000 + row_id * row_id % 1009}
    )


@pytest.fixture(scope="module")
def model(listings):
    return fit_price_model(listings, Forest(trees=3), TOY_PREPARATION)


@pytest.mark.parametrize("cars", [1, 40, 3000])
def test_skipping_split_chains_matches_naive_traversal_in_fewer_steps(
    monkeypatch, cars
):
    codes, weights, labels = generate_car_data(4096)
    nodes = grow_branches(codes, weights, labels)
    scoring_codes = codes[:, :cars].copy()
    scoring_codes[0, 1::5], scoring_codes[0, 2::5], scoring_codes[1, ::7] = (
        -3,
        99,
        12345,
    )
    conditions = forest._build_split_conditions(nodes, 1)
    expected = np.zeros(cars, np.int64)
    naive_steps = 0
    while active_count := np.count_nonzero(conditions.spans[expected]):
        expected = forest._step(conditions, scoring_codes, np.arange(cars), expected)
        naive_steps = naive_steps + active_count

    rows_per_step, original_step = [], forest._step
    monkeypatch.setattr(
        forest,
        "_step",
        lambda *args: rows_per_step.append(len(args[2])) or original_step(*args),
    )
    assert np.array_equal(
        forest._traverse_to_leaves(
            nodes, 1, *index_codes(scoring_codes), np.zeros(cars, np.int64)
        ),
        expected,
    )
    assert sum(rows_per_step) < naive_steps / 5


def test_each_row_is_packed_once_per_tree(spark, listings, model, monkeypatch):
    packed_count = spark.sparkContext.accumulator(0)
    original_by_row = forest._by_row

    def by_row_spy(routed_rows):
        columns = original_by_row(routed_rows)
        packed_count.add(len(columns[0]))
        return columns

    monkeypatch.setattr(forest, "_by_row", by_row_spy)
    assert (
        np.isfinite(predict_prices(model, listings)).all()
        and packed_count.value == 3 * 1260
    )


def test_predictions_serialize_to_one_binary_value_per_learner_and_id_range():
    rng = np.random.default_rng(0)
    ids = 2**40 + rng.integers(0, 20_000, 5000)
    learners = rng.integers(0, 2, 5000)
    values = rng.random(5000)
    batches = forest._serialize_predictions(ids, learners, values).to_pylist()
    deserialized = [
        (batch["range"] * forest._CARS_PER_RANGE + offset, batch["learner"], value)
        for batch in batches
        for offset, value in zip(
            np.frombuffer(batch["cars"], np.int16).tolist(),
            np.frombuffer(batch["values"]),
        )
    ]
    assert len(batches) == 6 and sorted(deserialized) == sorted(
        zip(ids, learners, values)
    )


@pytest.mark.parametrize("distinct", [0, 1, 255, 256, 70_000])
def test_dictionary_encoding_is_lossless(distinct):
    column = np.tile(np.arange(distinct) * np.pi - 2.0**40, 4)
    assert np.array_equal(
        dictionary_decode(pa.scalar(dictionary_encode(column)), np.float64), column
    )


def test_branches_are_stored_as_binary_and_list_format_gives_same_predictions(
    spark, listings, model
):
    [(trunks_entry, bundles_entry)] = model.entries
    bundles_table = model.journal.table(bundles_entry).toArrow()
    assert bundles_table["codes"].type == bundles_table["values"].type == pa.binary()
    for name, dtype in {"codes": np.int64, "values": np.float64}.items():
        list_column = pa.array(
            [dictionary_decode(encoded, dtype) for encoded in bundles_table[name]]
        )
        bundles_table = bundles_table.drop_columns(name).append_column(
            name, list_column
        )
    model.journal.record_table("lists", lambda: spark.createDataFrame(bundles_table))
    assert np.array_equal(
        predict_prices(replace(model, entries=[[trunks_entry, "lists"]]), listings),
        predict_prices(model, listings),
    )


def test_shallow_tree_is_traversed_without_a_chain_lookup_table():
    codes, weights, _ = generate_car_data(4096)
    codes[0] = np.arange(4096) % 250
    nodes, (unique_codes, code_indices) = grow_branches(
        codes, weights, 100.0 * codes[0]
    ), index_codes(codes)
    node_indices = np.zeros(4096, np.int64)
    forest.Chains(nodes["feature"], nodes["code"], unique_codes, 1).skip(
        code_indices, node_indices
    )
    assert not node_indices.any()
    leaves = nodes[
        forest._traverse_to_leaves(nodes, 1, unique_codes, code_indices, node_indices)
    ]
    assert np.array_equal(leaves["total"] / leaves["weight"], 100.0 * codes[0])
