"""Distributed trees match a reference implementation, however rows, branches and groups are partitioned."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, when

from forecourt.ml import boosting, encoding, forest, histograms
from forecourt.ml.encoding import Preparation, TrainingSet
from forecourt.ml.features import FeatureSet, prepare_predictor_rows
from forecourt.ml.histograms import (
    LEAF,
    Block,
    find_best_splits,
    goes_right,
    histogram,
    mixed,
    index_codes,
)
from forecourt.ml.learners import Boosting, Forest
from forecourt.ml.predictor import fit_learners, fit_price_model, score_listings
from forecourt.sources.journal import Journal

TOY_PREPARATION = Preparation(FeatureSet(("year", "mileage_km"), ("model",)))


@pytest.fixture(scope="module")
def cars(spark):
    """Return synthetic cars whose price decreases with age and mileage."""
    rng = np.random.default_rng(5)
    year, mileage, model = (
        rng.integers(low, high, 900)
        for low, high in ((2005, 2025), (0, 300_000), (0, 12))
    )
    price = np.exp(
        10
        + 0.07 * (year - 2025)
        - mileage / 5e5
        + np.sin(model) / 2
        + rng.normal(0, 0.1, 900)
    ).round()
    columns = {
        "id": np.arange(900),
        "year": year,
        "mileage_km": mileage,
        "model": model.astype(str),
        "price": price,
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records the shard count of each distributed pass."""
    shard_counts = []

    def spy_choose_splits(parts, shards, choose):
        shard_counts.append(shards)
        return histograms.choose_splits(parts, shards, choose)

    for module in (boosting, forest):
        monkeypatch.setattr(module, "choose_splits", spy_choose_splits)
    return shard_counts


def predict_prices(model, df):
    return np.array(model.prices(df).orderBy("id").toArrow()["prices"].to_pylist())


def build_training_set(rows, preprocessing=TOY_PREPARATION, by=None, journal_dir=None):
    return TrainingSet(
        rows, preprocessing, by, Journal.at(rows.sparkSession, journal_dir)
    )


def encode_features(training_set, rows):
    encoded_df = training_set.preparation.encode(
        rows, None, training_set.journal.table(training_set.profiles)
    )
    return np.array(encoded_df.orderBy("id").toArrow()["_codes"].to_pylist()).T.copy()


def squared_error(weights, labels):
    return np.sum(weights * (labels - np.average(labels, weights=weights)) ** 2)


def enumerate_splits(codes, weights, labels, num_numeric_features, min_leaf):
    """Yield (squared error, feature index, right-child row mask) for every valid split."""
    for feature, column in enumerate(codes):
        for code in np.unique(column):
            is_right = (
                column > code if feature < num_numeric_features else column == code
            )
            if min(weights[is_right].sum(), weights[~is_right].sum()) >= min_leaf:
                yield sum(
                    squared_error(weights[mask], labels[mask])
                    for mask in (is_right, ~is_right)
                ), feature, is_right


def fit_reference_tree(codes, weights, labels, depth, min_leaf):
    """Fit a greedy regression tree and return the weighted leaf mean for each row."""
    splits = (
        list(enumerate_splits(codes, weights, labels, 2, min_leaf)) if depth else []
    )
    means = np.full(len(labels), np.average(labels, weights=weights))
    if splits:
        is_right = min(splits, key=lambda split: split[0])[2]
        for mask in (is_right, ~is_right):
            means[mask] = fit_reference_tree(
                codes[:, mask], weights[mask], labels[mask], depth - 1, min_leaf
            )
    return means


ROW = st.tuples(
    st.sampled_from([0, 2, 900]),
    *[st.integers(0, 4)] * 3,
    st.integers(1, 3),
    st.integers(-9, 9),
)


@settings(deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40), st.integers(1, 4))
def test_finds_best_split_per_node_despite_extreme_outlier(rows, min_leaf):
    nodes, *codes, weights, labels = np.array(
        [*rows, (1, 0, 0, 0, 3, 2**62), (1, 1, 1, 1, 4, 1)]
    ).T
    codes = np.array(codes)
    weights = weights.astype(float)
    labels = labels.astype(float)
    split_params = (
        np.full(901, min_leaf),
        np.full(901, 3),
        np.arange(901, dtype=np.uint64),
    )
    splits = find_best_splits(
        histogram(*index_codes(codes), nodes, weights, labels), 2, *split_params
    )
    assert splits.nodes.tolist() == sorted(set(nodes))
    for node, feature, code, child_weights, _ in zip(*splits):
        node_data = (
            codes[:, nodes == node],
            weights[nodes == node],
            labels[nodes == node],
        )
        min_error = min(
            [
                squared_error(*node_data[1:]),
                *(error for error, _, _ in enumerate_splits(*node_data, 2, min_leaf)),
            ]
        )
        is_right = goes_right(node_data[0][feature], feature, code, 2)
        actual_error = sum(
            squared_error(node_data[1][mask], node_data[2][mask])
            for mask in (is_right, ~is_right)
            if mask.any()
        )
        assert actual_error == pytest.approx(min_error, abs=1e-4)
        assert child_weights.tolist() == [
            node_data[1][~is_right].sum(),
            node_data[1][is_right].sum(),
        ]


def test_node_samples_only_features_with_a_valid_split():
    nodes = np.repeat(np.arange(600), 4)
    codes = np.tile([[0, 0, 1, 1], [0, 1, 1, 1], [0, 0, 0, 0]], 600)
    hist = histogram(
        *index_codes(codes), nodes, np.ones(2400), np.tile([0.0, 0, 1, 1], 600)
    )
    seeds = mixed(np.arange(600, dtype=np.uint64))
    best_of_one, best_of_two = (
        find_best_splits(
            hist, 3, np.ones(600), np.full(600, max_features), seeds
        ).features
        for max_features in (1, 2)
    )
    assert (
        set(best_of_two) == {0}
        and set(best_of_one) == {0, 1}
        and best_of_one.mean() == pytest.approx(0.5, abs=0.07)
    )


@pytest.mark.parametrize("copies", [1, 2, 16, 17, 10**9])
def test_bootstrap_weight_mean_and_variance_equal_duplicate_count(copies):
    keys, seeds = (
        mixed(np.arange(start, start + 300, dtype=np.uint64)) for start in (0, 1000)
    )
    weights = forest.bootstrap_weights(keys, np.full(300, copies), seeds)
    assert [weights.mean(), weights.var()] == pytest.approx([copies, copies], rel=0.03)


def test_tree_matches_reference_tree_on_its_bootstrap_sample(cars, monkeypatch, passes):
    monkeypatch.setattr(forest, "BRANCH_ROWS", 200)
    training_set = build_training_set(cars)
    with training_set.blocks([0], min_block_rows=1000) as (blocks, _):
        block = Block(*blocks.first())
    model = fit_learners(training_set, [Forest(trees=1, max_depth=6, min_leaf_rows=4)])
    seed = training_set.journal.arrays(model.entries[0][0])[0]["seed"][:1]
    [weights] = forest.bootstrap_weights(block.keys, block.copies, seed)
    in_bag = weights > 0
    expected = fit_reference_tree(
        block.codes[:, in_bag], weights[in_bag], block.labels[in_bag], 6, 4
    )
    price_by_codes = dict(
        zip(
            map(tuple, encode_features(training_set, cars).T),
            predict_prices(model, cars)[:, 0],
        )
    )
    assert len(passes) >= 3 and [
        price_by_codes[tuple(codes)] for codes in block.codes[:, in_bag].T
    ] == pytest.approx(expected)


def test_forest_predictions_are_invariant_to_block_branch_group_and_tile_sizes(
    cars, monkeypatch, passes
):
    learners = [
        Forest(trees=7),
        Forest(trees=5, max_depth=4, min_leaf_rows=3, split_features="sqrt"),
    ]
    preprocessing = replace(TOY_PREPARATION, log_target=True)
    expected = predict_prices(
        fit_learners(build_training_set(cars, preprocessing), learners), cars
    )
    assert not passes

    for name, value in {
        "BRANCH_ROWS": 300,
        "BRANCHES_PER_GROUP": 18,
        "_PAIRS_PER_TILE": 100,
    }.items():
        monkeypatch.setattr(forest, name, value)
    monkeypatch.setattr(encoding, "_MAX_BLOCK_ROWS", 200)
    monkeypatch.setattr(histograms, "_FAN_IN", 3)
    model = fit_learners(
        build_training_set(cars.repartition(3), preprocessing), learners
    )
    assert len(model.entries) == 2 and set(passes) == {5}
    assert np.array_equal(predict_prices(model, cars), expected)
    trunks_entry, bundles_entry = model.entries[0]
    num_stored_nodes = (
        model.journal.table(bundles_entry).agg(F.sum(size("features"))).first()[0]
    )
    assert len(model.journal.arrays(trunks_entry)[0]) < num_stored_nodes / 50


def test_forest_takes_three_passes_with_enough_branches_for_all_tasks(
    cars, monkeypatch, passes
):
    learners = [Forest(trees=6)]
    expected = predict_prices(fit_learners(build_training_set(cars), learners), cars)
    monkeypatch.setattr(forest, "BRANCH_ROWS", 100)
    monkeypatch.setattr(forest, "_ENOUGH_BUNDLES", 4)
    assert (
        np.array_equal(
            predict_prices(fit_learners(build_training_set(cars), learners), cars),
            expected,
        )
        and len(passes) == 3
    )


def test_interrupted_forest_resumes_without_refitting_completed_groups(
    cars, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "BRANCHES_PER_GROUP", 2)
    attempted_groups = []
    grow_bundles = forest._grow_bundles

    def fail_on_second_call(*args):
        attempted_groups.append(args[2])
        if len(attempted_groups) == 2:
            raise InterruptedError
        return grow_bundles(*args)

    monkeypatch.setattr(forest, "_grow_bundles", fail_on_second_call)
    with pytest.raises(InterruptedError):
        fit_price_model(cars, Forest(trees=4), TOY_PREPARATION, journal_dir=tmp_path)
    fit_price_model(
        cars.repartition(2), Forest(trees=4), TOY_PREPARATION, journal_dir=tmp_path
    )
    assert (
        len(attempted_groups) == 3
        and attempted_groups[0] != attempted_groups[1] == attempted_groups[2]
    )


def test_learns_rare_categories_in_400_000_rows_without_affecting_unseen_categories(
    spark,
):
    row_id, is_rare = col("id"), col("id") < 40
    model = when(is_rare, concat(lit("rare"), row_id % 5)).otherwise(
        (row_id % 20).cast("string")
    )
    price = when(is_rare, 200_000 + 100_000 * (row_id % 5)).otherwise(19_000)
    columns = {
        "model": model,
        "price": price,
        "year": lit(2020),
        "mileage_km": when(is_rare, 5).otherwise(row_id),
    }
    listings_df = prepare_predictor_rows(spark.range(400_000).withColumns(columns))
    test_df = listings_df.filter(row_id.isin(0, 1, 2, 3, 4, 99))
    test_df = test_df.unionByName(
        test_df.filter(row_id == 0).withColumns(
            {"model": lit("new"), "price": lit(19_000)}
        )
    )
    scored_rows = score_listings(
        fit_price_model(listings_df, Forest(trees=4)), test_df
    ).collect()
    assert [row.fair_price for row in scored_rows] == pytest.approx(
        [row.price for row in scored_rows]
    )


def test_bins_are_equal_frequency_or_one_per_value_for_low_cardinality(cars):
    year_bins, mileage_bins, _ = encode_features(
        build_training_set(cars, replace(TOY_PREPARATION, max_bins=30)), cars
    )
    assert len(set(year_bins)) == 20 and np.bincount(mileage_bins) == pytest.approx(
        [30] * 30, abs=1
    )


def test_boosting_uses_exact_residual_means_and_fits_as_well_as_sequential_trees(
    cars, passes
):
    learner = Boosting(leaves=8, learning_rate=0.05, rounds=40, min_leaf_rows=10)
    training_set = build_training_set(
        cars, replace(TOY_PREPARATION, log_target=True, max_bins=16)
    )
    model = fit_learners(training_set, [learner])
    assert len(passes) == learner.rounds + learner.max_depth - 1

    mean, *trees = training_set.journal.arrays(model.entries[0][0])
    codes = encode_features(training_set, cars)
    labels = np.log1p(cars.orderBy("id").toArrow()["price"].to_numpy())
    residuals = reference_residuals = labels - mean
    for leaves, values in zip(
        boosting.predict_leaves(boosting.Ensemble(*trees), codes, 2), trees[2]
    ):
        for leaf in set(leaves):
            assert np.count_nonzero(leaves == leaf) >= learner.min_leaf_rows
            assert values[leaf] == pytest.approx(
                0.05 * residuals[leaves == leaf].mean(), abs=1e-6
            )
        residuals = residuals - values[leaves]
        reference_residuals = reference_residuals - 0.05 * fit_reference_tree(
            codes, np.ones(900), reference_residuals, 3, 10
        )
    assert (
        trees[0][:, 1] != LEAF
    ).all() and residuals.std() <= 1.02 * reference_residuals.std()
    assert predict_prices(model, cars)[:, 0] == pytest.approx(
        np.expm1(labels - residuals)
    )


def test_boosted_fits_sharing_passes_and_shards_match_independent_fits(
    cars, monkeypatch, passes
):
    learners = [
        Boosting(rounds=6),
        Boosting(rounds=3),
        Boosting(leaves=4, learning_rate=0.3, rounds=9),
    ]
    segmented_df = cars.withColumn("half", col("id") % 2)
    odd_training_set = build_training_set(segmented_df.filter("half = 1"))
    expected = np.hstack(
        [
            predict_prices(
                fit_learners(odd_training_set, [learner]),
                segmented_df.filter("half = 1"),
            )
            for learner in learners
        ]
    )

    passes.clear()
    monkeypatch.setattr(encoding, "_MAX_BLOCK_ROWS", 150)
    joint_model = fit_learners(build_training_set(segmented_df, by="half"), learners)
    assert passes == [3] * 10
    assert np.array_equal(predict_prices(joint_model, segmented_df)[1::2], expected)


def test_boosting_recovers_from_cache_eviction_and_resumes_from_snapshot(
    spark, cars, tmp_path, monkeypatch, passes
):
    learner = Boosting(leaves=8, rounds=28)
    next_levels = boosting._ResidualCache.next_levels
    expected = predict_prices(fit_price_model(cars, learner, TOY_PREPARATION), cars)

    def next_levels_with_faults(residual_cache, passes_done):
        if passes_done == 17:
            for cached_rdd in list(
                spark.sparkContext._jsc.getPersistentRDDs().values()
            ):
                cached_rdd.unpersist(True)
        if passes_done == 23:
            raise InterruptedError
        return next_levels(residual_cache, passes_done)

    monkeypatch.setattr(boosting, "PASSES_PER_SNAPSHOT", 10)
    monkeypatch.setattr(boosting, "_PASSES_PER_RESTART", 24)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(boosting._ResidualCache, "next_levels", next_levels_with_faults)
        fit_price_model(cars, learner, TOY_PREPARATION, journal_dir=tmp_path)
    passes.clear()
    assert np.array_equal(
        predict_prices(
            fit_price_model(cars, learner, TOY_PREPARATION, journal_dir=tmp_path), cars
        ),
        expected,
    )
    assert len(passes) == 10


@pytest.mark.parametrize("learner", [Forest(trees=3), Boosting(rounds=2)])
def test_imputes_missing_numeric_values_with_training_median(spark, cars, learner):
    median = float(np.median(cars.toArrow()["mileage_km"]))
    mileages = enumerate([median, None, math.nan, math.inf, 0.0])
    test_df = spark.createDataFrame(
        [(*row, 2020, "3") for row in mileages], ["id", "mileage_km", "year", "model"]
    )
    *median_mileage_prices, zero_mileage_price = predict_prices(
        fit_price_model(cars, learner, replace(TOY_PREPARATION, impute=True)), test_df
    )[:, 0]
    assert (
        len(set(median_mileage_prices)) == 1
        and zero_mileage_price > median_mileage_prices[0]
    )
