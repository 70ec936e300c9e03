"""Forest training keeps per-row computation and serialized data size low. All car data is synthetic."""

import numpy as np
import pytest

from forecourt.ml import forest, histograms
from forecourt.ml.histograms import LEAF, histogram, mixed, index_codes, quantize
from forecourt.ml.packing import Packer, unpack


def generate_car_data(num_rows):
    rng = np.random.default_rng(3)
    year = rng.integers(0, 20, num_rows)
    model = rng.integers(0, 100, num_rows)
    codes = np.stack([year, mixed(model.astype(np.uint64)).view(np.int64)])
    return (
        codes,
        rng.integers(1, 4, num_rows),
        np.rint(rng.normal(2e4, 4e3, 100)[model] + 10 * year),
    )


def grow_branches(codes, weights, labels):
    root = np.zeros(1, forest._NODE_DTYPE)
    root["levels"], root["min_leaf"], root["draws"], root["feature"] = (
        1000,
        1,
        len(codes),
        LEAF,
    )
    return forest._grow_branches(
        root, np.zeros(len(labels), np.int64), weights, labels, *index_codes(codes), 1
    )


def test_deep_branch_scans_each_row_a_logarithmic_number_of_times(monkeypatch):
    rows_scanned = []
    monkeypatch.setattr(
        forest,
        "histogram",
        lambda *args: rows_scanned.append(len(args[2])) or histogram(*args),
    )
    grow_branches(*generate_car_data(4096))
    assert len(rows_scanned) > 50 and sum(rows_scanned) < 12 * 4096


@pytest.mark.parametrize("outlier", [0, 0.25, 2.0**62, -(2.0**62)])
def test_histogram_subtraction_builds_same_tree_as_recomputation(monkeypatch, outlier):
    codes, weights, labels = generate_car_data(2000)
    labels[:3] = outlier
    nodes_with_subtraction = grow_branches(codes, weights, labels)
    monkeypatch.setattr(forest, "exact_sum_limit", lambda labels: -np.inf)
    assert np.array_equal(nodes_with_subtraction, grow_branches(codes, weights, labels))


def test_branch_count_is_unchanged_with_ten_times_the_rows():
    assert 4_000_000 / forest._max_branch_rows(
        4_000_000
    ) == 400_000 / forest._max_branch_rows(400_000)


def test_packing_is_compact_and_lossless_across_blocks():
    codes, _, labels = generate_car_data(3003)
    ids, labels[-1] = np.arange(3003) + 2**40, quantize(np.pi * 1e6)
    payloads = [
        Packer(*index_codes(codes[:, block])).pack(
            np.arange(size), ids[block][:size], labels[block][:size]
        )
        for block, size in (
            (np.s_[:2000], 2000),
            (np.s_[2000:], 1000),
            (np.r_[3000:3003, :900], 3),
        )
    ]
    dictionaries, slots, columns = unpack(payloads)
    assert np.array_equal(
        np.concatenate(dictionaries)[slots], codes
    ) and np.array_equal(columns, [ids, labels])
    assert len(payloads[0]) < 10 * 2000


def test_single_row_node_is_not_rescanned_regardless_of_weight(monkeypatch):
    rows_scanned = []
    monkeypatch.setattr(
        forest,
        "histogram",
        lambda *args: rows_scanned.append(len(args[2])) or histogram(*args),
    )
    nodes = grow_branches(
        np.array([[0, 1], [7, 7]]), np.array([3, 4]), np.array([10.0, 20.0])
    )
    assert rows_scanned == [2] and nodes["total"].tolist() == [110, 30, 80]


@pytest.mark.parametrize("slots", [22, 255, 256, 257])
def test_branch_splits_match_histograms_recomputed_at_each_level(slots):
    codes, weights, labels = generate_car_data(1000)
    codes[1], labels = np.arange(1000) % (slots - 20), labels // 2000
    nodes = grow_branches(codes, weights, labels)
    node_ids = np.zeros(1000, np.int64)
    row_ids = np.arange(1000)
    while len(row_ids):
        hist = histogram(
            *index_codes(codes[:, row_ids]), node_ids, weights[row_ids], labels[row_ids]
        )
        splits = forest._choose(nodes, 1, 0, hist)
        assert np.array_equal(splits.features, nodes["feature"][splits.nodes])
        assert (
            (splits.codes == nodes["code"][splits.nodes]) | (splits.features == LEAF)
        ).all()
        assert np.array_equal(splits.totals.sum(axis=1), nodes["total"][splits.nodes])
        row_ids, node_ids = forest._filter_arrays(
            nodes["feature"][node_ids] != LEAF, row_ids, node_ids
        )
        node_ids = forest._step(
            forest._build_split_conditions(nodes, 1), codes, row_ids, node_ids
        )


def test_tie_breaking_hashes_only_features_tied_for_best_gain(monkeypatch):
    gains = np.random.default_rng(0).integers(0, 30, (8, 1000)).astype(np.float32) * (
        np.arange(1000) > 9
    )
    seeds = mixed(np.arange(1000, dtype=np.uint64) + 8)
    hash_counts = []
    tie_breakers = mixed(seeds ^ mixed(np.arange(8, dtype=np.uint64))[:, None])
    expected = np.where(
        gains.any(axis=0), np.lexsort([tie_breakers, -gains], axis=0)[0], LEAF
    )
    monkeypatch.setattr(
        histograms,
        "mixed",
        lambda states: hash_counts.append(states.size) or mixed(states),
    )
    assert (
        np.array_equal(
            histograms._select_best_features(gains, np.full(1000, 8), seeds), expected
        )
        and sum(hash_counts) < 2000
    )


def test_most_bootstrap_draws_skip_poisson_table_search(monkeypatch):
    keys, seeds = (
        mixed(np.arange(start, start + 300, dtype=np.uint64)) for start in (0, 1000)
    )
    copies = np.r_[np.ones(298, np.int64), 5, 1000]
    search_counts = []
    poisson_counts = forest._poisson_counts
    uniform = ((mixed(keys ^ seeds[:, None]) >> np.uint64(24)) + 0.5) / 2**40
    monkeypatch.setattr(
        forest,
        "_poisson_counts",
        lambda *args: search_counts.append(len(args[0])) or poisson_counts(*args),
    )
    weights = forest.bootstrap_weights(keys, copies, seeds)
    assert sum(search_counts) < weights.size / 50
    assert np.array_equal(
        weights, [poisson_counts(tree_uniform, copies) for tree_uniform in uniform]
    )
