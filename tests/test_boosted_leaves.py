"""Test vectorized leaf prediction against row-by-row traversal, using synthetic trees and rows."""

import tracemalloc

import numpy as np
import pytest

from forecourt.ml.boosting import Ensemble, predict_leaves
from forecourt.ml.histograms import LEAF, LEAF_CODE


@pytest.mark.parametrize("depth", [0, 1, 7, 9])
def test_predict_leaves_matches_row_traversal_with_low_memory_overhead(depth):
    rng = np.random.default_rng(depth)
    shape = (40, 1 << depth)
    features = rng.integers(LEAF, 3, shape, np.int8)
    codes = rng.integers(0, 4, (3, 20_001))
    trees = Ensemble(
        features,
        np.where(features == LEAF, LEAF_CODE, rng.integers(0, 4, shape)),
        np.zeros(shape),
    )

    def traverse_tree(tree_index, row):
        node = 1
        for _ in range(depth):
            feature = features[tree_index, node]
            code = trees.codes[tree_index, node]
            node = 2 * node + int(
                row[feature] > code if feature < 2 else row[feature] == code
            )
        return node - (1 << depth)

    tracemalloc.start()
    leaves = predict_leaves(trees, codes, 2)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert leaves[:, -70:].tolist() == [
        [traverse_tree(tree_index, row) for row in codes.T[-70:]]
        for tree_index in range(40)
    ]
    assert peak_bytes < 2 * leaves.nbytes
