"""Tests for tree hyperparameter search and the model comparison and saved models that depend on it."""

import json
import math
from dataclasses import replace
from statistics import mean, median

import numpy as np
import pytest

from forecourt.ml import forest
from forecourt.ml.encoding import Preparation, TrainingSet
from forecourt.ml.features import (
    COMPARISON_FEATURES,
    prepare_scoring_rows,
    prepare_log_price_rows,
)
from forecourt.ml.histograms import LEAF
from forecourt.ml.learners import Boosting
from forecourt.ml.predictor import fit_learners, fit_price_model, score_listings
from forecourt.plans import features_sql
from forecourt.sources.journal import Journal
from forecourt.sources.tables import read_table
from tests.support.compare import assert_same_rows

MEAN_BASELINE_PARAMS = {"leaves": 1, "rounds": 1}


def load_labelled_rows(tables):
    return tables.sql(
        f"FROM market_listings JOIN ({features_sql.SPLIT_TRAIN_TEST}) USING (listing_id) WHERE price >= 0"
    )


def get_tree_count_and_depth(model):
    """Return the tree count and maximum depth. Forests store nodes in level order in the trunks and in each bundle."""
    if isinstance(model.learners[0], Boosting):
        _, features, _, _ = model.journal.arrays(model.entries[0][0])
        return (
            len(features),
            int(np.flatnonzero((features != LEAF).any(axis=0)).max()).bit_length(),
        )

    def compute_node_depths(root_depths, features):
        node_depths = list(root_depths)
        for node in np.flatnonzero(np.array(features) != LEAF):
            node_depths += [node_depths[node] + 1] * 2
        return np.array(node_depths)

    [(trunks_entry, bundles_entry)] = model.entries
    nodes, bundle_ids = model.journal.arrays(trunks_entry)
    tree_count = len(set(nodes["tree"]))
    trunk_depths = compute_node_depths([0] * tree_count, nodes["feature"])
    bundle_rows = model.journal.table(bundles_entry).collect()
    return tree_count, max(
        compute_node_depths(trunk_depths[bundle_ids == row.bundle], row.features).max()
        for row in bundle_rows
    )


def forbid_fits(monkeypatch, *patch_targets):
    for target, name in patch_targets:
        monkeypatch.setattr(target, name, lambda *_: 1 / 0)


def test_truncated_boosting_model_matches_a_fit_with_fewer_rounds(spark, small_sample):
    training_df = prepare_log_price_rows(
        read_table(spark, small_sample.path, "market_listings")
    )
    preprocessing = Preparation(COMPARISON_FEATURES, log_target=True, impute=True)
    short_learner = Boosting(rounds=3)
    shared_model = fit_learners(
        TrainingSet(training_df, preprocessing, None, Journal.at(spark)),
        [short_learner, Boosting(rounds=12)],
    )
    models = shared_model, fit_price_model(training_df, short_learner, preprocessing)
    assert_same_rows(*(score_listings(model, training_df) for model in models))
