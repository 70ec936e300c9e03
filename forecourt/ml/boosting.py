"""Gradient boosting with one data pass per round, shared across any number of hyperparameter settings and samples.

Growing trees sequentially takes one pass per level. Here tree growth is pipelined: each pass starts a new tree and adds
a level to every unfinished one. A tree's residuals always reflect the current state of all earlier trees. Those are
complete by the time it reaches its last level, so its leaf values match standard boosting exactly; only its upper
splits are chosen while the few preceding trees still lack their deepest levels.

Rows and residuals stay on the executors. Each pass sends the latest trees to them and collects one split per node.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from forecourt.ml.encoding import TrainingSet
from forecourt.ml.features import SEED
from forecourt.ml.histograms import (
    LEAF,
    LEAF_CODE,
    Block,
    Histogram,
    HistogramBuilder,
    Splits,
    find_best_splits,
    choose_splits,
    mixed,
    quantize,
    to_local_indices,
)
from forecourt.ml.learners import Boosting
from forecourt.session import broadcast_function
from forecourt.sources.journal import Journal, entry_name

# Below this block size, transferring a histogram takes longer than computing it.
MIN_BLOCK_ROWS = 16_384
PASSES_PER_SNAPSHOT = 256

_PASSES_PER_UPDATE = 8
_PASSES_PER_RESTART = 128
# Trees scored in the same batch evaluate shared split conditions only once.
_PAIR_BATCH_SIZE = 1 << 22
_TREE_BATCH_SIZE = 128

_log = logging.getLogger(__name__)

# A compact block and its residuals, keyed by fit index.
_ResidualBlock = tuple[tuple, dict[int, np.ndarray]]


class Ensemble(NamedTuple):
    """A tree ensemble stored as arrays with one row per tree.

    Node 1 is the root and node ``n`` has children ``2n`` and ``2n + 1``. ``values`` is indexed by leaf.
    """

    features: np.ndarray
    codes: np.ndarray
    values: np.ndarray


class _CompactBlock(NamedTuple):
    """The block fields needed for training, downcast because Spark resends them to Python on every pass."""

    shard: int
    alphabets: Sequence[np.ndarray]
    places: np.ndarray
    copies: np.ndarray


class _FitState(NamedTuple):
    sample: int
    learner: Boosting
    trees: Ensemble


def fit(
    training_set: TrainingSet, samples: Sequence[int], learners: Sequence[Boosting]
) -> list[list[str]]:
    """Train the models missing from the journal and return the entry names, indexed by sample and learner.

    Learners that differ only in ``rounds`` share one fit, since a tree does not depend on later trees.
    """
    journal = training_set.journal
    entries = {
        (sample, learner): entry_name("boosted", training_set.identity(sample), learner)
        for sample, learner in product(samples, learners)
    }
    missing = sorted(
        (pair for pair in entries if entries[pair] not in journal),
        key=lambda pair: pair[1].rounds,
    )
    longest_fits = {
        (sample, replace(learner, rounds=0)): (sample, learner)
        for sample, learner in missing
    }
    ensembles = (
        dict(
            zip(
                longest_fits,
                _train_ensembles(training_set, list(longest_fits.values())),
            )
        )
        if missing
        else {}
    )
    for sample, learner in missing:
        trees = _slice_ensemble(
            ensembles[sample, replace(learner, rounds=0)], 0, learner.rounds
        )
        journal.record_arrays(
            entries[sample, learner],
            partial(chain, [training_set.samples[sample].mean], trees),
        )
    return [
        [entries[sample, learner] for learner in learners if sample in samples]
        for sample in range(len(training_set.samples))
    ]


def estimate(
    cars: DataFrame,
    journal: Journal,
    entries: Sequence[Sequence[str]],
    learners: Sequence[Boosting],
    numbers: int,
) -> DataFrame:
    """Add a ``_labels`` array with one prediction per learner to the encoded ``cars``.

    The trees are broadcast because their size is bounded by their hyperparameters.
    """
    models = [
        [journal.arrays(entry) for entry in sample_entries]
        for sample_entries in entries
    ]
    broadcast_models = cars.sparkSession.sparkContext.broadcast(models)
    num_learners = len(learners)

    @arrow_udf("array<double>")
    def boosted_labels(samples: pa.Array, codes: pa.Array) -> pa.Array:
        predictions = np.full((len(samples), num_learners), np.nan)
        samples = np.where(codes.is_valid(), samples.fill_null(-1), -1)
        for sample in np.unique(samples[samples >= 0]):
            row_indices = np.flatnonzero(samples == sample)
            code_matrix = np.ascontiguousarray(
                codes.take(row_indices)
                .flatten()
                .to_numpy()
                .reshape(len(row_indices), -1)
                .T
            )
            for learner_idx, (mean, *trees) in enumerate(
                broadcast_models.value[sample]
            ):
                predictions[row_indices, learner_idx] = mean + _sum_tree_predictions(
                    Ensemble(*trees), code_matrix, numbers
                )
        return pa.ListArray.from_arrays(
            np.arange(len(samples) + 1) * num_learners,
            pa.array(predictions.ravel(), from_pandas=True),
        )

    return cars.withColumn("_labels", boosted_labels("_profile.sample", "_codes"))


def count_required_passes(learner: Boosting) -> int:
    return (
        learner.rounds + learner.max_depth - 1
        if learner.max_depth and learner.rounds
        else 0
    )


def predict_leaves(trees: Ensemble, codes: np.ndarray, numbers: int) -> np.ndarray:
    """Return the leaf index of each input row in each tree, with shape ``(num_trees, num_rows)``.

    Each distinct split condition is evaluated once over all rows. Row sets are stored as bitmaps, so one operation
    routes 64 rows.
    """
    return _predict_compact_leaves(trees, codes, numbers).astype(np.int64)


def _predict_compact_leaves(
    trees: Ensemble, codes: np.ndarray, numbers: int
) -> np.ndarray:
    (num_trees, num_leaves), num_rows = trees.values.shape, codes.shape[1]
    is_split = trees.features != LEAF
    node_conditions = np.zeros((num_trees, num_leaves), np.int64)
    condition_ids = {}
    conditions = zip(trees.features[is_split].tolist(), trees.codes[is_split].tolist())
    node_conditions[is_split] = [
        condition_ids.setdefault(condition, len(condition_ids) + 1)
        for condition in conditions
    ]
    condition_masks = np.zeros((len(condition_ids) + 1, -(-num_rows // 64)), np.uint64)
    for (feature, code), condition_id in condition_ids.items():
        bits = np.packbits(
            codes[feature] > code if feature < numbers else codes[feature] == code
        )
        condition_masks.view(np.uint8)[condition_id, : len(bits)] = bits

    leaves = np.zeros((num_trees, num_rows), np.min_scalar_type(num_leaves))
    node_masks = np.empty((num_leaves, condition_masks.shape[1]), np.uint64)
    for tree_conditions, tree_leaves in zip(node_conditions, leaves):
        # Left children overwrite their parents' bitmaps, and right children are stored after them.
        node_masks[0], level_nodes = ~condition_masks[0], np.ones(1, np.int64)
        while tree_conditions[(num_nodes := len(level_nodes)) :].any():
            right_masks = condition_masks.take(
                tree_conditions[level_nodes],
                axis=0,
                out=node_masks[num_nodes : 2 * num_nodes],
                mode="clip",
            )
            right_masks &= node_masks[:num_nodes]
            goes_right = np.unpackbits(
                np.bitwise_or.reduce(right_masks).view(np.uint8), count=num_rows
            )
            tree_leaves += goes_right * leaves.dtype.type(num_leaves // (2 * num_nodes))
            if 2 * num_nodes == num_leaves:
                break
            node_masks[:num_nodes] ^= right_masks
            level_nodes = np.concatenate([2 * level_nodes, 2 * level_nodes + 1])
    return leaves


def _train_ensembles(
    training_set: TrainingSet, fit_specs: Sequence[tuple[int, Boosting]]
) -> list[Ensemble]:
    """Train all ensembles in shared data passes, resuming from the latest snapshot in the journal."""
    journal = training_set.journal
    num_numeric = len(training_set.preparation.features.numbers)
    num_passes = max(count_required_passes(learner) for _, learner in fit_specs)
    inputs = [(training_set.identity(sample), learner) for sample, learner in fit_specs]
    snapshots = {
        passes_done: entry_name("boosting", inputs, passes_done)
        for passes_done in range(0, num_passes, PASSES_PER_SNAPSHOT)[1:]
    }
    start = max(
        (passes_done for passes_done, entry in snapshots.items() if entry in journal),
        default=0,
    )
    arrays = (
        iter(journal.arrays(snapshots[start]))
        if start
        else chain(*(_init_ensemble(learner) for _, learner in fit_specs))
    )
    fits = [
        _FitState(*spec, Ensemble(*trees))
        for spec, trees in zip(fit_specs, zip(arrays, arrays, arrays))
    ]

    with training_set.blocks(sorted({fit.sample for fit in fits}), MIN_BLOCK_ROWS) as (
        blocks,
        num_shards,
    ):
        with closing(
            _ResidualCache(
                blocks,
                num_shards,
                fits,
                [sample.mean for sample in training_set.samples],
                num_numeric,
            )
        ) as residual_cache:
            for passes_done in range(start, num_passes):
                if passes_done in snapshots:
                    journal.record_arrays(
                        snapshots[passes_done],
                        lambda: chain(*(fit.trees for fit in fits)),
                    )
                    _log.info(
                        "%d of %d passes over %d fits are done.",
                        passes_done,
                        num_passes,
                        len(fits),
                    )
                if passes_done % _PASSES_PER_UPDATE == 0 or passes_done == start:
                    residual_cache.update(
                        passes_done, restart=passes_done % _PASSES_PER_RESTART == 0
                    )
                for fit_idx, splits in residual_cache.next_levels(passes_done):
                    _apply_splits(fits[fit_idx], splits, passes_done)
    return [fit.trees for fit in fits]


class _ResidualCache:
    """Cache each block with its per-fit residuals after the trees applied so far.

    An update subtracts the predictions of newly finished trees from the cached residuals. A restart recomputes the
    residuals from the checkpointed blocks' labels using all finished trees. This keeps the lineage short, so partitions
    are quick to rebuild after an executor is lost.
    """

    def __init__(
        self,
        blocks: RDD,
        num_shards: int,
        fits: Sequence[_FitState],
        means: Sequence[float],
        numbers: int,
    ) -> None:
        self._shards = num_shards
        self._fits = fits
        self._numbers = numbers
        init_residuals, self._subtract, self._count, self._choose = (
            broadcast_function(blocks.context, func)
            for func in (_init_residuals, _subtract, _count, _choose)
        )
        # Use one partition per core, since every pass incurs task startup overhead.
        blocks = blocks.coalesce(blocks.context.defaultParallelism)
        self._rows = self._initial = blocks.map(
            partial(init_residuals, [fit.sample for fit in fits], means)
        )
        self._applied, self._cached = [0] * len(fits), []

    def update(self, passes_done: int, restart: bool) -> None:
        source_rdd, applied_counts = (
            (self._initial, [0] * len(self._fits))
            if restart
            else (self._rows, self._applied)
        )
        self._applied = [
            _count_finished_trees(fit.learner, passes_done) for fit in self._fits
        ]
        finished_trees = {
            fit_idx: tuple(
                _slice_ensemble(
                    fit.trees, applied_counts[fit_idx], self._applied[fit_idx]
                )
            )
            for fit_idx, fit in self._unfinished(passes_done)
        }
        # Keep the latest residuals cached until the next pass has computed the new ones from them.
        self.close(keep=1)
        self._rows = source_rdd.map(
            partial(
                self._subtract,
                source_rdd.context.broadcast(finished_trees),
                self._numbers,
            )
        )
        self._cached.append(self._rows.persist(StorageLevel.MEMORY_AND_DISK))

    def next_levels(self, passes_done: int) -> list[tuple[int, Splits]]:
        """Run one pass and return the next level of splits for each unfinished fit.

        Tree ``t`` is at level ``passes_done - t``, so a node's index identifies its tree.
        """
        recent_trees, split_params = {}, {}
        for fit_idx, (_, learner, trees) in self._unfinished(passes_done):
            active_trees = np.arange(
                _count_finished_trees(learner, passes_done),
                min(passes_done + 1, learner.rounds),
            )
            recent_trees[fit_idx] = passes_done - active_trees, *_slice_ensemble(
                trees, self._applied[fit_idx], passes_done + 1
            )
            split_params[fit_idx] = 1 << learner.max_depth, learner.min_leaf_rows
        histograms = self._rows.flatMap(
            partial(self._count, recent_trees, self._numbers)
        )
        return choose_splits(
            histograms,
            self._shards,
            partial(self._choose, split_params, passes_done, self._numbers),
        )

    def close(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _unfinished(self, passes_done: int) -> Iterator[tuple[int, _FitState]]:
        return (
            (fit_idx, fit)
            for fit_idx, fit in enumerate(self._fits)
            if passes_done < count_required_passes(fit.learner)
        )


def _init_residuals(
    samples: Sequence[int], means: Sequence[float], data: tuple
) -> _ResidualBlock:
    block = Block(*data)
    residuals = quantize(block.labels - means[block.sample])
    weights = block.copies.astype(np.min_scalar_type(block.copies.max()))
    compact_block = _CompactBlock(
        block.shard,
        block.alphabets,
        to_local_indices(block.alphabets, block.slots),
        weights,
    )
    return tuple(compact_block), {
        fit_idx: residuals
        for fit_idx, sample in enumerate(samples)
        if sample == block.sample
    }


def _subtract(
    trees: Broadcast[Mapping[int, tuple]], numbers: int, row: _ResidualBlock
) -> _ResidualBlock:
    block = _CompactBlock(*row[0])
    residuals_by_fit = row[1]
    updated_residuals = {}
    for fit_idx in residuals_by_fit.keys() & trees.value.keys():
        finished_trees = _remap_split_codes(
            Ensemble(*trees.value[fit_idx]), block.alphabets, numbers
        )
        updated_residuals[fit_idx] = residuals_by_fit[fit_idx] - _sum_tree_predictions(
            finished_trees, block.places, numbers
        )
    return row[0], updated_residuals


def _count(
    recent: Mapping[int, tuple], numbers: int, row: _ResidualBlock
) -> Iterator[tuple[tuple[int, int], tuple]]:
    """Yield the block's histogram for each fit, covering the current level of each tree being grown."""
    block = _CompactBlock(*row[0])
    residuals_by_fit = row[1]
    builder = HistogramBuilder(block.alphabets, block.places, block.copies)
    for fit_idx in residuals_by_fit.keys() & recent.keys():
        levels = recent[fit_idx][0]
        trees = _remap_split_codes(
            Ensemble(*recent[fit_idx][1:]), block.alphabets, numbers
        )
        leaves = _predict_compact_leaves(trees, block.places, numbers)
        depth = trees.values.shape[1].bit_length() - 1
        residuals = residuals_by_fit[fit_idx].copy()
        histograms = []
        for active_idx, (values, tree_leaves) in enumerate(
            zip(trees.values, leaves), len(levels) - len(leaves)
        ):
            if active_idx >= 0:
                level = int(levels[active_idx])
                histograms.append(
                    builder.histogram(
                        tree_leaves >> depth - level, 1 << level, residuals
                    )[1:]
                )
            residuals -= values.take(tree_leaves, mode="clip")
        yield (fit_idx, block.shard), (
            block.alphabets,
            *map(np.concatenate, zip(*reversed(histograms))),
        )


def _choose(
    rules: Mapping[int, tuple[int, int]],
    passes_done: int,
    numbers: int,
    number: int,
    sums: tuple,
) -> Splits:
    (num_nodes, min_leaf_rows), sums = rules[number], Histogram(*sums)
    seeds = mixed(
        np.arange(num_nodes, dtype=np.uint64)
        + np.uint64(SEED + passes_done * num_nodes)
    )
    return find_best_splits(
        sums,
        numbers,
        np.full(num_nodes, min_leaf_rows),
        np.full(num_nodes, len(sums.alphabets)),
        seeds,
    )


def _apply_splits(fit: _FitState, splits: Splits, passes_done: int) -> None:
    """Apply one pass's splits in place. Until a child node is split, its leftmost leaf holds its rows and value."""
    levels = np.log2(splits.nodes).astype(np.int64)
    depth = fit.learner.max_depth
    tree_indices = passes_done - levels
    fit.trees.features[tree_indices, splits.nodes] = splits.features
    fit.trees.codes[tree_indices, splits.nodes] = splits.codes
    leaves = ((2 * splits.nodes[:, None] + [0, 1]) << (depth - 1 - levels[:, None])) - (
        1 << depth
    )
    mean_residuals = splits.totals / np.maximum(splits.weights, 1)
    fit.trees.values[tree_indices[:, None], leaves] = quantize(
        fit.learner.learning_rate * mean_residuals
    )


def _remap_split_codes(
    trees: Ensemble, vocabularies: Sequence[np.ndarray], numbers: int
) -> Ensemble:
    """Return the trees with split codes remapped to indices into ``vocabularies``. No row has the sentinel index -1."""
    local_indices = trees.codes.copy()
    for feature, vocabulary in enumerate(vocabularies):
        uses_feature = trees.features == feature
        floor_indices = (
            np.searchsorted(vocabulary, trees.codes[uses_feature], "right") - 1
        )
        local_indices[uses_feature] = (
            floor_indices
            if feature < numbers
            else np.where(
                vocabulary[floor_indices] == trees.codes[uses_feature],
                floor_indices,
                -1,
            )
        )
    return trees._replace(codes=local_indices)


def _sum_tree_predictions(
    trees: Ensemble, codes: np.ndarray, numbers: int
) -> np.ndarray:
    total = np.zeros(codes.shape[1])
    batch_size = min(max(_PAIR_BATCH_SIZE // codes.shape[1], 1), _TREE_BATCH_SIZE)
    for start in range(0, len(trees.values), batch_size):
        batch = _slice_ensemble(trees, start, start + batch_size)
        for values, leaves in zip(
            batch.values, _predict_compact_leaves(batch, codes, numbers)
        ):
            total += values.take(leaves, mode="clip")
    return total


def _count_finished_trees(learner: Boosting, passes_done: int) -> int:
    return min(max(passes_done - learner.max_depth + 1, 0), learner.rounds)


def _init_ensemble(learner: Boosting) -> Ensemble:
    shape = (learner.rounds, 1 << learner.max_depth)
    return Ensemble(
        np.full(shape, LEAF, np.int8), np.full(shape, LEAF_CODE), np.zeros(shape)
    )


def _slice_ensemble(trees: Ensemble, start: int, end: int) -> Ensemble:
    return Ensemble(*(array[start:end] for array in trees))
