"""Table-backed random forests of unlimited depth, based on PLANET (Panda et al., VLDB 2009).

The top of each tree (the trunk) is grown by distributed histogram passes, one per level for all trees and samples in
a group. The trunk's leaves are the frontier nodes. Each has few enough rows to shuffle them to a single task, which
grows the remaining subtree (a branch). Both phases choose splits by the same rule from the same exact sums, so the
trunk's depth does not affect the resulting tree.

Small branches are packed into bundles of at least ``BRANCH_ROWS`` training rows, each stored as one Parquet row.
Only one group's trunks are held on the driver or in a task's closure at a time. To score cars, Spark routes them
through the trunks, joins them with the bundles they reach and aggregates the partial sums.

Nodes are numbered in breadth-first order, roots first, so child indices can be computed instead of stored.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import cache, partial, reduce
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.ml.chains import Chains
from forecourt.ml.encoding import TrainingSet
from forecourt.ml.features import SEED
from forecourt.ml.histograms import (
    LEAF,
    Block,
    Histogram,
    SearchNodes,
    Splits,
    select_best_candidates,
    find_best_splits,
    choose_splits,
    build_split_candidates,
    exact_sum_limit,
    propagate_split_candidates,
    histogram,
    mixed,
    node_sums,
    index_codes,
    quantize,
)
from forecourt.ml.learners import Forest
from forecourt.ml.packing import Packer, dictionary_encode, dictionary_decode, unpack
from forecourt.operators.joins import cogroup_in_tiles, lookup_join
from forecourt.session import task_count
from forecourt.sources.journal import Journal, entry_name
from forecourt.sources.storage import materialize, release

# Between these bounds the branch size scales with the sample size, so more rows do not require more passes.
BRANCH_ROWS = 50_000
LARGE_BRANCH_ROWS = 600_000
MIN_BLOCK_ROWS = 1_000
# Trees are grouped up to this many branches, which bounds the number of nodes per trunk level.
BRANCHES_PER_GROUP = 1 << 16

# Grow this many trunk levels even if the tree would fit in one task, unless it has less than a block of rows.
_MIN_TRUNK_LEVELS = 3
_PAIRS_PER_BATCH = 1 << 17
_ROWS_PER_BATCH = 1 << 14
_PAIRS_PER_TILE = 1 << 20
_NODES_PER_HISTOGRAM = 32
# Beyond this count, make bundles larger instead of adding more, since each level of a bundle has a fixed cost.
_ENOUGH_BUNDLES = 256
_ROWS_PER_TASK = 3_200_000
_CARS_PER_BLOCK = 1 << 16
_CARS_PER_RANGE = 1 << 13
_TRAVERSAL_BATCH_SIZE = 1 << 13
_TRAVERSAL_STEPS_PER_PASS = 3

# ``levels`` is the remaining depth below a node. ``waits`` marks nodes whose split search is still pending.
_NODE_DTYPE = np.dtype(
    [
        ("seed", "u8"),
        ("weight", "f8"),
        ("total", "f8"),
        ("code", "i8"),
        ("tree", "i4"),
        ("sample", "i4"),
    ]
    + [
        ("levels", "i4"),
        ("min_leaf", "i4"),
        ("learner", "i2"),
        ("draws", "i1"),
        ("waits", "?"),
        ("feature", "i1"),
    ],
    align=True,
)
_PACK_SCHEMA = pa.schema({"bundle": pa.int64(), "rows": pa.binary()})
_SIZE_SCHEMA = pa.schema({"bundle": pa.int64(), "size": pa.int64()})
_BUNDLE_SCHEMA = pa.schema(
    {
        "bundle": pa.int64(),
        "features": pa.list_(pa.int8()),
        "codes": pa.binary(),
        "values": pa.binary(),
    }
)
_PREDICTION_SCHEMA = pa.schema(
    {
        "range": pa.int64(),
        "learner": pa.int64(),
        "cars": pa.binary(),
        "values": pa.binary(),
    }
)
_SUM_SCHEMA = pa.schema(
    {"car": pa.int64(), "learner": pa.int64(), "total": pa.float64()}
)

# Poisson CDFs for means 1 to 16, each offset by its index so that together they form one sorted lookup table.
_TABLED_MEANS, _TABLED_COUNTS = 16, 64
_POISSON_CDF = np.concatenate(
    [
        np.cumsum(
            [
                mean**count / math.factorial(count) / math.exp(mean)
                for count in range(_TABLED_COUNTS)
            ]
        )
        + mean
        - 1
        for mean in range(1, _TABLED_MEANS + 1)
    ]
)
_UNIFORM_BITS = 40
_FIRST_CDF_THRESHOLDS = (
    np.floor(_POISSON_CDF[:5] * 2**_UNIFORM_BITS - 0.5) + 1
).astype(np.uint64)


class _TreeBatch(NamedTuple):
    """A contiguous range of trees from one forest."""

    sample: int
    learner: int
    trees: range


class _SplitConditions(NamedTuple):
    """Per-node split conditions: a row goes right if its code is in ``[lows, lows + spans)``.

    A leaf is its own left child. The four columns are interleaved, so a traversal step reads a node in one lookup.
    """

    by_node: np.ndarray

    features = property(lambda tests: tests.by_node[:, 0])
    lows = property(lambda tests: tests.by_node[:, 1])
    spans = property(lambda tests: tests.by_node[:, 2].view(np.uint64))
    left_children = property(lambda tests: tests.by_node[:, 3])


# A frontier node, the indices of the rows routed to it, and any additional per-row columns.
_NodeRows = tuple[int, np.ndarray, *tuple[np.ndarray, ...]]


def fit(
    training: TrainingSet, samples: Sequence[int], learners: Sequence[Forest]
) -> list[list[str]]:
    """Train and store the tree groups missing from the journal. Return each group's trunk and bundle entry names."""
    journal = training.journal
    numbers = len(training.preparation.features.numbers)
    limits = np.array([_max_branch_rows(sample.rows) for sample in training.samples])
    with ExitStack() as stack:
        get_blocks = cache(
            lambda: stack.enter_context(training.blocks(samples, MIN_BLOCK_ROWS))
        )

        def fit_group(group: Sequence[_TreeBatch]) -> list[str]:
            inputs = [
                (batch, training.identity(batch.sample), learners[batch.learner])
                for batch in group
            ]
            trunks_entry, bundles_entry = (
                entry_name(kind, inputs, BRANCH_ROWS) for kind in ("trunks", "bundles")
            )
            roots = _init_roots(training, learners, group)
            journal.record_arrays(
                trunks_entry,
                lambda: _grow_trunks(*get_blocks(), roots, limits, numbers),
            )
            journal.record_table(
                bundles_entry,
                lambda: _grow_bundles(journal, get_blocks()[0], trunks_entry, numbers),
            )
            return [trunks_entry, bundles_entry]

        return [fit_group(group) for group in _group_trees(training, samples, learners)]


def estimate(
    cars: DataFrame,
    journal: Journal,
    entries: Sequence[Sequence[str]],
    learners: Sequence[Forest],
    numbers: int,
) -> DataFrame:
    """Add ``_labels``, one prediction per learner, to encoded cars. Cars with identical codes are scored once."""
    cars = materialize(cars.withColumn("_sample", col("_profile.sample")))
    distinct_df = (
        cars.select("_sample", "_codes")
        .dropna()
        .distinct()
        .repartition(task_count(cars.sparkSession))
    )
    distinct_df = materialize(
        distinct_df.withColumn("car", monotonically_increasing_id())
    )
    partial_sums = [
        materialize(_partial_sums(distinct_df, journal, *group, numbers))
        for group in entries
    ]

    # Casting to float (seven digits) masks summation-order differences when prices are too large to sum exactly.
    means = (
        (F.sum(when(col("learner") == i, col("total"))) / learner.trees)
        .cast("float")
        .cast("double")
        for i, learner in enumerate(learners)
    )
    predictions_df = (
        reduce(DataFrame.union, partial_sums)
        .groupBy("car")
        .agg(F.array(*means).alias("_labels"))
    )
    scored_df = lookup_join(
        cars, distinct_df.join(predictions_df, "car").drop("car"), ["_sample", "_codes"]
    )
    release(distinct_df, *partial_sums)
    return scored_df


def _max_branch_rows(rows: int) -> int:
    """Return the row limit per branch, raised for very large trees so that their branches fit in one group."""
    return max(
        BRANCH_ROWS,
        min(rows >> _MIN_TRUNK_LEVELS, LARGE_BRANCH_ROWS),
        math.ceil(rows / BRANCHES_PER_GROUP),
    )


def _group_trees(
    training: TrainingSet, samples: Sequence[int], learners: Sequence[Forest]
) -> Iterator[list[_TreeBatch]]:
    group, capacity = [], BRANCHES_PER_GROUP
    for sample, (learner_index, learner) in itertools.product(
        samples, enumerate(learners)
    ):
        num_rows = training.samples[sample].rows
        trees = range(learner.trees)
        branches_per_tree = math.ceil(num_rows / _max_branch_rows(num_rows))
        while trees:
            if capacity < branches_per_tree:
                yield group
                group, capacity = [], BRANCHES_PER_GROUP
            batch_trees = trees[: capacity // branches_per_tree]
            trees = trees[capacity // branches_per_tree :]
            group.append(_TreeBatch(sample, learner_index, batch_trees))
            capacity -= len(batch_trees) * branches_per_tree
    yield group


def _init_roots(
    training: TrainingSet, learners: Sequence[Forest], group: Sequence[_TreeBatch]
) -> np.ndarray:
    """Initialize each root with its sample's sums, which are the fallback if its bootstrap sample is empty."""
    roots = np.zeros(sum(len(batch.trees) for batch in group), _NODE_DTYPE)
    roots["tree"], roots["feature"] = np.arange(len(roots)), LEAF
    for batch, batch_roots in zip(
        group, np.split(roots, np.cumsum([len(batch.trees) for batch in group]))
    ):
        sample = training.samples[batch.sample]
        learner = learners[batch.learner]
        batch_roots["sample"], batch_roots["learner"] = batch.sample, batch.learner
        batch_roots["seed"] = mixed(
            np.array(batch.trees, np.uint64) + np.uint64(SEED << 32)
        )
        batch_roots["levels"] = (
            np.iinfo(np.int32).max if learner.max_depth is None else learner.max_depth
        )
        batch_roots["min_leaf"] = learner.min_leaf_rows
        batch_roots["draws"] = learner.features_per_split(
            len(training.preparation.features.names)
        )
        batch_roots["weight"], batch_roots["total"] = (
            sample.rows,
            sample.rows * sample.mean,
        )
    roots["waits"] = _can_split(roots)
    return roots


def _grow_trunks(
    blocks: RDD, num_shards: int, roots: np.ndarray, limits: np.ndarray, numbers: int
) -> list[np.ndarray]:
    """Grow the trunks and return their nodes and each node's bundle id (-1 for non-frontier nodes)."""
    # A trunk pass re-aggregates all of a node's rows and a branch does not, so with many trees branches can be larger.
    trunks = roots
    relaxed_limits = limits.clip(
        min=min(roots["weight"].sum() // _ENOUGH_BUNDLES, LARGE_BRANCH_ROWS)
    )
    for level in itertools.count():
        max_rows = (
            limits.clip(max=MIN_BLOCK_ROWS)
            if level < _MIN_TRUNK_LEVELS
            else relaxed_limits
        )
        oversized = np.flatnonzero(
            trunks["waits"] & (trunks["weight"] > max_rows[trunks["sample"]])
        )
        if not len(oversized):
            break
        search_nodes = trunks[oversized]
        compute_histograms = partial(
            _compute_block_histograms,
            _build_split_conditions(trunks, numbers),
            roots[np.unique(search_nodes["tree"])],
            oversized,
        )
        best_splits = choose_splits(
            blocks.flatMap(compute_histograms),
            num_shards,
            partial(_choose, search_nodes, numbers),
        )
        sorted_splits = sorted(
            (splits for _, splits in best_splits), key=lambda splits: splits.nodes[0]
        )
        children = [_apply_splits(search_nodes, splits) for splits in sorted_splits]
        search_nodes["waits"] = False
        trunks[oversized] = search_nodes
        trunks = np.concatenate([trunks, *children])

    is_frontier = trunks["feature"] == LEAF
    bundles = np.full(len(trunks), -1)
    load = np.where(trunks["waits"], trunks["weight"], 1)[is_frontier]
    bundle_rows = max(
        BRANCH_ROWS, min(load.sum() // _ENOUGH_BUNDLES, LARGE_BRANCH_ROWS // 2)
    )
    bundles[is_frontier] = np.unique(
        (np.cumsum(load) - load) // bundle_rows, return_inverse=True
    )[1]
    return [trunks, bundles]


def _compute_block_histograms(
    tests: _SplitConditions, roots: np.ndarray, crowded: np.ndarray, data: tuple
) -> Iterator[tuple]:
    """Yield one block's histograms for the oversized nodes, renumbered by their index in ``crowded``."""
    block = Block(*data)
    node_positions = np.full(len(tests.features), -1)
    node_positions[crowded] = np.arange(len(crowded))

    def iter_histogram_chunks() -> Iterator[tuple]:
        for rows, nodes, weights in map(
            _by_row, _bootstrap_block(block, roots, tests, node_positions >= 0)
        ):
            bins = block.slots.take(rows, axis=1, mode="clip")
            hist = histogram(
                block.alphabets,
                bins,
                node_positions[nodes],
                weights,
                block.labels[rows],
            )
            for key, run in _runs(
                hist.cells // (_NODES_PER_HISTOGRAM * sum(map(len, block.alphabets)))
            ):
                yield key, hist.cells[run], hist.weights[run], hist.totals[run]

    for key, chunks in itertools.groupby(
        iter_histogram_chunks(), lambda chunk: chunk[0]
    ):
        yield (key, block.shard), (
            block.alphabets,
            *map(np.concatenate, list(zip(*chunks))[1:]),
        )


def _choose(nodes: np.ndarray, numbers: int, _: int, sums: tuple) -> Splits:
    return find_best_splits(
        Histogram(*sums), numbers, nodes["min_leaf"], nodes["draws"], nodes["seed"]
    )


def _grow_bundles(
    journal: Journal, blocks: RDD, trunks_entry: str, numbers: int
) -> DataFrame:
    """Shuffle each tree's rows to the bundle of their frontier node, then grow each bundle's branches."""
    spark, (trunks, bundles) = journal.spark, journal.arrays(trunks_entry)
    conditions = _build_split_conditions(trunks, numbers)
    roots = trunks[: trunks["tree"].max() + 1]
    num_bundles = int(bundles.max()) + 1

    def pack_block(data: tuple) -> Iterator[tuple[int, bytes]]:
        block = Block(*data)
        packer = Packer(block.alphabets, block.slots)
        for node_rows in _bootstrap_block(block, roots, conditions, trunks["waits"]):
            labelled = (
                (node, rows, weights.astype(np.int64), block.labels[rows])
                for node, rows, weights in node_rows
            )
            yield from _pack_bundles(packer, bundles, labelled)

    def grow_bundle(packs: pa.Table) -> pa.Table:
        bundle = packs["bundle"][0].as_py()
        frontier_ids = np.flatnonzero(bundles == bundle)
        nodes = trunks[frontier_ids]
        if payloads := list(filter(None, packs["rows"].to_pylist())):
            bin_codes, bins, (node_ids, weights, labels) = unpack(payloads)
            nodes = _grow_branches(
                nodes,
                np.searchsorted(frontier_ids, node_ids),
                weights,
                labels,
                bin_codes,
                bins,
                numbers,
            )
        features = nodes["feature"].copy()
        [codes] = _filter_arrays(features != LEAF, nodes["code"])
        values = quantize(
            np.divide(
                *_filter_arrays(features == LEAF, nodes["total"], nodes["weight"])
            )
        )
        return pa.table(
            [
                [bundle],
                [features],
                [dictionary_encode(codes)],
                [dictionary_encode(values)],
            ],
            schema=_BUNDLE_SCHEMA,
        )

    # Add an empty pack per bundle so that it is stored even if no rows reach its frontier nodes.
    empty_packs = spark.range(num_bundles, numPartitions=1).select("id", lit(b""))
    packs = spark.createDataFrame(
        blocks.flatMap(pack_block), from_arrow_schema(_PACK_SCHEMA), verifySchema=False
    ).union(empty_packs)
    pending_rows = int(trunks["weight"][trunks["waits"]].sum())
    num_partitions = min(
        num_bundles, max(task_count(spark, per_core=4), pending_rows // _ROWS_PER_TASK)
    )
    by_bundle = packs.withColumn("bundle", col("bundle").cast("int")).repartitionById(
        num_partitions, "bundle"
    )
    return by_bundle.groupBy("bundle").applyInArrow(
        lambda packs: grow_bundle(packs), from_arrow_schema(_BUNDLE_SCHEMA)
    )


def _grow_branches(
    frontier: np.ndarray,
    nodes: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    bin_codes: Sequence[np.ndarray],
    bins: np.ndarray,
    numbers: int,
) -> np.ndarray:
    """Grow a branch from every frontier node, breadth-first. ``nodes`` holds each row's index into ``frontier``.

    Categorical splits tend to be unbalanced, so this uses histogram subtraction: only the smaller child's rows are
    moved and aggregated. The larger child inherits its parent's id and remaining split candidates. If the sums are
    too large to be exact, both children are aggregated. Single-row nodes are never searched for a split.
    """
    sum_limit = exact_sum_limit(labels)
    label_floor = min(labels.min(), 0)
    num_bins = sum(map(len, bin_codes))
    hist = histogram(bin_codes, bins, nodes, weights, labels)
    row_bins = bins.T.astype(np.min_scalar_type(num_bins), order="C")
    candidates, (active, *node_stats) = build_split_candidates(
        hist, numbers
    ), node_sums(hist)
    levels = [frontier]
    node_ids = np.arange(len(frontier))
    next_id = len(frontier)
    offsets, nodes, max_ids = (
        np.arange(0, bins.size, len(bins)),
        nodes.copy(),
        len(frontier) + 2 * len(nodes),
    )
    # Indexed by node id: row count, position among the level's parents, and the bin range sent to the smaller child.
    row_counts = np.bincount(nodes, minlength=max_ids)
    parent_positions = np.empty(max_ids, np.int64)
    exit_ranges = np.zeros((max_ids, 4), row_bins.dtype)
    split_features, lows, spans, _ = exit_ranges.T
    while True:
        level = levels[-1]
        search_nodes = SearchNodes(
            node_ids[active],
            *node_stats,
            *(level[field][active] for field in ("min_leaf", "draws", "seed")),
        )
        splits, split_bins = select_best_candidates(candidates, bin_codes, search_nodes)
        levels.append(children := _apply_splits(level, splits._replace(nodes=active)))
        if not children["waits"].any():
            break

        is_exact = (
            search_nodes.totals - 2 * label_floor * search_nodes.weights < sum_limit
        )
        parents, features, split_bins, is_exact = _filter_arrays(
            splits.features != LEAF, *splits[:2], split_bins, is_exact
        )
        num_groups = len(parents)
        right_is_larger = children["weight"][1::2] > children["weight"][::2]
        low = split_bins + (features < numbers)
        span = np.where(features < numbers, num_bins - 1 - split_bins, 1)
        split_features[parents], parent_positions[parents] = features, np.arange(
            num_groups
        )
        # Unsigned bin indices wrap around, so the complement of a range is also a range.
        lows[parents], spans[parents] = low + right_is_larger * span, np.where(
            right_is_larger, -span, span
        )
        moved = _find_exiting_rows(exit_ranges, row_bins, offsets, nodes)
        spans[parents], groups = 0, parent_positions[nodes[moved]]
        nodes[moved], smaller_ids = next_id + groups, next_id + np.arange(num_groups)
        larger_ids = np.where(is_exact, parents, smaller_ids + num_groups)
        row_counts[smaller_ids] = np.bincount(groups, minlength=num_groups)
        row_counts[larger_ids] = row_counts[parents] - row_counts[smaller_ids]
        if not is_exact.all():
            inexact_rows = np.flatnonzero(np.isin(nodes, parents[~is_exact]))
            moved = np.append(moved, inexact_rows)
            groups = np.append(
                groups, parent_positions[nodes[inexact_rows]] + num_groups
            )
            nodes[moved], num_groups = next_id + groups, 2 * num_groups

        node_ids = np.where(
            right_is_larger, [smaller_ids, larger_ids], [larger_ids, smaller_ids]
        ).T.ravel()
        if not len(
            active := np.flatnonzero(children["waits"] & (row_counts[node_ids] > 1))
        ):
            break
        is_active = np.zeros(next_id + num_groups, np.bool_)
        new_ids = next_id + np.arange(num_groups)
        is_active[node_ids[active]], next_id = True, next_id + num_groups
        source_ids = np.full(num_groups, -1)
        rows = offsets[moved] // len(bins)
        source_ids[: len(parents)] = np.where(is_active[parents], parents, -1)
        moved_hist = histogram(
            bin_codes,
            row_bins.take(rows, axis=0).T.copy(),
            groups,
            weights[rows],
            labels[rows],
        )
        candidates = propagate_split_candidates(
            candidates,
            is_active,
            moved_hist,
            source_ids,
            np.where(is_active[new_ids], new_ids, -1),
            numbers,
        )
        node_stats = children["weight"][active], children["total"][active]
        # Drop rows that have reached a leaf only once there are enough to justify the copy.
        if 4 * row_counts[node_ids[active]].sum() < 3 * len(nodes):
            offsets, nodes = _filter_arrays(is_active[nodes], offsets, nodes)
    return np.concatenate([level.view(np.uint8) for level in levels]).view(_NODE_DTYPE)


def _find_exiting_rows(
    exit_ranges: np.ndarray, bins: np.ndarray, offsets: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the indices of rows whose bin falls in their node's exit range.

    Each range is stored as (feature, lowest bin, span), padded so that it can be read as one word.
    """
    is_exiting = np.empty(len(nodes), np.bool_)
    for batch in (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, len(nodes), _ROWS_PER_BATCH)
    ):
        split_features, lows, spans, _ = exit_ranges.take(
            nodes[batch], axis=0, mode="clip"
        ).T
        np.less(
            bins.take(offsets[batch] + split_features, mode="clip") - lows,
            spans,
            out=is_exiting[batch],
        )
    return np.flatnonzero(is_exiting)


def _apply_splits(level: np.ndarray, splits: Splits) -> np.ndarray:
    """Write the splits to their nodes in place and return the child nodes."""
    level["feature"][splits.nodes], level["code"][splits.nodes] = (
        splits.features,
        splits.codes,
    )
    level["weight"][splits.nodes], level["total"][splits.nodes] = np.add(
        *splits.weights.T
    ), np.add(*splits.totals.T)
    parents, weights, totals = _filter_arrays(
        splits.features != LEAF, splits.nodes, splits.weights, splits.totals
    )
    children = level.take(np.repeat(parents, 2))
    children["seed"] = mixed(
        children["seed"] + np.tile(np.array([1, 2], np.uint64), len(parents))
    )
    children["weight"], children["total"], children["feature"] = (
        weights.ravel(),
        totals.ravel(),
        LEAF,
    )
    children["levels"] -= 1
    children["waits"] = _can_split(children)
    return children


def _can_split(nodes: np.ndarray) -> np.ndarray:
    return (nodes["levels"] > 0) & (nodes["weight"] >= 2 * nodes["min_leaf"])


def _bootstrap_block(
    block: Block, roots: np.ndarray, tests: _SplitConditions, is_target: np.ndarray
) -> Iterator[list[_NodeRows]]:
    """Yield each target frontier node's bootstrapped rows and weights, per batch of trees in the block's sample."""
    should_visit = _mark_ancestors(tests, is_target)
    for batch in _batch_roots(roots[roots["sample"] == block.sample], len(block.keys)):
        node_rows = [
            (node, rows, weights[rows])
            for tree, weights in zip(
                batch["tree"],
                bootstrap_weights(block.keys, block.copies, batch["seed"]),
            )
            for node, rows in _route_rows(
                tests, block.codes, tree, should_visit, weights > 0
            )
        ]
        if node_rows:
            yield node_rows


def bootstrap_weights(
    keys: np.ndarray, copies: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return Poisson bootstrap weights of shape (trees, distinct rows), using each row's ``copies`` as the mean.

    Each draw is derived from a hash of the tree's seed and the row's content. Large means are approximated by a
    logistic distribution with the same variance.
    """
    bits = mixed(keys ^ seeds[:, None]) >> np.uint64(64 - _UNIFORM_BITS)
    # Fast path: most rows have no duplicates and a small count, which a few integer comparisons can determine.
    masks = [bits >= threshold for threshold in _FIRST_CDF_THRESHOLDS]
    counts = sum(mask.view(np.uint8) for mask in masks).astype(np.float64)
    fallback_indices = np.flatnonzero(masks[-1] | (copies > 1))
    uniform = (bits.ravel()[fallback_indices] + 0.5) / 2**_UNIFORM_BITS
    counts.ravel()[fallback_indices] = _poisson_counts(
        uniform, copies[fallback_indices % len(keys)]
    )
    return counts


def _poisson_counts(uniform: np.ndarray, means: np.ndarray) -> np.ndarray:
    cdf_indices = np.searchsorted(
        _POISSON_CDF, uniform + (np.minimum(means, _TABLED_MEANS) - 1)
    )
    counts = (cdf_indices & _TABLED_COUNTS - 1).astype(np.float64)
    large_indices = np.flatnonzero(means > _TABLED_MEANS)
    logistic = np.log(uniform[large_indices] / (1 - uniform[large_indices]))
    counts[large_indices] = np.rint(
        means[large_indices] + np.sqrt(3 * means[large_indices]) / np.pi * logistic
    ).clip(min=0)
    return counts


def _partial_sums(
    cars: DataFrame,
    journal: Journal,
    trunks_entry: str,
    bundles_entry: str,
    numbers: int,
) -> DataFrame:
    """Sum one tree group's leaf values into a ``total`` per ``car`` and ``learner``."""
    trunks, bundles = journal.arrays(trunks_entry)
    conditions = _build_split_conditions(trunks, numbers)
    roots = trunks[: trunks["tree"].max() + 1]
    learners = trunks["learner"].astype(np.int64)
    should_visit = np.ones(len(trunks), np.bool_)

    def iter_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (tree ids, feature codes, car ids) for each block of cars from the same sample."""
        for batch in (
            batch.sort_by("_sample")
            for batch in _coalesce_batches(batches, _CARS_PER_BLOCK)
        ):
            for sample, run in _runs(batch["_sample"].to_numpy()):
                ids = batch["car"][run].to_numpy()
                codes = np.ascontiguousarray(
                    batch["_codes"][run].flatten().to_numpy().reshape(len(ids), -1).T
                )
                yield roots["tree"][roots["sample"] == sample], codes, ids

    def route_cars(trees: np.ndarray, codes: np.ndarray) -> Iterator[_NodeRows]:
        for tree in trees:
            yield from _route_rows(
                conditions, codes, tree, should_visit, np.ones(codes.shape[1], np.bool_)
            )

    def count_bundle_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(bundles.max() + 1, np.int64)
        for trees, codes, _ in iter_blocks(batches):
            for node, rows in route_cars(trees, codes):
                sizes[bundles[node]] += len(rows)
        yield pa.record_batch(
            [np.flatnonzero(sizes), sizes[sizes > 0]], schema=_SIZE_SCHEMA
        )

    def pack_cars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees, codes, ids in iter_blocks(batches):
            packer = Packer(*index_codes(codes))
            for batch_trees in _batch_roots(trees, len(ids)):
                packs = _pack_bundles(
                    packer,
                    bundles,
                    [
                        (node, rows, ids[rows])
                        for node, rows in route_cars(batch_trees, codes)
                    ],
                )
                yield pa.record_batch(list(zip(*packs)), schema=_PACK_SCHEMA)

    def predict_bundle(packs: pa.Table, bundle_table: pa.Table) -> pa.Table:
        """Return the cars' leaf values, as one row per learner and car id range."""
        if not packs.num_rows:
            return _PREDICTION_SCHEMA.empty_table()
        bin_codes, bins, (node_ids, ids) = unpack(packs["rows"].to_pylist())
        start_nodes = np.searchsorted(
            np.flatnonzero(bundles == bundle_table["bundle"][0].as_py()), node_ids
        )
        features = bundle_table["features"][0].values.to_numpy()
        nodes = {
            "feature": features,
            "code": np.zeros(len(features), np.int64),
            "value": np.zeros(len(features)),
        }
        nodes["code"][np.flatnonzero(features != LEAF)] = dictionary_decode(
            bundle_table["codes"][0], np.int64
        )
        nodes["value"][np.flatnonzero(features == LEAF)] = dictionary_decode(
            bundle_table["values"][0], np.float64
        )
        leaves = _traverse_to_leaves(nodes, numbers, bin_codes, bins, start_nodes)

        return _serialize_predictions(ids, learners[node_ids], nodes["value"][leaves])

    def sum_predictions(predictions: pa.Table) -> pa.Table:
        offsets = np.frombuffer(
            b"".join(predictions["cars"].to_pylist()), np.int16
        ).astype(np.int64)
        values = np.frombuffer(b"".join(predictions["values"].to_pylist()))
        seen = np.flatnonzero(np.bincount(offsets))
        ids = predictions["range"][0].as_py() * _CARS_PER_RANGE + seen
        learner = predictions["learner"][0].as_py()
        return pa.table(
            [ids, np.full(len(ids), learner), np.bincount(offsets, values)[seen]],
            schema=_SUM_SCHEMA,
        )

    packs = cars.mapInArrow(pack_cars, from_arrow_schema(_PACK_SCHEMA))
    sizes = cars.mapInArrow(count_bundle_rows, from_arrow_schema(_SIZE_SCHEMA))
    tiles = cogroup_in_tiles(
        packs, journal.table(bundles_entry), "bundle", _PAIRS_PER_TILE, left_sizes=sizes
    )
    predictions = tiles.applyInArrow(
        predict_bundle, from_arrow_schema(_PREDICTION_SCHEMA)
    )
    by_range = predictions.repartition(
        task_count(cars.sparkSession), "range", "learner"
    ).groupBy("range", "learner")
    return by_range.applyInArrow(
        lambda predictions: sum_predictions(predictions), from_arrow_schema(_SUM_SCHEMA)
    )


def _serialize_predictions(
    ids: np.ndarray, learners: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Serialize car id offsets and predicted values, with one row per id range and learner.

    Both are stored as bytes because Spark would convert a list element by element.
    """
    ranges = ids // _CARS_PER_RANGE
    keys = ranges * (learners.max() + 1) + learners
    order = np.argsort(keys, kind="stable")
    runs = [order[run] for _, run in _runs(keys[order])]
    first_rows = [run[0] for run in runs]
    offsets = (ids - ranges * _CARS_PER_RANGE).astype(np.int16)
    columns = ([column[run].tobytes() for run in runs] for column in (offsets, values))
    return pa.table(
        [ranges[first_rows], learners[first_rows], *columns], schema=_PREDICTION_SCHEMA
    )


def _encode_split_ranges(
    features: np.ndarray, codes: np.ndarray, numbers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``features``, ``lows`` and ``spans`` columns of ``_SplitConditions``.

    A numeric value goes right if it exceeds the split's code, and a categorical value if it equals it.
    """
    is_split = features != LEAF
    is_numeric = is_split & (features < numbers)
    return (
        features.clip(min=0).astype(np.int64),
        codes + is_numeric,
        is_numeric * np.uint64(1 << 62) + is_split,
    )


def _build_split_conditions(
    nodes: np.ndarray | dict[str, np.ndarray], numbers: int
) -> _SplitConditions:
    parents = np.flatnonzero(nodes["feature"] != LEAF)
    left_children = np.arange(len(nodes["feature"]))
    left_children[parents] = len(left_children) - 2 * np.arange(len(parents), 0, -1)
    columns = (
        *_encode_split_ranges(nodes["feature"], nodes["code"], numbers),
        left_children,
    )
    return _SplitConditions(np.stack(columns, axis=1, dtype=np.int64))


def _step(
    tests: _SplitConditions, codes: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    features, lows, spans, left_children = tests.by_node.take(
        nodes, axis=0, mode="clip"
    ).T
    flat_indices = features * codes.shape[1]
    flat_indices += rows
    values = codes.take(flat_indices, mode="clip")
    values -= lows
    return left_children + (values.view(np.uint64) < spans.view(np.uint64))


def _traverse_to_leaves(
    branches: dict[str, np.ndarray],
    numbers: int,
    bin_codes: Sequence[np.ndarray],
    bins: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Advance each row from its frontier node to a leaf, in place, using batches that fit in the CPU cache."""
    conditions = _build_split_conditions(branches, numbers)
    flat_codes = np.concatenate(bin_codes)
    is_split = branches["feature"] != LEAF
    chains = Chains(branches["feature"], branches["code"], bin_codes, numbers)
    for start in range(0, len(nodes), _TRAVERSAL_BATCH_SIZE):
        batch_bins = bins[:, start : start + _TRAVERSAL_BATCH_SIZE]
        batch_nodes = nodes[start : start + _TRAVERSAL_BATCH_SIZE]
        chains.skip(batch_bins, batch_nodes)
        codes = flat_codes.take(batch_bins, mode="clip")
        rows = np.arange(len(batch_nodes))
        current_nodes = batch_nodes
        while len(rows):
            for _ in range(_TRAVERSAL_STEPS_PER_PASS):
                current_nodes = _step(conditions, codes, rows, current_nodes)
            is_active = is_split.take(current_nodes, mode="clip")
            # Drop rows that have reached a leaf only once there are enough to justify the copy.
            if 4 * np.count_nonzero(is_active) < 3 * len(rows):
                batch_nodes[rows] = current_nodes
                rows, current_nodes = _filter_arrays(is_active, rows, current_nodes)
    return nodes


def _mark_ancestors(tests: _SplitConditions, is_target: np.ndarray) -> np.ndarray:
    """Return a mask of the target nodes and all their ancestors."""
    is_marked = is_target.copy()
    parents = np.flatnonzero(tests.spans)
    nodes = np.flatnonzero(is_target)
    first_child = len(is_target) - 2 * len(parents)
    while len(
        nodes := np.unique(parents[(nodes[nodes >= first_child] - first_child) // 2])
    ):
        is_marked[nodes] = True
    return is_marked


def _route_rows(
    tests: _SplitConditions,
    codes: np.ndarray,
    root: int,
    should_visit: np.ndarray,
    row_mask: np.ndarray,
) -> Iterator[_NodeRows]:
    """Yield each frontier node reachable through ``should_visit`` nodes, with the rows routed to it.

    A trunk has few nodes with many rows each, so each split is evaluated on a whole column.
    """
    stack = [(int(root), None, codes, row_mask)]
    while stack:
        node, rows, codes, row_mask = stack.pop()
        if not should_visit[node] or not (count := np.count_nonzero(row_mask)):
            continue
        if not tests.spans[node] or 32 * count < len(row_mask):
            indices = np.flatnonzero(row_mask)
            rows = indices if rows is None else rows[indices]
            if not tests.spans[node]:
                yield node, rows
                continue
            codes = codes.take(indices, axis=1)
            row_mask = row_mask[indices]
        column = codes[tests.features[node]]
        low = tests.lows[node]
        left = int(tests.left_children[node])
        right_mask = row_mask & (
            column == low if tests.spans[node] == 1 else column >= low
        )
        stack += [
            (left + 1, rows, codes, right_mask),
            (left, rows, codes, row_mask ^ right_mask),
        ]


def _batch_roots(roots: np.ndarray, rows: int) -> Iterator[np.ndarray]:
    batch_size = max(_PAIRS_PER_BATCH // rows, 1)
    return (
        roots[start : start + batch_size] for start in range(0, len(roots), batch_size)
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate record batches until each has at least ``rows`` rows. The last batch may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _pack_bundles(
    packer: Packer, bundles: np.ndarray, arrivals: Iterable[_NodeRows]
) -> Iterator[tuple[int, bytes]]:
    """Yield one pack per bundle, with node ids as its first column. A bundle's frontier nodes are consecutive."""
    for bundle, node_rows in itertools.groupby(
        sorted(arrivals, key=itemgetter(0)), lambda item: bundles[item[0]]
    ):
        yield int(bundle), packer.pack(*_by_row(node_rows))


def _by_row(arrivals: Iterable[_NodeRows]) -> tuple[np.ndarray, ...]:
    """Flatten per-node groups into parallel arrays of row indices, frontier node ids and any additional columns."""
    node_ids, rows, *columns = zip(*arrivals)
    return (
        np.concatenate(rows),
        np.repeat(node_ids, list(map(len, rows))),
        *map(np.concatenate, columns),
    )


def _runs(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    bounds = [
        *np.flatnonzero(np.diff(sorted_keys, prepend=-1)).tolist(),
        len(sorted_keys),
    ]
    return (
        (int(sorted_keys[start]), slice(start, end))
        for start, end in itertools.pairwise(bounds)
    )


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [array[indices] for array in arrays]
