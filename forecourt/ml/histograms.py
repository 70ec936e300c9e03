"""Distributed split finding for tree training: build label histograms per node and code, merge them, and select splits.

Labels are quantized to a binary grid with a step of about 1e-6. Their sums are then exact up to 2^33 (2^53 for
integer prices), so a tree is independent of both row order and partitioning.

Named tuples are converted to plain tuples between tasks, so Spark does not serialize the class with each one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

# Sentinel split condition for leaf nodes: a comparison that routes every row to the left.
LEAF = -1
LEAF_CODE = np.iinfo(np.int64).max

_QUANTIZATION_SCALE = 2.0**20
_FAN_IN = 64
# Features are crossed as long as each combination of their codes averages at least this many rows.
_ROWS_PER_COMBINATION = 32
# Bit layout of a cell key, from high to low: node, feature, slot.
_NODE_SHIFT, _FEATURE_SHIFT = 38, 31


class Block(NamedTuple):
    """Distinct rows of one sample. ``codes`` and ``slots`` have one row per feature; see ``index_codes``."""

    sample: int
    shard: int
    codes: np.ndarray
    alphabets: Sequence[np.ndarray]
    slots: np.ndarray
    labels: np.ndarray
    copies: np.ndarray
    keys: np.ndarray


class Histogram(NamedTuple):
    """The weight and weighted label sum of each non-empty cell, indexed by ``node * number of slots + slot``."""

    alphabets: Sequence[np.ndarray]
    cells: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


class SplitCandidates(NamedTuple):
    """Candidate split cells for either the numeric or the categorical features, sorted by key.

    ``bounds`` delimits one run per node and feature. A feature that is constant within a node needs no run there.
    """

    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    bounds: np.ndarray


class SearchNodes(NamedTuple):
    """The nodes to find splits for, with their sums and split parameters; see ``find_best_splits``."""

    nodes: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    min_leaf: np.ndarray
    draws: np.ndarray
    seeds: np.ndarray


class Splits(NamedTuple):
    """Each node's split condition. ``weights`` and ``totals`` have two columns, for the left and right child."""

    nodes: np.ndarray
    features: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def choose_splits(
    parts: RDD, num_shards: int, split_fn: Callable[[int, tuple], Splits]
) -> list[tuple[int, Splits]]:
    """Merge the histograms for each key and choose their splits on the executors, in a single Spark job.

    ``parts`` holds ``((key, shard), histogram)``. Shards are tree-reduced ``_FAN_IN`` at a time, which bounds the
    number of histograms that any one task has to fetch for a key.
    """
    while num_shards > 1:
        num_shards = math.ceil(num_shards / _FAN_IN)
        parts = parts.map(lambda kv: ((kv[0][0], kv[0][1] // _FAN_IN), kv[1]))
        parts = parts.reduceByKey(_merge_histograms, parts.getNumPartitions())
    splits_rdd = parts.map(lambda kv: (kv[0][0], tuple(split_fn(kv[0][0], kv[1]))))
    return [(key, Splits(*splits)) for key, splits in splits_rdd.collect()]


def index_codes(codes: np.ndarray) -> tuple[Sequence[np.ndarray], np.ndarray]:
    """Return each feature's alphabet (sorted distinct codes) and each code's slot (index across all alphabets)."""
    alphabets, local_indices = zip(
        *(np.unique(column, return_inverse=True) for column in codes)
    )
    return alphabets, (
        np.stack(local_indices) + _first_slots(alphabets)[:-1, None]
    ).astype(np.int32)


def histogram(
    alphabets: Sequence[np.ndarray],
    slots: np.ndarray,
    nodes: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
) -> Histogram:
    """Build a histogram that counts each row in its node, once per feature."""
    return _tally(alphabets, slots, nodes, weights, weights * labels)


def to_local_indices(alphabets: Sequence[np.ndarray], slots: np.ndarray) -> np.ndarray:
    """Convert slots to indices into each feature's own alphabet, using the smallest dtype that fits."""
    return (slots - _first_slots(alphabets)[:-1, None]).astype(
        np.min_scalar_type(max(map(len, alphabets)) - 1)
    )


class HistogramBuilder:
    """Builds histograms over fixed rows (from ``to_local_indices``) as their nodes and quantized labels change.

    Low-cardinality features are crossed, aggregated jointly and then marginalized. Each weight and total are packed
    into the low and high bits of one integer and summed together. Falls back to the module-level ``histogram`` if
    the sums are too large to pack or there are too many cells.
    """

    def __init__(
        self,
        alphabets: Sequence[np.ndarray],
        local_indices: np.ndarray,
        copies: np.ndarray,
    ) -> None:
        self._alphabets = alphabets
        self._places = local_indices
        self._first_slots = _first_slots(alphabets)
        self._copies = copies.astype(np.int64)
        self._weight = int(copies.sum())
        self._crossed = []
        self._width = 0
        for features in _group_features_to_cross(
            list(map(len, alphabets)), local_indices.shape[1] // _ROWS_PER_COMBINATION
        ):
            shape = [len(alphabets[feature]) for feature in features]
            joint_idx = np.zeros(local_indices.shape[1], np.uint32)
            for feature, size in zip(features, shape):
                joint_idx *= size
                joint_idx += local_indices[feature]
            self._crossed.append(
                (features, shape, self._width, joint_idx + self._width)
            )
            self._width += math.prod(shape)

    def histogram(
        self, nodes: np.ndarray, node_offset: int, labels: np.ndarray
    ) -> Histogram:
        """Build a histogram that counts each row in node ``node_offset + nodes``."""
        num_nodes = int(nodes.max()) + 1
        weight_bits = self._weight.bit_length()
        can_pack = max(
            labels.max(), -labels.min(), 1
        ) * self._weight * _QUANTIZATION_SCALE < 2.0 ** min(53, 62 - weight_bits)
        if not can_pack or num_nodes * self._width > 4 * self._places.size:
            slots = self._places + self._first_slots[:-1, None]
            return histogram(
                self._alphabets,
                slots,
                nodes.astype(np.int64) + node_offset,
                self._copies,
                labels,
            )

        packed = (labels * (_QUANTIZATION_SCALE * 2.0**weight_bits)).astype(np.int64)
        packed += 1
        packed *= self._copies
        starts = nodes.astype(np.uint32) * self._width
        sums = np.zeros((num_nodes, self._width), np.int64)
        slot_sums = np.empty((num_nodes, self._first_slots[-1]), np.int64)
        for features, shape, offset, joint_idx in self._crossed:
            np.add.at(sums.ravel(), (starts + joint_idx).astype(np.intp), packed)
            joint_sums = sums[:, offset : offset + math.prod(shape)].reshape(
                num_nodes, *shape
            )
            for axis, feature in enumerate(features, start=1):
                marginal = np.einsum(joint_sums, range(joint_sums.ndim), [0, axis])
                slot_sums[
                    :, self._first_slots[feature] : self._first_slots[feature + 1]
                ] = marginal
        cells = np.flatnonzero(slot_sums != 0)
        sums = slot_sums.ravel()[cells]
        cells = cells + node_offset * slot_sums.shape[1]
        return Histogram(
            self._alphabets,
            cells,
            (sums & (1 << weight_bits) - 1).astype(np.float64),
            (sums >> weight_bits) / _QUANTIZATION_SCALE,
        )


def find_best_splits(
    hist: Histogram,
    numbers: int,
    min_leaf: np.ndarray,
    max_features: np.ndarray,
    seeds: np.ndarray,
) -> Splits:
    """Find the split that most reduces each node's squared error, with a weight of at least ``min_leaf`` per child.

    The first ``numbers`` features are numeric and split on a threshold; the rest are categorical and split
    one-vs-rest. Each node samples ``max_features`` of the features that can split it, using its seed for sampling and
    tie-breaking. ``min_leaf``, ``max_features`` and ``seeds`` are indexed by node.
    """
    nodes, weights, totals = node_sums(hist)
    search_nodes = SearchNodes(
        nodes, weights, totals, min_leaf[nodes], max_features[nodes], seeds[nodes]
    )
    return select_best_candidates(
        build_split_candidates(hist, numbers), hist.alphabets, search_nodes
    )[0]


def node_sums(hist: Histogram) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes of a histogram with their weights and label totals."""
    nodes = hist.cells // sum(map(len, hist.alphabets))
    starts = np.flatnonzero(_changes(nodes))
    return nodes[starts], *(
        np.add.reduceat(values, starts) / len(hist.alphabets) for values in hist[2:]
    )


def build_split_candidates(hist: Histogram, numbers: int) -> list[SplitCandidates]:
    """Return the numeric and the categorical split candidates, in that order."""
    nodes, subkeys, has_multiple_codes, type_masks = _classify_cells(hist, numbers)
    keys = subkeys + (nodes << _NODE_SHIFT)
    indices_by_type = (np.flatnonzero(has_multiple_codes & mask) for mask in type_masks)
    return [
        _group_into_runs(keys[idx], hist.weights[idx], hist.totals[idx])
        for idx in indices_by_type
    ]


def propagate_split_candidates(
    candidates: Sequence[SplitCandidates],
    is_inherited: np.ndarray,
    hist: Histogram,
    sources: np.ndarray,
    new_ids: np.ndarray,
    numbers: int,
) -> list[SplitCandidates]:
    """Return the inherited candidates, updated by histogram subtraction, followed by those of the nodes in ``hist``.

    Node ``n`` of ``hist`` is subtracted from node ``sources[n]``, where its rows came from, and gets the ID
    ``new_ids[n]``. Either is -1 if there is none. New IDs must be ascending and greater than all existing ones, so
    that the keys stay ordered without a sort. ``candidates`` is modified in place and must not be reused.
    """
    nodes, subkeys, has_multiple_codes, type_masks = _classify_cells(hist, numbers)
    sources = sources[nodes]
    new_ids = new_ids[nodes]
    next_candidates = []
    has_source = sources >= 0
    is_new_candidate = has_multiple_codes & (new_ids >= 0)
    for (keys, weights, totals, bounds), type_mask in zip(candidates, type_masks):
        if len(keys):
            cell_idx = np.flatnonzero(type_mask & has_source)
            lookup_keys = subkeys[cell_idx] + (sources[cell_idx] << _NODE_SHIFT)
            positions = np.searchsorted(keys, lookup_keys)
            matched = np.flatnonzero(keys.take(positions, mode="clip") == lookup_keys)
            cell_idx = cell_idx[matched]
            positions = positions[matched]
            np.subtract.at(weights, positions, hist.weights[cell_idx])
            np.subtract.at(totals, positions, hist.totals[cell_idx])
        run_lengths = np.diff(bounds)
        is_active = (run_lengths > 1) & is_inherited[keys[bounds[:-1]] >> _NODE_SHIFT]
        retained_idx, new_idx = np.flatnonzero(
            is_active.repeat(run_lengths) & (weights > 0)
        ), np.flatnonzero(type_mask & is_new_candidate)
        columns = [
            np.empty(len(retained_idx) + len(new_idx), column.dtype)
            for column in (keys, weights, totals)
        ]
        for column, inherited, added in zip(
            columns, (keys, weights, totals), (subkeys, *hist[2:])
        ):
            inherited.take(retained_idx, out=column[: len(retained_idx)], mode="clip")
            added.take(new_idx, out=column[len(retained_idx) :], mode="clip")
        columns[0][len(retained_idx) :] += new_ids[new_idx] << _NODE_SHIFT
        next_candidates.append(_group_into_runs(*columns))
    return next_candidates


def select_best_candidates(
    candidates: Sequence[SplitCandidates],
    alphabets: Sequence[np.ndarray],
    search_nodes: SearchNodes,
) -> tuple[Splits, np.ndarray]:
    """Return the best splits and their slots; see ``find_best_splits``. ``search_nodes`` must cover all candidates."""
    nodes, weights, totals, min_leaf, max_features, seeds = search_nodes
    node_positions = np.empty(nodes.max() + 1, np.int64)
    abs_deviation_sums = np.zeros(len(nodes))
    node_positions[nodes] = np.arange(len(nodes))
    runs_by_type = [
        _CandidateRuns(group, is_numeric, node_positions, search_nodes)
        for group, is_numeric in zip(candidates, (True, False))
        if len(group.keys)
    ]
    for runs in runs_by_type:
        np.add.at(abs_deviation_sums, runs.cell_owners, np.abs(runs.deviations))
    scales = 2.0**60 / np.where(abs_deviation_sums > 0, abs_deviation_sums, 1)
    feature_gains = np.zeros((len(alphabets), len(nodes)), np.float32)
    for runs in runs_by_type:
        feature_gains.ravel()[runs.features * len(nodes) + runs.owners] = (
            runs.best_gains(scales, weights, min_leaf)
        )
    features = _select_best_features(feature_gains, max_features, seeds)

    splits = Splits(
        nodes, features, np.full(len(nodes), LEAF_CODE), *np.zeros((2, len(nodes), 2))
    )
    splits.weights[:, 0], splits.totals[:, 0], slots = (
        weights,
        totals,
        np.zeros(len(nodes), np.int64),
    )
    for runs in runs_by_type:
        runs.cut(seeds, np.concatenate(alphabets), splits, slots)
    return splits, slots


def goes_right(
    values: np.ndarray, features: np.ndarray, codes: np.ndarray, numbers: int
) -> np.ndarray:
    """Return a mask of the values routed right: numeric ones above the split code, categorical ones equal to it."""
    is_numeric = features < numbers
    return is_numeric & (values > codes) | ~is_numeric & (values == codes)


def quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def exact_sum_limit(labels: np.ndarray) -> float:
    """Return the bound on the sum of absolute values below which sums and differences of these labels are exact."""
    return (
        2.0**53
        if np.array_equal(labels, np.rint(labels))
        else 2.0**53 / _QUANTIZATION_SCALE
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator to each 64-bit state."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


class _CandidateRuns:
    """Search state for a set of split candidates. ``owners`` is the index of each run's node in ``search_nodes``."""

    def __init__(
        self,
        candidates: SplitCandidates,
        is_numeric: bool,
        node_positions: np.ndarray,
        search_nodes: SearchNodes,
    ) -> None:
        self.cuts = candidates
        self.is_number = is_numeric
        first_keys = candidates.keys[candidates.bounds[:-1]]
        self.owners = node_positions[first_keys >> _NODE_SHIFT]
        self.features = (first_keys & (1 << _NODE_SHIFT) - 1) >> _FEATURE_SHIFT
        self.cell_runs = np.arange(len(first_keys)).repeat(np.diff(candidates.bounds))
        self.cell_owners = self.owners[self.cell_runs]
        self.deviations = (
            candidates.totals
            - candidates.weights
            * (search_nodes.totals / search_nodes.weights)[self.cell_owners]
        )
        self.sides = (
            self._running(candidates.weights) if is_numeric else candidates.weights
        )
        self.gains = np.empty(len(candidates.keys), np.float32)
        self.best = np.zeros(len(first_keys), np.float32)

    def best_gains(
        self, scales: np.ndarray, weights: np.ndarray, min_leaf: np.ndarray
    ) -> np.ndarray:
        """Return each run's best gain (error reduction) on a per-node scale, or 0 if it has no valid split.

        Deviations from the node mean are scaled to integers, so that an extreme price in one node cannot reduce the
        precision of the next node's cumulative sums. Gains are rounded, so that splits into the same two sets tie.
        """
        numerators = scales[self.cell_owners]
        complement_weights = weights[self.cell_owners]
        numerators *= self.deviations
        numerators = (
            self._running(numerators)
            if self.is_number
            else np.trunc(numerators, out=numerators)
        )
        numerators *= numerators
        complement_weights -= self.sides
        if min_leaf.max() > 1:
            numerators *= (
                np.minimum(self.sides, complement_weights)
                >= min_leaf.astype(np.float64)[self.cell_owners]
            )
        # Splitting at the last cell of a numeric run, or the only cell of a categorical run, leaves one child empty.
        last_cells = self.cuts.bounds[1:] - 1
        complement_weights[last_cells[complement_weights[last_cells] <= 0]] = np.inf
        complement_weights *= self.sides
        np.divide(numerators, complement_weights, out=self.gains, casting="same_kind")
        # Gains are non-negative, so their bit patterns sort in the same order, and integer comparison is faster.
        np.maximum.at(
            self.best.view(np.int32), self.cell_runs, self.gains.view(np.int32)
        )
        return self.best

    def cut(
        self, seeds: np.ndarray, codes: np.ndarray, splits: Splits, slots: np.ndarray
    ) -> None:
        """Fill in ``splits`` and ``slots`` in place for nodes split on these features. ``codes`` is indexed by slot."""
        is_selected = self.features == splits.features[self.owners]
        tied = np.flatnonzero(
            self.gains == np.where(is_selected, self.best, -1)[self.cell_runs]
        )
        bounds = np.append(np.flatnonzero(_changes(self.cell_runs[tied])), len(tied))
        runs = is_selected.nonzero()[0]
        node_idx = self.owners[runs]
        starts = self.cuts.bounds[runs]
        ends = self.cuts.bounds[runs + 1]
        cells = tied[
            bounds[1:]
            - 1
            - (seeds[node_idx] >> np.uint64(1)).astype(np.int64) % np.diff(bounds)
        ]

        split_slots, next_slots = (
            self.cuts.keys.take([cells, cells + 1], mode="clip")
            & (1 << _FEATURE_SHIFT) - 1
        )
        slots[node_idx] = split_slots
        splits.codes[node_idx] = (
            (codes[split_slots] + codes[next_slots]) // 2
            if self.is_number
            else codes[split_slots]
        )
        side_weights = self.sides[cells]
        weights = (splits.weights[node_idx, 0] - side_weights, side_weights)
        totals = np.append(self.cuts.totals, 0)
        # Sum each child separately, since subtraction would lose small prices next to a very large one.
        if self.is_number:
            left, right, _ = (
                np.add.reduceat(totals, np.ravel([starts, cells + 1, ends], "F"))
                .reshape(-1, 3)
                .T
            )
        else:
            right, totals[cells] = totals[cells], 0
            left = np.add.reduceat(totals, np.ravel([starts, ends], "F"))[::2]
        splits.weights[node_idx, 0], splits.weights[node_idx, 1] = (
            weights[::-1] if self.is_number else weights
        )
        splits.totals[node_idx, 0], splits.totals[node_idx, 1] = left, right

    def _running(self, values: np.ndarray) -> np.ndarray:
        """Truncate the values to integers and return their cumulative sums within each run."""
        cumulative = np.cumsum(values.astype(np.int64))
        cumulative -= np.append(0, cumulative[self.cuts.bounds[1:-1] - 1])[
            self.cell_runs
        ]
        return cumulative.astype(np.float64)


def _select_best_features(
    gains: np.ndarray, max_features: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Select the sampled feature (row) with the highest gain for each node (column), breaking ties by sampling order."""
    salts = mixed(np.arange(len(gains), dtype=np.uint64))
    max_hash = ~np.uint64(0)
    if max_features.min() < len(gains):
        hashes = mixed(seeds ^ salts[:, None]) | (gains <= 0) * max_hash
        gains = gains * (
            sum((feature_hashes < hashes).view(np.int8) for feature_hashes in hashes)
            < max_features
        )
    tied = np.flatnonzero((gains == gains.max(axis=0)) & (gains > 0))
    features = tied // len(seeds)
    nodes = tied - features * len(seeds)
    hashes, min_hashes = mixed(seeds[nodes] ^ salts[features]), np.full(
        len(seeds), max_hash
    )
    np.minimum.at(min_hashes, nodes, hashes)
    selected = np.flatnonzero(hashes == min_hashes[nodes])
    best_features = np.full(len(seeds), LEAF, np.int8)
    best_features[nodes[selected]] = features[selected]
    return best_features


def _classify_cells(
    hist: Histogram, numbers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return each cell's node and subkey (feature and slot), a multi-cell run mask, and (numeric, categorical) masks."""
    slot_offsets = _first_slots(hist.alphabets)
    features = np.arange(len(hist.alphabets)).repeat(np.diff(slot_offsets))
    nodes = hist.cells // len(features)
    subkeys = (features << _FEATURE_SHIFT | np.arange(len(features)))[
        hist.cells - nodes * len(features)
    ]
    is_run_start = _changes(nodes) | _changes(subkeys >> _FEATURE_SHIFT)
    is_numeric = subkeys < numbers << _FEATURE_SHIFT
    return (
        nodes,
        subkeys,
        ~(is_run_start & np.append(is_run_start[1:], True)),
        (is_numeric, ~is_numeric),
    )


def _group_into_runs(
    keys: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> SplitCandidates:
    starts = np.flatnonzero(_changes(keys >> _FEATURE_SHIFT))
    return SplitCandidates(keys, weights, totals, np.append(starts, len(keys)))


def _merge_histograms(*parts: tuple) -> tuple:
    parts = [Histogram(*part) for part in parts]
    alphabets = [
        np.unique(np.concatenate(codes))
        for codes in zip(*(part.alphabets for part in parts))
    ]
    slot_offsets = _first_slots(alphabets)

    def remap_slots(part: Histogram) -> tuple[np.ndarray, ...]:
        per_feature = zip(slot_offsets, alphabets, part.alphabets)
        new_slots = np.concatenate(
            [
                offset + np.searchsorted(merged, local)
                for offset, merged, local in per_feature
            ]
        )
        nodes = part.cells // len(new_slots)
        return (
            new_slots[part.cells - nodes * len(new_slots)],
            nodes,
            part.weights,
            part.totals,
        )

    slots, *columns = map(np.concatenate, zip(*map(remap_slots, parts)))
    return tuple(_tally(alphabets, slots[None], *columns))


def _tally(
    alphabets: Sequence[np.ndarray],
    slots: np.ndarray,
    nodes: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
) -> Histogram:
    """Aggregate weights and totals by node and slot: in a dense array if there are few nodes, otherwise by sorting.

    Both are summed in one operation, as the real and imaginary parts of a complex number.
    """
    num_slots = sum(map(len, alphabets))
    min_node = nodes.min()
    packed = weights + 1j * totals
    starts = (nodes - min_node) * num_slots
    dense_size = (nodes.max() - min_node + 1) * num_slots
    if dense_size < 2 * slots.size:
        sums = np.zeros(dense_size, np.complex128)
        for feature_slots in slots:
            np.add.at(sums, starts + feature_slots, packed)
        cells = np.flatnonzero(sums.real > 0)
        sums = sums[cells]
    else:
        row_bits = len(nodes).bit_length()
        sort_keys = (
            (slots.astype(np.int64) << row_bits)
            + (starts << row_bits | np.arange(len(nodes)))
        ).ravel()
        sort_keys.sort()
        row_idx = sort_keys & (1 << row_bits) - 1
        sort_keys >>= row_bits
        is_new_cell = _changes(sort_keys)
        cells = sort_keys[np.flatnonzero(is_new_cell)]
        cell_idx = is_new_cell.astype(np.int64)
        sums, cell_idx[0] = np.zeros(len(cells), np.complex128), 0
        np.add.at(sums, np.cumsum(cell_idx, out=cell_idx), packed[row_idx])
    return Histogram(
        alphabets, cells + min_node * num_slots, sums.real.copy(), sums.imag.copy()
    )


def _group_features_to_cross(
    cardinalities: Sequence[int], max_combinations: int
) -> list[list[int]]:
    """Greedily group features for crossing, in ascending order of cardinality."""
    groups, combinations = [], math.inf
    for feature in sorted(range(len(cardinalities)), key=cardinalities.__getitem__):
        # Treat a constant feature as having two codes, which bounds the size of a group.
        combinations *= max(cardinalities[feature], 2)
        if combinations > max_combinations:
            groups.append([])
            combinations = max(cardinalities[feature], 2)
        groups[-1].append(feature)
    return groups


def _changes(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), np.bool_)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _first_slots(alphabets: Sequence[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, alphabets)])
