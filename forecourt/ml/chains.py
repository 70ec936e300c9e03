"""Speed up tree traversal by skipping whole chains of splits.

A categorical split sends few rows to the right, so most levels of a deep tree form long chains of left children. A row
exits a chain at the first split condition it satisfies, which can be precomputed per feature code in a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from forecourt.ml.histograms import LEAF

# A chain ends when its subtree has too few leaves to justify a row in the lookup table.
_ENTRIES_PER_LEAF = 16
# Below this mean leaf depth, node-by-node traversal is faster.
_MIN_MEAN_DEPTH = 32


class Chains:
    """Chain exit lookup table for trees numbered in level order and rows encoded as slots in ``vocabularies``."""

    def __init__(
        self,
        features: np.ndarray,
        codes: np.ndarray,
        vocabularies: Sequence[np.ndarray],
        numbers: int,
    ) -> None:
        slot_offsets = np.cumsum([0, *map(len, vocabularies)])
        parents = np.flatnonzero(features != LEAF)
        num_roots = len(features) - 2 * len(parents)
        leaf_counts = _leaf_counts(len(features), parents)
        heads = np.r_[:num_roots, num_roots + 1 : len(features) : 2]
        leaf_threshold = max(slot_offsets[-1] // _ENTRIES_PER_LEAF, 1)
        if leaf_counts[parents].sum() < _MIN_MEAN_DEPTH * (num_roots + len(parents)):
            heads = heads[:0]
        while len(heads := heads[leaf_counts[heads] > leaf_threshold]) * slot_offsets[
            -1
        ] > _ENTRIES_PER_LEAF * len(features):
            leaf_threshold *= 2
        self._lines = np.full(len(features), -1)
        self._lines[heads] = np.arange(len(heads)) * slot_offsets[-1]

        frontiers = [(np.arange(len(heads)), heads)]
        tails = heads.copy()
        while len(chain_ids := frontiers[-1][0]):
            tails[chain_ids] = left_children = num_roots + 2 * np.searchsorted(
                parents, tails[chain_ids]
            )
            frontiers.append(
                (
                    chain_ids[leaf_counts[left_children] > leaf_threshold],
                    left_children[leaf_counts[left_children] > leaf_threshold],
                )
            )
        chain_ids, nodes = map(np.concatenate, zip(*frontiers))
        # The earliest exit has the lowest node index. Offset chain tails by the node count so that they sort last.
        self._exits = (
            (tails + len(features))
            .astype(np.int32)[:, None]
            .repeat(slot_offsets[-1], axis=1)
        )
        for feature, vocabulary in enumerate(vocabularies):
            exits, uses_feature = (
                self._exits[:, slot_offsets[feature] : slot_offsets[feature + 1]],
                features[nodes] == feature,
            )
            lower, upper = (
                np.searchsorted(vocabulary, codes[nodes[uses_feature]], side)
                for side in ("left", "right")
            )
            slots, has_match = (
                (upper, upper < len(vocabulary))
                if feature < numbers
                else (lower, lower < upper)
            )
            right_children = (
                num_roots
                + 2 * np.searchsorted(parents, nodes[uses_feature][has_match])
                + 1
            )
            np.minimum.at(
                exits,
                (chain_ids[uses_feature][has_match], slots[has_match]),
                right_children.astype(np.int32),
            )
            if feature < numbers:
                np.minimum.accumulate(exits, axis=1, out=exits)

    def skip(self, slots: np.ndarray, nodes: np.ndarray) -> None:
        """Advance each row from its root to the first node on its path outside a chain, updating ``nodes`` in place."""
        row_indices = np.arange(len(nodes))
        current_nodes = nodes
        while len(
            active := np.flatnonzero((table_offsets := self._lines[current_nodes]) >= 0)
        ):
            if len(active) < len(row_indices):
                row_indices = row_indices[active]
                table_offsets = table_offsets[active]
                slots = slots.take(active, axis=1, mode="clip")
            current_nodes = self._exits.take(slots + table_offsets, mode="clip").min(
                axis=0
            )
            nodes[row_indices] = current_nodes = current_nodes - (
                current_nodes >= len(self._lines)
            ) * len(self._lines)


def _leaf_counts(num_nodes: int, parents: np.ndarray) -> np.ndarray:
    num_roots = num_nodes - 2 * len(parents)
    level_offsets = [0]
    counts = np.ones(num_nodes, np.int32)
    while level_offsets[-1] < len(parents):
        level_offsets.append(
            np.searchsorted(parents, num_roots + 2 * level_offsets[-1])
        )
    for end, start in pairwise(reversed(level_offsets)):
        child_counts = counts[num_roots + 2 * start : num_roots + 2 * end]
        counts[parents[start:end]] = child_counts[::2] + child_counts[1::2]
    return counts
