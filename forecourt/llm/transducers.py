"""Weighted acyclic automata that map n-grams to counts, used by tasks to store and shuffle their n-grams.

Each arc consumes one word, and its weight is the count of the n-gram ending at that arc. N-grams with a common prefix
share arcs, and equivalent states are merged. All paths to a state have the same length, so arcs are stored in layers
by depth, and each operation is vectorized over a whole layer.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import concat_ranges, sorted_unique

NO_WORD = -1

_LENGTH_BYTES = 8


class Layer(NamedTuple):
    """The arcs at one depth, sorted by state and label. ``sizes`` holds each state's out-degree."""

    sizes: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of ``states`` and, for each arc, the index of its source in ``states``."""
        sizes = self.sizes[states]
        return concat_ranges(
            (np.cumsum(self.sizes) - self.sizes)[states], sizes
        ), np.repeat(np.arange(len(states)), sizes)


@dataclass(frozen=True)
class Transducer:
    """A layered automaton whose labels index the sorted ``symbols``. The first layer has only the start state."""

    symbols: pa.Array
    layers: Sequence[Layer]

    @classmethod
    def of_sorted(
        cls, symbols: pa.Array, paths: np.ndarray, weights: np.ndarray
    ) -> Transducer:
        """Build a transducer from distinct rows of labels, padded with ``NO_WORD`` and sorted in ascending order.

        Each row adds arcs only after the prefix it shares with the previous row. Unused symbols are dropped.
        """
        columns = np.ascontiguousarray(paths.T)
        is_used = np.zeros(len(symbols), np.bool_)
        trie, parent_rows = [], np.zeros(1, np.int64)
        for depth, (labels, prefix_changed) in enumerate(
            zip(columns, prefix_change_mask(columns.T).T)
        ):
            rows = np.flatnonzero(prefix_changed & (labels != NO_WORD))
            is_final = (
                columns[depth + 1, rows] == NO_WORD
                if depth + 1 < len(columns)
                else True
            )
            cumulative_parents = np.cumsum(
                np.bincount(parent_rows, minlength=len(paths))
            )
            trie.append(
                (
                    cumulative_parents[rows] - 1,
                    labels[rows].astype(np.int64),
                    weights[rows] * is_final,
                )
            )
            is_used[trie[-1][1]], parent_rows = True, rows
        used = np.flatnonzero(is_used)
        label_map = np.empty(len(symbols), np.int64)
        label_map[used] = np.arange(len(used))
        return cls(
            symbols.take(used),
            _minimize(
                [
                    (parents, label_map[labels], counts)
                    for parents, labels, counts in trie
                ]
            ),
        )

    @classmethod
    def union(cls, transducers: Sequence[Transducer]) -> Transducer:
        """Merge transducers layer by layer, combining arcs for the same n-gram and summing their weights."""
        symbols, labels = dictionary_encode_words(
            pa.concat_arrays([fst.symbols for fst in transducers])
        )
        label_offsets = _starts([len(fst.symbols) for fst in transducers])
        trie = []
        states = np.zeros(len(transducers), np.int64)
        merged_states = np.zeros(len(transducers), np.int64)
        fst_ids = np.arange(len(transducers))
        for layers in zip(*(fst.layers for fst in transducers)):
            combined = Layer(*map(np.concatenate, zip(*layers)))
            arcs, sources = combined.arcs_of(
                states + _starts([len(layer.sizes) for layer in layers])[fst_ids]
            )
            fst_ids = fst_ids[sources]
            states = combined.targets[arcs]
            arc_keys = (
                merged_states[sources] << 32
                | labels[combined.labels[arcs] + label_offsets[fst_ids]]
            )
            arc_keys, merged_states = np.unique(arc_keys, return_inverse=True)
            weights = np.zeros(len(arc_keys), np.int64)
            np.add.at(weights, merged_states, combined.weights[arcs])
            trie.append((arc_keys >> 32, arc_keys & 0xFFFFFFFF, weights))
        return cls(symbols, _minimize(trie))

    def compose(self, other: Transducer) -> tuple[np.ndarray, np.ndarray]:
        """Compose this transducer's inverse with ``other``, returning both weights of each n-gram they share."""
        label_map = (
            pc.index_in(self.symbols, other.symbols)
            .fill_null(NO_WORD)
            .to_numpy()
            .astype(np.int64)
        )
        pairs = [np.empty((2, 0), np.int64)]
        left_states = np.zeros(1, np.int64)
        right_states = np.zeros(1, np.int64)
        for left, right in zip(self.layers, other.layers):
            if not len(right.labels):
                break
            arcs, sources = left.arcs_of(left_states)
            right_keys = (
                np.repeat(np.arange(len(right.sizes)), right.sizes) << 32 | right.labels
            )
            probe_keys = right_states[sources] << 32 | label_map[left.labels[arcs]]
            matches = np.searchsorted(right_keys, probe_keys)
            is_match = right_keys.take(matches, mode="clip") == probe_keys
            arcs, matches = arcs[is_match], matches[is_match]
            pairs.append(np.stack([left.weights[arcs], right.weights[matches]]))
            left_states = left.targets[arcs]
            right_states = right.targets[matches]
        weights = np.concatenate(pairs, axis=1)
        return tuple(weights[:, weights.all(axis=0)])

    def entries(self, min_weight: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the paths with at least ``min_weight`` and their weights, in the format ``of_sorted`` expects."""
        paths = np.full((1, len(self.layers)), NO_WORD, np.int32)
        states = np.zeros(1, np.int64)
        layer_entries = []
        for depth, layer in enumerate(self.layers):
            arcs, sources = layer.arcs_of(states)
            paths = paths.take(sources, axis=0)
            states = layer.targets[arcs]
            weights = layer.weights[arcs]
            paths[:, depth] = layer.labels[arcs]
            selected = np.flatnonzero(weights >= min_weight)
            layer_entries.append((paths.take(selected, axis=0), weights[selected]))
        paths, weights = map(np.concatenate, zip(*layer_entries))
        order = argsort_paths(paths)
        return paths[order], weights[order]

    def to_bytes(self) -> bytes:
        """Serialize to a compact format for shuffles and scratch tables. Not intended for long-term storage."""
        downcast = [
            [array.astype(np.min_scalar_type(array.max(initial=0))) for array in layer]
            for layer in self.layers
        ]
        pickled = pickle.dumps((self.symbols, downcast))
        return len(pickled).to_bytes(_LENGTH_BYTES) + pa.compress(
            pickled, "zstd", asbytes=True
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        pickled = pa.decompress(
            data[_LENGTH_BYTES:],
            int.from_bytes(data[:_LENGTH_BYTES]),
            "zstd",
            asbytes=True,
        )
        symbols, layers = pickle.loads(pickled)
        return cls(
            symbols,
            [Layer(*(array.astype(np.int64) for array in layer)) for layer in layers],
        )


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words sorted bytewise, and each input word's index into that dictionary."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def argsort_paths(paths: np.ndarray) -> np.ndarray:
    """Argsort rows of labels by packing each into one key. Keys are replaced by dense ranks before they overflow."""
    bits = (int(paths.max(initial=0)) + 1).bit_length()
    keys = np.searchsorted(sorted_unique(paths[:, 0]), paths[:, 0])
    for labels in paths.T[1:]:
        if int(keys.max(initial=0)).bit_length() + bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys <<= bits
        keys |= labels + 1
    return np.argsort(keys)


def prefix_change_mask(paths: np.ndarray) -> np.ndarray:
    """Return, for each row and depth, whether the prefix through that depth differs from the previous row's."""
    changed = np.ones_like(paths, np.bool_)
    np.not_equal(paths[1:], paths[:-1], out=changed[1:])
    for depth in range(1, paths.shape[1]):
        changed[:, depth] |= changed[:, depth - 1]
    return changed


def _minimize(trie: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[Layer]:
    """Minimize a trie bottom-up by merging states with identical outgoing arcs.

    Each trie layer holds the parent arc, label and weight of every arc at that depth.
    """
    layers = []
    targets = np.zeros(len(trie[-1][0]), np.int64)
    for depth, (sources, labels, weights) in reversed(list(enumerate(trie))):
        sizes = np.bincount(sources, minlength=len(trie[depth - 1][0]) if depth else 1)
        arcs = np.column_stack([labels << 32 | targets, weights])
        offsets = np.append(0, np.cumsum(sizes))
        buffers = [
            None,
            pa.py_buffer(offsets * (2 * arcs.itemsize)),
            pa.py_buffer(arcs.ravel()),
        ]
        signatures = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), buffers
        ).dictionary_encode()
        targets = signatures.indices.to_numpy().astype(np.int64)
        representatives = np.empty(len(signatures.dictionary), np.int64)
        representatives[targets] = np.arange(len(sizes))
        packed_arcs, arc_weights = arcs.take(
            concat_ranges(offsets[representatives], sizes[representatives]), axis=0
        ).T
        layers.append(
            Layer(
                sizes[representatives],
                packed_arcs >> 32,
                arc_weights,
                packed_arcs & 0xFFFFFFFF,
            )
        )
    return layers[::-1]


def _starts(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes
