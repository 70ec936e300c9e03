"""Serialize batches of encoded rows into binary values, which Spark shuffles much faster than individual rows.

Codes are stored as indices into their feature's alphabet, and every column is downcast to the smallest lossless dtype.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa


class Packer:
    """Serializes any subset of the rows indexed by ``index_codes``."""

    def __init__(self, alphabets: Sequence[np.ndarray], slots: np.ndarray) -> None:
        offsets = np.cumsum([0, *map(len, alphabets)])
        self._features = [
            (
                alphabet,
                (feature_slots - offset).astype(np.min_scalar_type(len(alphabet) - 1)),
            )
            for alphabet, feature_slots, offset in zip(alphabets, slots, offsets)
        ]

    def pack(self, rows: np.ndarray, *columns: np.ndarray) -> bytes:
        """Serialize the codes of the selected rows, along with extra columns that hold one value per selected row."""
        features = [
            (
                (alphabet, indices[rows])
                if len(alphabet) <= len(rows)
                else (
                    alphabet[indices[rows]],
                    np.arange(len(rows), dtype=indices.dtype),
                )
            )
            for alphabet, indices in self._features
        ]
        return pickle.dumps((features, list(map(_offset_encode, columns))))


def unpack(
    batches: Iterable[bytes],
) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Deserialize and merge batches. Return alphabets and slots in the ``index_codes`` layout, and the extra columns."""
    features, columns = zip(*map(pickle.loads, batches))
    bounds = np.cumsum(
        [0, *(len(batch_features[0][1]) for batch_features in features)]
    ).tolist()
    alphabets = []
    slots = np.empty((len(features[0]), bounds[-1]), np.int32)
    for feature_slots, *parts in zip(slots, *features):
        batch_alphabets, batch_indices = zip(*parts)
        alphabet, slot_map = np.unique(
            np.concatenate(batch_alphabets), return_inverse=True
        )
        slot_map = (slot_map + sum(map(len, alphabets))).astype(np.int32)
        offsets = np.cumsum([0, *map(len, batch_alphabets)])
        for offset, indices, start, end in zip(
            offsets, batch_indices, bounds, bounds[1:]
        ):
            slot_map[offset:].take(indices, out=feature_slots[start:end], mode="clip")
        alphabets.append(alphabet)
    decoded = [
        np.concatenate([base + deltas.astype(base.dtype) for base, deltas in parts])
        for parts in zip(*columns)
    ]
    return alphabets, slots, decoded


def dictionary_encode(column: np.ndarray) -> bytes:
    """Dictionary-encode a 64-bit numeric column as the dictionary size, the dictionary, and each row's index into it."""
    encoded = pa.array(column).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.min_scalar_type(len(dictionary)))
    return len(dictionary).to_bytes(8) + dictionary.tobytes() + indices.tobytes()


def dictionary_decode(scalar: pa.Scalar, dtype: type[np.number]) -> np.ndarray:
    """Decode a column that was written by ``dictionary_encode`` or stored as a plain list."""
    if isinstance(scalar, pa.ListScalar):
        return scalar.values.to_numpy()
    payload = scalar.as_py()
    dictionary_size = int.from_bytes(payload[:8])
    indices = np.frombuffer(
        payload, np.min_scalar_type(dictionary_size), offset=8 + 8 * dictionary_size
    )
    return np.frombuffer(payload, dtype, dictionary_size, offset=8)[indices]


def _offset_encode(column: np.ndarray) -> tuple[np.number, np.ndarray]:
    """Return a base value in the column's dtype and each value's offset from it, downcast where lossless."""
    if column.dtype.kind == "i":
        min_value = column.min()
        return min_value, (column - min_value).astype(
            np.min_scalar_type(column.max() - min_value)
        )
    downcast = column.astype(np.float32)
    return column.dtype.type(0), (
        downcast if np.array_equal(downcast, column) else column
    )
