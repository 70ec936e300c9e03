"""Tokenize, shingle and MinHash batches of text using Arrow buffers.

Words and shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEGMENT_BYTES = 1 << 20
# Chunk size chosen so that a few hash arrays fit in one core's CPU cache.
PIECE_VALUES = 1 << 14

_NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
_NOT_PUNCTUATION = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into segments of about ``SEGMENT_BYTES`` of text to limit memory use."""
    for batch in batches:
        segment_ids = (
            np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            // SEGMENT_BYTES
        )
        starts = run_starts(segment_ids)
        for start, end in zip(starts, [*starts[1:], len(segment_ids)]):
            yield batch.slice(start, end - start)


def encode_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of the newline-terminated texts and their boundary offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"\n".join([*encoded, b""]), np.cumsum(
        [0, *(len(text) + 1 for text in encoded)]
    )


def word_bounds(
    data: bytes, word_byte_table: bytes = _NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and length of each word in ``data``, which must end with a separator."""
    is_word_byte = np.frombuffer(data.translate(word_byte_table), np.bool_)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    return starts, boundaries[1::2] - starts


def hash_words(
    data: bytes, offsets: np.ndarray, word_byte_table: bytes = _NOT_SPACE
) -> RaggedArray:
    """Hash the words found by ``word_bounds``, returning one row per pair of consecutive offsets."""
    starts, lengths = word_bounds(data, word_byte_table)
    return RaggedArray(
        _apply_in_chunks(partial(_hash_slices, data + bytes(8)), starts, lengths),
        np.searchsorted(starts, offsets),
    )


def hash_whitespace_tokens(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Hash the tokens matching ``WORD_PATTERN`` in each text."""
    return hash_words(*encode_texts(texts))


def hash_normalized_tokens(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Hash the lowercased tokens of each text, treating punctuation as whitespace."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
    )
    return hash_words(*encode_texts(normalized), _NOT_PUNCTUATION)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle in order, keeping duplicates. A shorter non-empty row yields one shingle."""
    if width < 1:
        raise ValueError("A shingle has at least one word.")

    def hash_shingles(starts: np.ndarray, row_sizes: np.ndarray) -> np.ndarray:
        hashes = words.values[starts]
        for offset in range(1, width):
            np.copyto(
                hashes,
                combine(hashes, words.values.take(starts + offset, mode="clip")),
                where=row_sizes > offset,
            )
        return mix64(hashes)

    sizes = words.sizes()
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return RaggedArray.of_sizes(
        _apply_in_chunks(
            hash_shingles,
            concat_ranges(words.offsets[:-1], counts),
            np.repeat(sizes, counts),
        ),
        counts,
    )


def minhashes(values: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """Compute ``count`` MinHashes (rows) for each non-empty group of values (columns) delimited by ``starts``."""
    signatures = np.empty((count, len(starts)), np.uint64)
    permuted = np.empty_like(values)
    for signature, multiplier in zip(
        signatures, mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=signature
        )
    return signatures


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return first * _HASH_MULTIPLIER + second


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), np.bool_)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the inclusive ranges ``start .. start + size - 1``."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _apply_in_chunks(
    func: Callable[..., np.ndarray], *arrays: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to equal-length arrays in chunks of ``PIECE_VALUES`` elements and concatenate the results."""
    split_points = range(PIECE_VALUES, len(arrays[0]), PIECE_VALUES)
    return np.concatenate(
        list(map(func, *(np.split(array, split_points) for array in arrays)))
    )


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices of ``data`` eight bytes at a time, hashing the rare long slices individually with BLAKE2b.

    ``data`` must end with eight bytes of padding.
    """
    uint64_view = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
    first_bytes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(combine(lengths.astype(np.uint64), first_bytes))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, min(lengths.max(initial=0), _LONG_WORD_BYTES), 8):
        remaining_bytes = lengths[pending] - offset
        next_bytes = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_bytes)
        pending = pending[remaining_bytes > 8]
    for idx in pending:
        digest = hashlib.blake2b(
            data[starts[idx] : starts[idx] + lengths[idx]], digest_size=8
        ).digest()
        hashes[idx] = int.from_bytes(digest)
    return hashes
