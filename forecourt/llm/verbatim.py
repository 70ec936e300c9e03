"""Find word sequences that appear verbatim in an earlier document, regardless of where they start and end.

A sliding window can be a duplicate only if its fingerprint, the minimum of its n-gram hashes, is also a duplicate,
and adjacent windows usually share a fingerprint (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). The much
smaller set of fingerprints is counted first, and only windows with a repeated one are looked up by their full hash.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.counting import DocumentBlocks
from forecourt.llm.words import (
    PIECE_VALUES,
    WORD_PATTERN,
    combine,
    concat_ranges,
    run_starts,
    mix64,
    hash_whitespace_tokens,
    encode_texts,
    word_bounds,
)

_PHRASE_WORDS = 16
_WORD_AND_SPACES = re.compile(f"{WORD_PATTERN} *".encode())
_REPEATS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "version", "start", "end", "first_doc_id"), pa.int64())
)


def find_verbatim_repeats(blocks: DocumentBlocks, min_words: int) -> DataFrame:
    """Find spans covered by windows of ``min_words`` that also occur in a lower ``doc_id``. Blocks need ``version``."""

    def get_first_doc_ids(
        block: pa.Table, fingerprint_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows(block, min_words)
        candidates, hashes, hash_indices = windows.candidates(fingerprint_counts)
        first_doc_ids = np.full(len(hashes), np.iinfo(np.int64).max)
        np.minimum.at(
            first_doc_ids, hash_indices, windows.doc_ids[windows.rows[candidates]]
        )
        return hashes, first_doc_ids

    def find_duplicate_spans(
        block: pa.Table, fingerprint_counts: np.ndarray, first_doc_ids: np.ndarray
    ) -> pa.Table:
        windows = _Windows(block, min_words)
        candidates, _, hash_indices = windows.candidates(fingerprint_counts)
        is_duplicate = (
            first_doc_ids[hash_indices] < windows.doc_ids[windows.rows[candidates]]
        )
        return windows.spans(
            candidates[is_duplicate], first_doc_ids[hash_indices[is_duplicate]]
        )

    fingerprint_totals = blocks.totals(
        lambda block: np.unique(_Windows(block, min_words).phrases, return_counts=True)
    )
    return blocks.apply(
        find_duplicate_spans,
        _REPEATS_SCHEMA,
        fingerprint_totals,
        blocks.totals(get_first_doc_ids, fingerprint_totals, merge=np.minimum),
    )


class _Windows:
    """Sliding windows over a block's texts. ``phrases`` holds one fingerprint per run of windows that share it."""

    def __init__(self, block: pa.Table, size: int) -> None:
        self._block = block
        self._size = size
        word_hashes = hash_whitespace_tokens(block["text"])
        window_counts = np.maximum(word_hashes.sizes() - size + 1, 0)
        self._starts = concat_ranges(word_hashes.offsets[:-1], window_counts)
        self.doc_ids = block["doc_id"].to_numpy()
        self.rows = np.repeat(np.arange(len(window_counts)), window_counts)
        ngram_size = min(size, _PHRASE_WORDS)
        self._phrase_at = _rolling_reduce(word_hashes.values, ngram_size, _hash_pair)
        self._covering_phrases = [
            *range(0, size - ngram_size, ngram_size),
            size - ngram_size,
        ]
        fingerprints = _rolling_reduce(
            self._phrase_at, size - ngram_size + 1, np.minimum
        )[self._starts]
        self._runs = run_starts(fingerprints + self.rows.astype(np.uint64))
        self.phrases = fingerprints[self._runs]

    def candidates(
        self, fingerprint_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return windows with a repeated fingerprint, their sorted distinct hashes, and each window's hash index."""
        is_repeated = (
            fingerprint_counts[np.unique(self.phrases, return_inverse=True)[1]] > 1
        )
        indices = concat_ranges(
            self._runs[is_repeated],
            np.diff(self._runs, append=len(self._starts))[is_repeated],
        )
        hashes = reduce(
            _hash_pair,
            (
                self._phrase_at[self._starts[indices] + offset]
                for offset in self._covering_phrases
            ),
        )
        return indices, *np.unique(hashes, return_inverse=True)

    def spans(self, duplicates: np.ndarray, first_doc_ids: np.ndarray) -> pa.Table:
        """Merge consecutive duplicate windows into spans with code point offsets."""
        run_offsets = run_starts(
            duplicates + self.rows[duplicates] - np.arange(len(duplicates))
        )
        rows = self.rows[duplicates[run_offsets]]
        first_words = self._starts[duplicates[run_offsets]]
        last_words = (
            first_words + np.diff(run_offsets, append=len(duplicates)) + self._size - 2
        )
        data, offsets = encode_texts(self._block["text"])
        word_starts, _ = word_bounds(data)
        ends = np.array(
            [
                _WORD_AND_SPACES.match(data, start).end()
                for start in word_starts[last_words]
            ],
            np.int64,
        )
        doc_starts, starts, ends = _to_code_point_offsets(
            data, np.stack([offsets[rows], word_starts[first_words], ends])
        )
        key_columns = self._block.select(["doc_id", "version"]).take(rows).columns
        min_doc_ids = np.minimum.reduceat(first_doc_ids, run_offsets)
        return pa.table(
            [*key_columns, starts - doc_starts, ends - doc_starts, min_doc_ids],
            schema=_REPEATS_SCHEMA,
        )


def _to_code_point_offsets(data: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, working in chunks and doubling the covered width each pass."""
    result = np.empty(max(len(values) - width + 1, 0), values.dtype)
    for start in range(0, len(result), PIECE_VALUES):
        chunk = values[start : start + PIECE_VALUES + width - 1]
        covered_width = 1
        while step := min(covered_width, width - covered_width):
            chunk = merge(chunk[:-step], chunk[step:])
            covered_width += step
        result[start : start + PIECE_VALUES] = chunk
    return result


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(combine(first, second))
