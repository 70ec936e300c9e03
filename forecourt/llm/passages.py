"""Deduplicate passages across a corpus using paragraph-level MinHash LSH."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.counting import DocumentBlocks
from forecourt.llm.linking import (
    SETS_PER_PACK,
    SET_FIELDS,
    build_set_record,
    to_exact_fraction,
    group_sets,
)
from forecourt.llm.verbatim import find_verbatim_repeats
from forecourt.llm.words import (
    RaggedArray,
    hash_normalized_tokens,
    combine,
    select_id_and_text,
    minhashes,
    mix64,
    iter_segments,
    shingles,
    sorted_unique,
)
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize, releases_scratch

MAX_HASHES = 96

_PARAGRAPH_BATCH_SIZE = 512
_LOCATION_FIELDS = ("doc_id", "version", "number", "start", "end", "n_words")
_CANDIDATES_SCHEMA = pa.schema(
    {**dict.fromkeys(_LOCATION_FIELDS, pa.int64()), **SET_FIELDS}
)
_SPAN_FIELDS = {
    **dict.fromkeys(("start", "end", "first_doc_id"), pa.int64()),
    "found_by": pa.string(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_removed_chars": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


def tune_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Choose LSH ``(bands, rows)`` so that a pair at the threshold collides with probability at least ``recall``.

    Uses as many rows per band as ``MAX_HASHES`` allows, to minimise false positives.
    """
    if not 0 < recall < 1:
        raise ValueError("The recall must lie between 0 and 1.")
    if to_exact_fraction(threshold) == 1:
        return 1, MAX_HASHES

    def count_required_bands(rows: int) -> int:
        return math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))

    rows = 1
    while (rows + 1) * count_required_bands(rows + 1) <= MAX_HASHES:
        rows += 1
    return count_required_bands(rows), rows


@releases_scratch
def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    inside_paragraphs: bool = True,
    pack_sets: int = SETS_PER_PACK,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also appear in a document with a lower id.

    A paragraph is a line with at least one word; case and punctuation are ignored. Two paragraphs are linked if
    they collide in an LSH band and the Jaccard similarity of their ``width``-word shingles reaches ``threshold``.
    Exact duplicates are always linked. Each connected component is owned by its lowest ``doc_id``. A passage is a
    run of consecutive paragraphs owned by other documents, so an isolated boilerplate phrase is kept. LSH cannot
    detect a passage embedded in a longer paragraph; ``inside_paragraphs`` adds those via ``find_verbatim_repeats``.

    Returns ``doc_id``, the cleaned ``text``, ``n_removed_chars`` and ``removed`` for each row. Each removed span
    has ``start`` and exclusive ``end`` offsets in code points, ``first_doc_id`` (the lowest id that retains part of
    it) and ``found_by``: ``bands``, ``windows``, or ``both`` if spans from the two methods touch or overlap.
    Null text stays null. Rows with a null id are returned unchanged, and rows sharing an id are not deduplicated
    against each other. Texts are never truncated, empty input gives empty output, and other columns are ignored.
    """
    bands, rows = tune_bands(threshold, recall)
    hash_paragraphs = partial(_Paragraphs, width=width, bands=bands, rows=rows)
    versioned = select_id_and_text(docs).withColumn("version", xxhash64("text"))
    blocks = DocumentBlocks(versioned.where(col("doc_id").isNotNull()))
    key_counts = blocks.totals(
        lambda block: np.unique(hash_paragraphs(block).keys, return_counts=True)
    )
    candidates = blocks.apply(
        lambda block, totals: hash_paragraphs(block).colliding(totals),
        _CANDIDATES_SCHEMA,
        key_counts,
    )
    candidates = materialize(candidates, free_shuffles=True)
    clusters = group_sets(
        candidates.withColumnRenamed("doc_id", "member"), threshold, pack_sets
    )
    clustered = lookup_join(
        candidates.select(*_LOCATION_FIELDS, "digest"), clusters, ["digest"], "inner"
    )
    passages = materialize(
        _merge_duplicate_paragraphs(
            clustered.where(col("doc_id") != col("first_member")), min_words
        )
    )
    passages = passages.withColumn("found_by", lit("bands"))
    if inside_paragraphs:
        verbatim_passages = materialize(
            find_verbatim_repeats(blocks, min_words), free_shuffles=True
        )
        passages = passages.unionByName(
            verbatim_passages.withColumn("found_by", lit("windows"))
        )

    spans = passages.groupBy("doc_id", "version").agg(
        sort_array(collect_set(struct(*_SPAN_FIELDS))).alias("spans")
    )
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    texts_with_spans = texts.withColumn("version", xxhash64("text")).join(
        spans, ["doc_id", "version"], "left"
    )
    return texts_with_spans.mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(_CLEANED_SCHEMA)
    )


class _Paragraphs:
    """A block's hashed paragraphs. ``keys`` has one row each: a hash of all shingles, then one hash per LSH band."""

    def __init__(self, block: pa.Table, width: int, bands: int, rows: int) -> None:
        lines_by_doc = pc.split_pattern(block["text"].combine_chunks(), "\n")
        lines = lines_by_doc.flatten()
        doc_offsets = lines_by_doc.offsets.to_numpy()
        words = hash_normalized_tokens(lines)
        nonempty_lines = np.flatnonzero(words.sizes())
        doc_indices = lines_by_doc.value_parent_indices().to_numpy()[nonempty_lines]
        line_starts = np.append(0, np.cumsum(pc.utf8_length(lines).to_numpy() + 1))
        text_starts = line_starts[doc_offsets[doc_indices]]
        text_ends = line_starts[doc_offsets[doc_indices + 1]] - 1
        self._places = np.column_stack(
            [
                block["doc_id"].to_numpy()[doc_indices],
                block["version"].to_numpy()[doc_indices],
                np.arange(len(nonempty_lines))
                - np.searchsorted(doc_indices, doc_indices),
                line_starts[nonempty_lines] - text_starts,
                np.minimum(line_starts[nonempty_lines + 1], text_ends) - text_starts,
                words.sizes()[nonempty_lines],
            ]
        )
        self._shingles = shingles(
            RaggedArray.of_sizes(words.values, words.sizes()[nonempty_lines]), width
        )
        self.keys = np.empty((len(nonempty_lines), 1 + bands), np.uint64)
        for batch_start in range(0, len(nonempty_lines), _PARAGRAPH_BATCH_SIZE):
            offsets = self._shingles.offsets[
                batch_start : batch_start + _PARAGRAPH_BATCH_SIZE + 1
            ]
            values = self._shingles.values[offsets[0] : offsets[-1]]
            run_starts = offsets[:-1] - offsets[0]
            band_keys = reduce(
                combine,
                minhashes(values, run_starts, bands * rows).reshape(rows, bands, -1),
            )
            keys = np.vstack([np.add.reduceat(values, run_starts), band_keys])
            self.keys[batch_start : batch_start + _PARAGRAPH_BATCH_SIZE] = mix64(keys).T

    def colliding(self, totals: np.ndarray) -> pa.Table:
        """Return paragraphs that collide in a band. Signatures omit bands shared only with exact duplicates."""
        counts = totals[np.unique(self.keys.ravel(), return_inverse=True)[1]].reshape(
            self.keys.shape
        )
        candidate_rows = np.flatnonzero(counts.max(axis=1) > 1)
        locations, location_indices = np.unique(
            self._places[candidate_rows], axis=0, return_index=True
        )
        _, first_indices, codes = np.unique(
            self.keys[candidate_rows[location_indices], 0],
            return_index=True,
            return_inverse=True,
        )
        distinct_rows = candidate_rows[location_indices[first_indices]]
        keys = self.keys[distinct_rows]
        counts = counts[distinct_rows]
        most_common_keys = keys[np.arange(len(keys)), counts.argmax(axis=1)]
        shared_masks = counts > counts[:, :1]
        set_records = [
            build_set_record(
                sorted_unique(self._shingles[row]),
                row_keys[mask] if mask.any() else None,
                home=most_common_key,
            )
            for row, row_keys, mask, most_common_key in zip(
                distinct_rows, keys, shared_masks, most_common_keys
            )
        ]
        set_table = pa.Table.from_pylist(set_records, pa.schema(SET_FIELDS)).take(codes)
        return pa.table([*locations.T, *set_table.columns], schema=_CANDIDATES_SCHEMA)


def _merge_duplicate_paragraphs(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge each text's consecutive duplicate paragraphs into spans, keeping those of at least ``min_words`` words."""
    run_id = col("number") - row_number().over(
        Window.partitionBy("doc_id", "version").orderBy("number")
    )
    return (
        duplicates.withColumn("run", run_id)
        .groupBy("doc_id", "version", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("first_member").alias("first_doc_id"),
            F.sum("n_words").alias("n_words"),
        )
        .where(col("n_words") >= min_words)
        .drop("run", "n_words")
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segment in iter_segments(batches):
        rows = [
            row | _remove_spans(row["text"], row["spans"])
            for row in segment.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _CLEANED_SCHEMA)


def _remove_spans(text: str | None, spans: list[dict] | None) -> dict[str, object]:
    """Merge adjacent or overlapping spans and remove them from the text. ``spans`` must be sorted."""
    removed, kept_parts, cursor = [], [], 0
    for span in spans or ():
        if not removed or span["start"] > cursor:
            kept_parts.append(text[cursor : span["start"]])
            removed.append(span)
        elif span["found_by"] != removed[-1]["found_by"]:
            removed[-1]["found_by"] = "both"
        cursor = max(cursor, span["end"])
        removed[-1].update(
            end=cursor,
            first_doc_id=min(removed[-1]["first_doc_id"], span["first_doc_id"]),
        )
    return {
        "text": text and "".join([*kept_parts, text[cursor:]]),
        "n_removed_chars": sum(span["end"] - span["start"] for span in removed),
        "removed": removed,
    }
