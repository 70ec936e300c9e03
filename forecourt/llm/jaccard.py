"""Exact Jaccard self-join on word shingles by adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Shingles are ordered by ascending document frequency. A set of size ``n`` can have ``n - ceil(threshold * n)``
unmatched shingles and still meet the threshold, so the first ``k`` shingles that two similar sets share lie within
a prefix of that length plus ``k`` in each. A longer prefix reads more postings but requires more overlap; each
document picks the ``k`` with the lowest estimated cost.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, zeroifnull

from forecourt.llm.counting import DocumentBlocks
from forecourt.llm.linking import (
    SETS_PER_PACK,
    SET_FIELDS,
    build_set_record,
    to_exact_fraction,
    group_sets,
    link_sets,
)
from forecourt.llm.words import (
    RaggedArray,
    select_id_and_text,
    shingles,
    sorted_unique,
    hash_whitespace_tokens,
)
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize, releases_scratch

MAX_MATCHES = 16
# Cost of verifying one shingle of a candidate, relative to joining one posting.
_VERIFY_COST = 0.05
_PREFIXES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), **SET_FIELDS}
)


@releases_scratch
def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    pack_sets: int = SETS_PER_PACK,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns each document's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component,
    including its own) and ``n_links``. Text is tokenised on ASCII whitespace, with A-Z lower-cased. A text with fewer
    words than ``width`` is one shingle; a null or blank text has no shingles and no links. The threshold is
    inclusive, and texts are never truncated. If ``count_links`` is false, ``n_links`` is omitted and the same
    components are found without comparing all pairs in a large cluster of near-duplicates.

    Rows with a null id are dropped. Rows with the same id are deduplicated if their shingles are equal; otherwise
    each produces a row. Empty input gives empty output, and other columns are ignored.
    """
    exact_threshold = to_exact_fraction(threshold)
    blocks = DocumentBlocks(select_id_and_text(docs).filter(col("doc_id").isNotNull()))
    frequencies = blocks.totals(lambda block: _document_frequencies(block, width))
    prefixes = blocks.apply(
        lambda block, totals: _build_prefixes(block, totals, width, exact_threshold),
        _PREFIXES_SCHEMA,
        frequencies,
    )
    prefixes = materialize(prefixes, free_shuffles=True)
    sets = prefixes.filter(col("digest").isNotNull()).withColumnRenamed(
        "doc_id", "member"
    )
    groups = (link_sets if count_links else group_sets)(sets, threshold, pack_sets)
    return lookup_join(
        prefixes.select("doc_id", "n_shingles", "digest"), groups, ["digest"]
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("first_member", "doc_id").alias("component_id"),
        *([zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


@releases_scratch
def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_join`` component, preserving all columns.

    Rows with a null id or no words belong to no component and are kept. Rows with the same id and text are deduplicated.
    """
    groups = jaccard_join(docs, width, threshold, count_links=False)
    ids_to_drop = materialize(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    retained_docs = docs.join(
        ids_to_drop, docs["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    )
    # Only texts with duplicate ids are shuffled for comparison.
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    has_duplicate_id = retained_docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    unique_id_docs, duplicate_id_docs = (
        retained_docs.join(duplicate_ids, has_duplicate_id, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_id_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))


def choose_prefix_overlap(frequencies: np.ndarray, spare: int) -> int:
    """Choose the cheapest required prefix overlap for a set, given its shingle frequencies in ascending order.

    For an overlap of ``k`` the prefix has ``spare + k`` shingles. A candidate accounts for ``k`` of their postings,
    which bounds the number of candidates, and each candidate costs a full set comparison.
    """
    postings = np.cumsum(frequencies[: spare + MAX_MATCHES] - 1)[spare:]
    candidates = postings / np.arange(1, len(postings) + 1)
    return int(np.argmin(postings + candidates * len(frequencies) * _VERIFY_COST)) + 1


def _shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, RaggedArray]:
    """Return the block's sorted distinct shingles, and each document's set as ascending indices into them."""
    doc_shingles = shingles(
        hash_whitespace_tokens(pc.ascii_lower(block["text"])), width
    )
    keys, codes = np.unique(doc_shingles.values, return_inverse=True)
    pairs = sorted_unique(doc_shingles.owners() << 32 | codes)
    return keys, RaggedArray(
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(doc_shingles) + 1) << 32),
    )


def _document_frequencies(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    keys, sets = _shingle_sets(block, width)
    return keys, np.bincount(sets.values)


def _build_prefixes(
    block: pa.Table, frequencies: np.ndarray, width: int, threshold: Fraction
) -> pa.Table:
    keys, sets = _shingle_sets(block, width)
    rows = {}
    for row, doc_id in enumerate(block["doc_id"].to_pylist()):
        codes = sets[row]
        fields = _prefix_fields(keys[codes], frequencies[codes], threshold)
        rows[doc_id, codes.tobytes()] = {
            "doc_id": doc_id,
            "n_shingles": len(codes),
            **fields,
        }
    return pa.Table.from_pylist(list(rows.values()), _PREFIXES_SCHEMA)


def _prefix_fields(
    tokens: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> dict[str, object]:
    """Build a set record with a prefix signature, or an empty dict if no other document overlaps its shortest prefix."""
    min_overlap = math.ceil(threshold * len(tokens))
    if np.count_nonzero(frequencies > 1) < max(min_overlap, 1):
        return {}
    frequency_order = np.argsort(frequencies, kind="stable")
    max_unmatched = len(tokens) - min_overlap
    prefix_overlap = choose_prefix_overlap(frequencies[frequency_order], max_unmatched)
    prefix = frequency_order[: max_unmatched + prefix_overlap]
    # Near-duplicates differ in their rarest shingles, so co-locate them by the smallest hashes of the other shingles.
    common_tokens = tokens[
        2 * frequencies > frequencies[frequency_order[len(tokens) // 2]]
    ]
    return build_set_record(
        tokens,
        tokens[prefix[frequencies[prefix] > 1]],
        prefix_overlap,
        home=common_tokens[:2].sum(),
    )
