"""Group spelling variants using a trie of letter frequency vectors.

A word's vector counts its letters in each of ``LETTER_GROUPS`` groups, and the trie branches on one count per level.
A single edit adds at most one letter and removes at most one. The depth-first search therefore has an edit budget
of one +1 step (the surplus) and one -1 step (the deficit), and only the words in the leaves it reaches need an edit
distance check.

The upper levels of the trie are the shuffle key. Each query word is shuffled only to the buckets of the subtries
within its edit budget, and each task searches its own partition of the trie. Candidate pairs are never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    explode,
    flatten,
    get,
    left,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.words import (
    select_id_and_text,
    concat_ranges,
    run_starts,
    sorted_unique,
)
from forecourt.operators.joins import cogroup_in_tiles, lookup_join
from forecourt.sources.storage import materialize, releases_scratch

LETTERS = r"a-zA-ZÀ-ÿ"
LETTER_GROUPS = 16
BUCKET_WORDS = 50_000

_MIN_BUCKETS = 8
_SURPLUS, _DEFICIT = 1, 2
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best_n": pa.int64(),
        "best": pa.string(),
    }
)


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``LETTERS``, lowercasing A-Z.

    Null and empty texts produce no rows. Duplicate rows and rows with a null id are processed normally.
    """
    matches = regexp_extract_all("text", lit(f"[{LETTERS}]{{{min_length},}}"), 0)
    word = col("word")
    # ``lower`` is much faster than ``translate``, but would also change accented capitals.
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(F.length(word) == octet_length(word), lower(word)).otherwise(
        translated
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", explode(matches).alias("word"))
        .withColumn("word", lowercased)
    )


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.where(col("n") >= min_count)


@releases_scratch
def group_spellings(
    counts: DataFrame, dominance: int = 5, bucket_words: int = BUCKET_WORDS
) -> DataFrame:
    """Return each ``word`` and its count ``n`` with its preferred ``form``, ``root``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by exactly one inserted, deleted or substituted code point. ``form`` is
    the most frequent neighbour, with ties broken in code point order, provided it is at least ``dominance`` times
    as frequent as the word; otherwise it is null. ``root`` is the word reached by following ``form`` transitively.

    Counts for duplicate words are summed. Null words and words without a positive count are dropped. Empty and very
    long words are processed normally, empty input gives empty output, and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "A form has to be more frequent than its variants, or forms could lead in a circle."
        )
    totals = (
        counts.where(col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    features = {
        "vector": _frequency_vector(col("word")),
        "halves": _hash_halves(col("word")),
    }
    words = materialize(totals.where(col("n") > 0).withColumns(features))
    neighbours = _find_similar_words(words, bucket_words)
    is_dominant = -col("best.rarity") / dominance >= col("n")
    forms_df = materialize(
        words.join(neighbours, "word", "left").select(
            "word",
            when(is_dominant, col("best.word")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(is_dominant, -col("best.rarity")).alias("form_n"),
        )
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


class FrequencyTrie:
    """A trie of distinct frequency vectors. Each level is a sorted array of packed (parent, count) node keys."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._levels = []
        nodes = np.zeros(len(vectors), np.int64)
        for counts in vectors.T:
            level, nodes = np.unique((nodes << 32) + counts, return_inverse=True)
            self._levels.append(level)
        self.leaf_of_word = nodes

    def search(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query indices paired with leaves within the edit budget. Queries taking the same steps are batched."""
        counts = np.ascontiguousarray(vectors.T)
        stack = [
            (
                0,
                _SURPLUS | _DEFICIT,
                np.lexsort(counts[::-1]),
                np.zeros(len(vectors), np.int64),
            )
        ]
        while stack:
            depth, budget, query_indices, nodes = stack.pop()
            if depth == len(self._levels):
                yield query_indices, nodes
                continue
            level = self._levels[depth]
            exact_keys = (nodes << 32) + counts[depth][query_indices]
            for delta, cost in ((0, 0), (1, _SURPLUS), (-1, _DEFICIT)):
                if budget & cost == cost:
                    children = np.searchsorted(level, exact_keys + delta)
                    exists = level.take(children, mode="clip") == exact_keys + delta
                    if exists.any():
                        stack.append(
                            (
                                depth + 1,
                                budget - cost,
                                query_indices[exists],
                                children[exists],
                            )
                        )


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    prefix_length = len(commonprefix((shorter, longer)))
    return (
        first != second
        and longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def _frequency_vector(word: Column) -> Column:
    def add_letter(counts: Column, letter: Column) -> Column:
        return transform(
            counts,
            lambda count, group: count
            + (F.ascii(letter) % LETTER_GROUPS == group).cast("int"),
        )

    return aggregate(
        regexp_extract_all(word, lit("(?s)."), 0),
        array_repeat(lit(0), LETTER_GROUPS),
        add_letter,
    )


def _hash_halves(word: Column) -> Column:
    """Hash a word's prefix and suffix, sized as the halves of a word whose length differs by -1, 0 and +1."""
    halves = []
    for length in (F.length(word) + delta for delta in (-1, 0, 1)):
        halves += left(word, shiftright(length, 1)), right(
            word, shiftright(length + 1, 1)
        )
    return array(*map(F.hash, halves))


def _find_similar_words(words: DataFrame, bucket_words: int) -> DataFrame:
    """Return the neighbour count ``n_near`` and the ``best`` neighbour of each ``word`` that has any."""
    n_words = words.count()
    n_buckets = max(math.ceil(n_words / bucket_words), _MIN_BUCKETS)
    depth = _choose_partition_depth(words, n_words / n_buckets)

    def get_bucket(added: Column | int, removed: Column | int) -> Column:
        """Return the subtrie's bucket after incrementing group ``added`` and decrementing ``removed`` (-1 for none)."""

        def adjust_count(count: Column, group: Column) -> Column:
            return count + (group == added).cast("int") - (group == removed).cast("int")

        return pmod(
            xxhash64(transform(F.slice("vector", 1, depth), adjust_count)),
            lit(n_buckets),
        )

    groups = sequence(lit(-1), lit(depth - 1))
    removable_groups = F.filter(
        groups, lambda group: (group < 0) | (get("vector", group) > 0)
    )
    probe_buckets = flatten(
        transform(
            removable_groups,
            lambda removed: transform(groups, lambda added: get_bucket(added, removed)),
        )
    )
    queries = materialize(
        words.select(
            "word", "vector", "halves", array_distinct(probe_buckets).alias("bucket")
        )
    )
    tiles = cogroup_in_tiles(
        queries.withColumn("bucket", explode("bucket")),
        words.withColumn("bucket", get_bucket(-1, -1)),
        "bucket",
        4 * bucket_words,
    )
    best_match = F.min(
        struct((-col("best_n")).alias("rarity"), col("best").alias("word"))
    )
    matches = tiles.applyInArrow(_search_tile, from_arrow_schema(_NEIGHBOURS_SCHEMA))
    return matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best_match.alias("best")
    )


def _choose_partition_depth(words: DataFrame, bucket_words: float) -> int:
    """Return the minimum depth at which every subtrie fits in a bucket, or the full depth if a leaf is too large."""
    prefixes = transform(
        sequence(lit(0), lit(LETTER_GROUPS - 1)),
        lambda depth: F.slice("vector", 1, depth),
    )
    oversized = (
        words.select(explode(prefixes).alias("path"))
        .groupBy("path")
        .count()
        .where(col("count") > bucket_words)
    )
    return (oversized.agg(F.max(size("path"))).first()[0] or 0) + 1


def _search_tile(seekers: pa.Table, residents: pa.Table) -> pa.Table:
    """Match query words (``seekers``) to indexed words (``residents``) at edit distance one.

    A single edit leaves one half of a word intact, so each leaf is indexed by word halves to avoid comparing all pairs.
    """
    seekers = seekers.combine_chunks()
    residents = residents.sort_by([("n", "descending"), ("word", "ascending")])
    query_vectors = _to_matrix(seekers["vector"])
    query_halves = _to_matrix(seekers["halves"]).reshape(-1, 3, 2)
    index_vectors = _to_matrix(residents["vector"])
    index_halves = _to_matrix(residents["halves"]).reshape(-1, 3, 2)[:, 1]
    trie = FrequencyTrie(index_vectors)
    query_lengths = query_vectors.sum(axis=1)
    leaf_lengths = np.zeros(len(residents), np.int64)
    leaf_lengths[trie.leaf_of_word] = index_vectors.sum(axis=1)

    def build_keys(leaves: np.ndarray, half_hashes: np.ndarray) -> np.ndarray:
        return (((2 * leaves[:, None] + [0, 1]) << 32) + half_hashes).ravel()

    index_keys = build_keys(trie.leaf_of_word, index_halves)
    index_keys, index_rows, matches = (
        np.sort(index_keys),
        np.argsort(index_keys) // 2,
        [np.empty(0, np.int64)],
    )
    for query_indices, leaves in trie.search(query_vectors):
        probe_keys = build_keys(
            leaves,
            query_halves[
                query_indices, leaf_lengths[leaves] - query_lengths[query_indices] + 1
            ],
        )
        starts, ends = (
            np.searchsorted(index_keys, probe_keys, side) for side in ("left", "right")
        )
        pairs = sorted_unique(
            np.repeat(query_indices, 2).repeat(ends - starts) << 32
            | index_rows[concat_ranges(starts, ends - starts)]
        )
        query_words = seekers["word"].take(pairs >> 32)
        candidates = residents["word"].take(pairs & 0xFFFFFFFF)
        matches.append(
            pairs[
                np.fromiter(
                    map(one_edit_apart, query_words.to_numpy(), candidates.to_numpy()),
                    np.bool_,
                )
            ]
        )

    matches = np.sort(np.concatenate(matches))
    group_starts = run_starts(matches >> 32)
    words = seekers["word"].take(matches[group_starts] >> 32)
    best_matches = residents.take(matches[group_starts] & 0xFFFFFFFF)
    return pa.table(
        [
            words,
            np.diff(group_starts, append=len(matches)),
            best_matches["n"],
            best_matches["word"],
        ],
        schema=_NEIGHBOURS_SCHEMA,
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the distance each iteration."""
    pointers = forms_df.where(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        joined_df = materialize(
            lookup_join(
                pointers, pointers.toDF("root", "further"), ["root"], stored=True
            )
        )
        pointers = joined_df.select("word", coalesce("further", "root").alias("root"))
        if joined_df.where(col("further").isNotNull()).isEmpty():
            return pointers


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )
