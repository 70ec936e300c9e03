"""Compare spelling groups against a brute-force search over all single edits. All test data is synthetic."""

import re
from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from forecourt.llm.spelling import (
    FrequencyTrie,
    count_words,
    group_spellings,
    extract_words,
    one_edit_apart,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def extract_alphabetic_tokens(text):
    return re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text or ""))


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        head + char + rest
        for head, tail in splits
        for char in ("", *alphabet)
        for rest in (tail, tail[1:])
    } - {word}


def brute_force_groups(counts):
    alphabet = set("".join(counts))
    neighbors = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        {"word": word, "form": corrections.get(word), "root": find_root(word), "n": n}
        | {"n_near": len(neighbors[word]), "form_n": counts.get(corrections.get(word))}
        for word, n in counts.items()
    ]


def count_frequent_words(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5}


def create_word_counts_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "word string, n bigint").coalesce(2)
    )


@given(st.text("ab😀", max_size=5), st.text("ab😀", max_size=5))
def test_one_edit_apart_matches_brute_force(first, second):
    assert one_edit_apart(first, second) == (
        second in generate_single_edits(first, "ab😀")
    )


def test_trie_search_returns_each_leaf_within_edit_budget_once():
    vectors = np.random.default_rng(1).integers(0, 3, (300, 5))
    trie = FrequencyTrie(vectors)
    diffs = vectors[:, None] - vectors
    within_budget = (diffs.clip(min=0).sum(axis=2) <= 1) & (
        diffs.clip(max=0).sum(axis=2) >= -1
    )
    expected = {
        (query_index, trie.leaf_of_word[neighbor_index])
        for query_index, neighbor_index in np.argwhere(within_budget)
    }
    assert sorted(
        pair for matches in trie.search(vectors) for pair in zip(*matches)
    ) == sorted(expected)


@pytest.mark.parametrize("bucket_words", [40, 50_000])
def test_groups_match_brute_force_even_when_anagrams_exceed_bucket_size(
    spark, bucket_words
):
    rng = Random(3)
    words = ["".join(rng.choices("abqé×😀\n", k=rng.randrange(7))) for _ in range(2500)]
    words += map("".join, [*permutations("stream"), *permutations("steam")])
    counts = {word: rng.choice([1, 1, 5, 24, 25, 125, 625, 3125]) for word in words}
    expected = brute_force_groups(counts)
    assert any(row["root"] not in (row["word"], row["form"]) for row in expected)
    assert_same_rows(
        group_spellings(
            create_word_counts_df(spark, counts.items()), bucket_words=bucket_words
        ),
        expected,
    )


def test_handles_long_chains_ties_duplicates_and_nulls(spark):
    chain = [("x" * length, 5**length) for length in range(1, 20)]
    long_word = "ab" * 20_000
    edge_cases = [
        ("cat", 1),
        ("cat", 1),
        ("cot", 10),
        ("car", 10),
        (None, 99),
        ("cut", None),
    ]
    edge_cases += [(long_word, 5), (long_word[1:], 1)]
    rows = collect_by_id(
        group_spellings(create_word_counts_df(spark, chain + edge_cases)), "word"
    )
    assert {rows[word]["root"] for word, _ in chain} == {"x" * 19}
    assert rows["cat"] == {
        "word": "cat",
        "form": "car",
        "root": "car",
        "n": 2,
        "n_near": 2,
        "form_n": 10,
    }
    assert rows[long_word[1:]]["form"] == long_word and len(rows) == len(chain) + 5


def test_counts_alphabetic_tokens_in_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ÉCOLE École a×b œuvre"]
    counts = count_words(
        extract_words(create_documents_df(spark, [(None, text) for text in texts])),
        min_length=1,
        min_count=1,
    )
    assert dict(counts.collect()) == Counter(
        token for text in texts for token in extract_alphabetic_tokens(text)
    )


def test_empty_input_returns_no_words(spark):
    assert group_spellings(
        count_words(extract_words(create_documents_df(spark, [])))
    ).isEmpty()
