"""Test transducers against count dictionaries and collocation mining against brute force, using synthetic text."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import collocations
from forecourt.llm.collocations import mine_collocations
from forecourt.llm.transducers import NO_WORD, Transducer, argsort_paths
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

PHRASES = st.lists(
    st.sampled_from([b"a", b"b", b"c", b"\xc3\xa9"]), min_size=1, max_size=3
).map(tuple)
COUNTS = st.dictionaries(PHRASES, st.sampled_from([1, 1, 2, 300, 2**60]), max_size=20)


def build_transducer(counts):
    symbols = sorted({word for phrase in counts for word in phrase})
    phrases = sorted(counts)
    paths = [
        [*map(symbols.index, phrase)] + [NO_WORD] * (3 - len(phrase))
        for phrase in phrases
    ]
    weights = np.array([counts[phrase] for phrase in phrases], np.int64)
    return Transducer.of_sorted(
        pa.array(symbols, pa.binary()),
        np.array(paths, np.int32).reshape(-1, 3),
        weights,
    )


def get_phrase_counts(transducer, min_weight=1):
    words = transducer.symbols.to_pylist()
    entries = zip(*transducer.entries(min_weight))
    return {
        tuple(words[label] for label in path if label != NO_WORD): weight
        for path, weight in entries
    }


def brute_force_collocations(rows, max_words=3, min_count=10, limit=2000):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        counts = counts_by_lang["und" if lang is None else lang]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = re.findall(r"[^ \t]+", segment)
            counts[()] += len(words)
            for length in range(1, max_words + 1):
                counts.update(zip(*(words[offset:] for offset in range(length))))
    for lang, freqs in counts_by_lang.items():
        candidates = {
            phrase: freq
            for phrase, freq in freqs.items()
            if len(phrase) > 1 and freq >= min_count
        }
        subsumed = {
            subphrase
            for phrase, freq in candidates.items()
            for subphrase in {
                phrase[i:j] for j in range(len(phrase) + 1) for i in range(j)
            }
            - {phrase}
            if 100 * freq >= 50 * freqs[subphrase]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            freq, splits = freqs[phrase], [
                (k, freqs[phrase[:k]], freqs[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (10**6 * freq * freq // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append(
                {
                    "phrase": " ".join(phrase),
                    "a": freq,
                    "l": left,
                    "r": right,
                    "score": score,
                }
            )
        scored.sort(key=lambda row: (-row["score"], -row["a"], row["phrase"].encode()))
        yield from (
            row | {"lang": lang, "rank": rank, "n": freqs[()]}
            for rank, row in enumerate(scored[:limit], start=1)
        )


def create_corpus_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string").coalesce(5)
    )


@settings(deadline=None)
@given(st.lists(COUNTS, min_size=1, max_size=4))
def test_union_of_deserialized_transducers_sums_counts(shards):
    union = Transducer.union(
        [Transducer.from_bytes(build_transducer(shard).to_bytes()) for shard in shards]
    )
    expected_counts = sum(map(Counter, shards), Counter())
    assert list(get_phrase_counts(union).items()) == sorted(expected_counts.items())
    assert get_phrase_counts(union, 3) == {
        phrase: n for phrase, n in expected_counts.items() if n >= 3
    }


@settings(deadline=None)
@given(COUNTS, COUNTS)
def test_compose_returns_weight_pairs_for_shared_phrases(left, right):
    pairs = zip(*build_transducer(left).compose(build_transducer(right)))
    assert sorted(pairs) == sorted(
        (left[phrase], right[phrase]) for phrase in left.keys() & right.keys()
    )


def test_common_suffixes_share_states():
    transducer = build_transducer(
        {
            (first, b"x", last): 1
            for first in (b"a", b"b", b"c")
            for last in (b"y", b"z")
        }
    )
    assert [len(layer.labels) for layer in transducer.layers] == [3, 1, 2]


def test_sorts_paths_too_wide_for_single_sort_key():
    paths = np.random.default_rng(0).choice(
        np.array([NO_WORD, 0, 7, 2**30], np.int32), (500, 6)
    )
    assert paths[argsort_paths(paths)].tolist() == sorted(paths.tolist())


@pytest.mark.parametrize(("max_words", "fan_out"), [(2, 256), (3, 3), (4, 5)])
def test_edge_cases_match_brute_force_regardless_of_range_partitioning(
    spark, max_words, fan_out
):
    rng = Random(max_words)
    words = [
        "of",
        "The",
        "the",
        "en",
        "É",
        "é",
        "a\x01",
        "a",
        "😀",
        "x.y",
        "\xa0",
        "b\tc",
        ";",
        "d\x0be",
        "～",
    ]
    rows = [
        (rng.choice(["en", "und", None, "", "a b"]), " ".join(rng.choices(words, k=90)))
        for _ in range(80)
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS] * 3 + [
        ("en", "new york " * 50_000 + "city")
    ]
    result = mine_collocations(
        create_corpus_df(spark, rows),
        max_words,
        3,
        limit=150,
        range_bytes=20_000,
        fan_out=fan_out,
    )
    assert_same_rows(result, brute_force_collocations(rows, max_words, 3, 150))


def test_frequent_bigram_prefix_spans_multiple_ranges(spark):
    rows = [
        ("en", generate_text(seed, 600).replace("and ", "of the "))
        for seed in range(30)
    ]
    boundaries = collocations._sample_range_boundaries(
        create_corpus_df(spark, rows).select("lang", "text"), range_bytes=2000
    )
    assert sum(boundary[:3] == (b"en", b"of", b"the") for boundary in boundaries) >= 2


def test_scores_are_exact_when_products_exceed_int64(spark):
    freq = 10**15 + 1
    left = 10**15 + 2
    right = 10**15 + 1
    split_rows = [(["x"], freq, 1, 0, left), (["x"], freq, 1, 1, right)]
    splits_df = spark.createDataFrame(
        split_rows, "phrase array<string>, a bigint, cut int, side int, count bigint"
    )
    assert (
        collocations._select_min_score_splits(splits_df).first().lowest.score
        == 10**6 * freq * freq // (left * right)
        == 999_999
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_corpus_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(create_corpus_df(spark, rows)).isEmpty()
