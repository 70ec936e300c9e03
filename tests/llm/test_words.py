from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import words
from forecourt.llm.counting import DocumentBlocks
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    words_of,
)

TEXTS = st.lists(
    st.lists(
        st.sampled_from([*"ab \t\n\x0b\x00\x1c\xa0é😀", "x" * 7, "y" * 63]), max_size=30
    ).map("".join)
)


def assert_one_to_one(expected_rows, hashed):
    assert [len(row) for row in expected_rows] == hashed.sizes().tolist()
    pairs = set(
        zip((item for row in expected_rows for item in row), hashed.values.tolist())
    )
    assert (
        len(pairs)
        == len({item for item, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_tokens_map_one_to_one_to_hashes(texts):
    assert_one_to_one(
        [words_of(text) for text in texts],
        words.hash_whitespace_tokens(pa.array(texts, pa.string())),
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_shingles_respect_text_boundaries_and_short_texts_yield_one_shingle(
    texts, width
):
    expected = [
        [
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in map(words_of, texts)
    ]
    assert_one_to_one(
        expected,
        words.shingles(
            words.hash_whitespace_tokens(pa.array(texts, pa.string())), width
        ),
    )


def test_hashes_are_independent_of_chunk_boundaries(monkeypatch):
    texts = pa.array(
        [
            generate_text(1, 40),
            "",
            "one two",
            f"{'x' * 70} {'y' * 20} {generate_text(2, 25)}",
        ]
    )
    expected = words.shingles(words.hash_whitespace_tokens(texts), 5)
    monkeypatch.setattr(words, "PIECE_VALUES", 3)
    assert (
        words.shingles(words.hash_whitespace_tokens(texts), 5).values.tolist()
        == expected.values.tolist()
    )


def test_normalized_tokens_ignore_case_and_punctuation():
    hashed = words.hash_normalized_tokens(
        pa.array(["“ÉTÉ”—it's\xa0fine!", "été it s fine"])
    )
    assert hashed[0].tolist() == hashed[1].tolist()


def test_minhash_match_rate_approximates_jaccard_similarity():
    values = words.mix64(
        np.concatenate([np.arange(1, 81), np.arange(21, 101)]).astype(np.uint64)
    )
    signatures = words.minhashes(values, np.array([0, 80]), 4000)
    assert np.mean(signatures[:, 0] == signatures[:, 1]) == pytest.approx(0.6, abs=0.03)


def test_segments_are_split_at_row_boundaries():
    texts = ["a" * size for size in (0, 700_000, 3_000_000, 5, 700_000, 700_000)]
    segments = list(
        words.iter_segments(
            [
                pa.record_batch({"text": pa.array([], pa.string())}),
                pa.record_batch({"text": texts}),
            ]
        )
    )
    assert (
        len(segments) > 2
        and [text for segment in segments for text in segment["text"].to_pylist()]
        == texts
    )


def test_every_block_receives_global_token_counts(spark):
    texts = [generate_text(doc_id % 40, 30) for doc_id in range(100)] + [""]
    blocks = DocumentBlocks(
        words.select_id_and_text(create_documents_df(spark, enumerate(texts))),
        block_bytes=300,
    )

    def count_block_tokens(block):
        return np.unique(
            words.hash_whitespace_tokens(block["text"]).values, return_counts=True
        )

    def lookup_global_counts(block, totals):
        token_hashes = words.hash_whitespace_tokens(block["text"])
        counts = totals[np.unique(token_hashes.values, return_inverse=True)[1]]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "counts": pa.ListArray.from_arrays(token_hashes.offsets, counts),
            }
        )

    schema = pa.schema({"doc_id": pa.int64(), "counts": pa.list_(pa.int64())})
    result = collect_by_id(
        blocks.apply(lookup_global_counts, schema, blocks.totals(count_block_tokens))
    )
    expected = Counter(word for text in texts for word in text.split())
    assert [result[doc_id]["counts"] for doc_id in range(101)] == [
        list(map(expected.get, text.split())) for text in texts
    ]
