"""Fingerprints match if and only if the texts contain the same lexicon terms. All texts are synthetic."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import xxhash64

from forecourt.llm import fingerprints
from forecourt.llm.fingerprints import IMatch, signature_similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import collect_rows


def compute_fingerprints(spark, texts, imatch=IMatch()):
    docs = create_documents_df(spark, enumerate(texts))
    return imatch.fingerprints(docs, imatch.fit_lexicon(docs))


def compute_similarities(spark, pairs):
    pairs = spark.createDataFrame(
        [(a["fingerprint"], b["fingerprint"]) for a, b in pairs], "a string, b string"
    )
    return [row[0] for row in pairs.select(signature_similarity("a", "b")).collect()]


def test_lexicon_signatures_and_similarity_match_brute_force(spark):
    texts = [
        apply_random_edits(generate_text(seed % 12, 60), seed, seed // 12)
        for seed in range(48)
    ]
    terms = [set(re.findall(r"[^\W_]+", text)) for text in texts]
    idf = {
        term: math.log(len(texts) / n)
        for term, n in Counter(
            term for doc_terms in terms for term in doc_terms
        ).items()
    }
    imatch = IMatch(min_idf=1, max_idf=3, lexicons=12, thinning=0.7)
    docs = create_documents_df(spark, enumerate(texts))
    lexicon = imatch.fit_lexicon(docs)
    vocabulary_df = spark.createDataFrame(
        [(term,) for term in idf], "word string"
    ).withColumn("term", xxhash64("word"))
    member_of = dict(
        vocabulary_df.join(lexicon, "term").select("word", "member_of").collect()
    )
    assert member_of.keys() == {
        term for term in idf if 1 <= idf[term] <= 3
    } and lexicon.count() == len(member_of)
    lexicons = [
        {term for term, bitmask in member_of.items() if bitmask >> i & 1}
        for i in range(12)
    ]
    assert [len(vocab) / len(member_of) for vocab in lexicons] == pytest.approx(
        [0.7**i for i in range(12)], abs=0.08
    )

    rows = collect_by_id(imatch.fingerprints(docs, lexicon))
    pairs = list(combinations(range(len(texts)), 2))
    expected = [
        mean(
            terms[a] & vocab == terms[b] & vocab
            for vocab in lexicons
            if (terms[a] | terms[b]) & vocab
        )
        for a, b in pairs
    ]
    assert compute_similarities(
        spark, [(rows[a], rows[b]) for a, b in pairs]
    ) == pytest.approx(expected)
    assert [rows[doc_id]["n_terms"] for doc_id in range(len(texts))] == [
        len(doc_terms & lexicons[0]) for doc_terms in terms
    ]


@pytest.mark.parametrize("words", [90, 3000])
def test_similarity_decreases_with_edit_rate_and_is_zero_for_unrelated_texts(
    spark, words
):
    texts = [generate_text(seed, words) for seed in range(20)]
    imatch = IMatch()
    lexicon = imatch.fit_lexicon(create_documents_df(spark, enumerate(texts)))
    edit_rates = (0, 0.03, 0.3, 1)
    versions = [
        apply_random_edits(text, 1, round(rate * words))
        for rate in edit_rates[:-1]
        for text in texts
    ] + texts[::-1]
    rows = collect_by_id(
        imatch.fingerprints(create_documents_df(spark, enumerate(versions)), lexicon)
    )
    identical, lightly_edited, heavily_edited, unrelated = (
        mean(
            compute_similarities(
                spark,
                [(rows[doc_id], rows[doc_id + 20 * step]) for doc_id in range(20)],
            )
        )
        for step in range(4)
    )
    assert identical == 1 > lightly_edited > heavily_edited > 0.1 > unrelated == 0


def test_fingerprint_ignores_order_case_punctuation_and_words_outside_idf_range(spark):
    texts = [generate_text(seed, 80) for seed in range(12)]
    imatch = IMatch()
    lexicon = imatch.fit_lexicon(create_documents_df(spark, enumerate(texts)))
    variant = "Unheard; " + ", ".join(
        reversed(texts[0].replace("the ", "of ").upper().split())
    )
    rows = collect_by_id(
        imatch.fingerprints(
            create_documents_df(spark, enumerate([texts[0], variant])), lexicon
        )
    )
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"]


def test_texts_without_lexicon_terms_fall_back_to_content_hash(spark):
    rows = collect_by_id(
        compute_fingerprints(spark, EDGE_CASE_TEXTS, IMatch(min_idf=99, max_idf=99))
    )
    pairs = list(combinations(range(len(EDGE_CASE_TEXTS)), 2))
    expected = [
        (EDGE_CASE_TEXTS[a] or "") == (EDGE_CASE_TEXTS[b] or "") for a, b in pairs
    ]
    assert (
        compute_similarities(spark, [(rows[a], rows[b]) for a, b in pairs]) == expected
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (
            rows[doc_id]["text_sha256"]
            == hashlib.sha256((text or "").encode()).hexdigest()
        )


@pytest.mark.parametrize("max_table_terms", [-1, 500_000])
def test_handles_duplicate_rows_null_ids_long_texts_and_empty_input(
    spark, monkeypatch, max_table_terms
):
    monkeypatch.setattr(fingerprints, "MAX_TABLE_TERMS", max_table_terms)
    long_text = generate_text(0, 150_000)
    imatch = IMatch(min_idf=0, lexicons=1)
    docs = create_documents_df(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (1, "c"),
            (None, "b a"),
            (2, long_text),
            (3, long_text + " end"),
        ],
    )
    rows = collect_rows(imatch.fingerprints(docs, imatch.fit_lexicon(docs)))
    assert Counter(row["doc_id"] for row in rows) == {1: 3, None: 1, 2: 1, 3: 1}
    assert len({row["fingerprint"] for row in rows}) == 4
    assert compute_fingerprints(spark, []).isEmpty()
