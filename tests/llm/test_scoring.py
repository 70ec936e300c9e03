import math
from collections import Counter
from random import Random
from statistics import fmean

import pytest
from forecourt.llm.scoring import cross_entropy_difference
from forecourt.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    words_of,
)
from tests.support.compare import assert_same_rows


def brute_force_scores(rows, target_ids, order, prior=2000.0):
    """Yield leave-one-out scores, refitting the target and background models for each document."""
    rows = [(doc_id, words_of(text)) for doc_id, text in rows if doc_id is not None]
    target_counts = Counter(
        word for doc_id, words in rows if doc_id in target_ids for word in words
    )
    sequences = [
        [word if target_counts[word] >= 2 else "<unknown>" for word in words]
        + ["<end>"]
        for _, words in rows
    ]
    corpus_counts = Counter(token for tokens in sequences for token in tokens)

    def extract_ngrams(tokens):
        padded = ["<start>"] * order + tokens
        return [
            [(tuple(padded[end - size : end]), padded[end]) for size in range(order)]
            for end in range(order, len(padded))
        ]

    def compute_cross_entropy(tokens, training_sequences, scale):
        ngram_counts = Counter(
            ngram
            for sequence in training_sequences
            for ngrams in extract_ngrams(sequence)
            for ngram in ngrams
        )
        context_counts = Counter(context for context, _ in ngram_counts.elements())
        token_losses = []
        for unigram, *higher_order_ngrams in extract_ngrams(tokens):
            corpus_prob = corpus_counts[unigram[1]] / corpus_counts.total()
            prob = (
                0.9
                * (
                    ngram_counts[unigram] / context_counts[()]
                    if context_counts[()]
                    else corpus_prob
                )
                + 0.1 * corpus_prob
            )
            for ngram in higher_order_ngrams:
                prob = (scale * ngram_counts[ngram] + prior * prob) / (
                    scale * context_counts[ngram[0]] + prior
                )
            token_losses.append(-math.log2(prob))
        return fmean(token_losses)

    target_indices = [i for i, (doc_id, _) in enumerate(rows) if doc_id in target_ids]
    scale = (
        max(sum(len(sequences[i]) for i in target_indices), 1) / corpus_counts.total()
    )
    for i, ((doc_id, words), tokens) in enumerate(zip(rows, sequences)):
        target_loss = compute_cross_entropy(
            tokens, [sequences[j] for j in target_indices if j != i], 1
        )
        background_loss = compute_cross_entropy(
            tokens, sequences[:i] + sequences[i + 1 :], scale
        )
        scores = {
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
        counts = {"n_words": len(words), "n_unknown": tokens.count("<unknown>")}
        yield {"doc_id": doc_id, "in_target": doc_id in target_ids} | counts | (
            scores if words else dict.fromkeys(scores)
        )


def generate_random_rows():
    rng = Random(3)
    texts = [
        " ".join(rng.choices("abcdefghijkl"[i % 4 :], k=rng.randrange(40)))
        for i in range(25)
    ]
    return [*enumerate([*texts, *EDGE_CASE_TEXTS]), (2, texts[2]), (None, "a b c")]


@pytest.mark.parametrize(
    ("order", "target"),
    [(1, range(0, 40, 2)), (2, range(0, 40, 2)), (3, range(9)), (2, [5]), (2, [])],
)
def test_scores_match_leave_one_out_models(spark, order, target):
    target_ids = create_documents_df(
        spark, [(doc_id, None) for doc_id in [*target, *target, None, 999]]
    )
    result = cross_entropy_difference(
        create_documents_df(spark, generate_random_rows()), target_ids, order
    )
    assert_same_rows(
        result, brute_force_scores(generate_random_rows(), set(target), order)
    )


def test_scores_long_text_without_truncation_and_handles_empty_input(spark):
    rows = [(0, "a b " * 150_000 + "c"), (1, "a b c c"), (2, "b a")]
    result = cross_entropy_difference(
        create_documents_df(spark, rows), create_documents_df(spark, rows[:2])
    )
    assert_same_rows(result, brute_force_scores(rows, {0, 1}, 2))
    assert (
        cross_entropy_difference(
            create_documents_df(spark, []), create_documents_df(spark, rows[1:])
        ).count()
        == 0
    )


def test_held_out_high_quality_documents_score_lower_than_low_quality(spark, sample):
    target_df = read_corpus_table(spark, sample.path, "labels").filter(
        "quality = 1 AND doc_id % 2 = 0"
    )
    scores = collect_by_id(
        cross_entropy_difference(
            read_corpus_table(spark, sample.path, "documents"), target_df
        )
    )
    held_out = [label for label in sample.rows("labels") if label["doc_id"] % 2]
    low_quality_scores, high_quality_scores = (
        [
            scores[row["doc_id"]]["score"]
            for row in held_out
            if row["quality"] == quality
        ]
        for quality in (0, 1)
    )
    assert (
        fmean(
            good_score < bad_score
            for good_score in high_quality_scores
            for bad_score in low_quality_scores
        )
        >= 0.88
    )
