import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from forecourt.llm.domains import fit_domain_classifier
from forecourt.llm.mixing import apply_sampling_plan, fit_sampling_rates, mixing_plan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_physical_plan,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows, collect_rows

EQUAL_WEIGHTS = {"rare": 1, "common": 1}


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, domain string")
    )


def soft_memberships(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 200)
    rows = [
        (doc_id, 1, int(n_tokens), probs.tolist())
        for doc_id, (n_tokens, probs) in enumerate(zip(token_counts, posteriors))
    ]
    schema = "doc_id long, rows long, n_tokens long, posteriors array<double>"
    return (
        spark.createDataFrame(rows, schema).coalesce(2).cache(),
        token_counts,
        posteriors,
    )


def collect_rates(rates_df):
    return np.array([row["rate"] for _, row in sorted(collect_by_id(rates_df).items())])


def test_posteriors_match_naive_bayes_without_python_udfs(spark):
    texts = [
        "Red red sun",
        "red sky",
        "blue SKY sea",
        "sky sun new",
        *EDGE_CASE_TEXTS,
        "sea " * 200_000,
    ]
    docs = create_documents_df(spark, [*enumerate(texts), (3, texts[3])])
    labels_df = labels(
        spark,
        [
            (0, "day"),
            (0, "day"),
            (1, "day"),
            (2, "night"),
            (3, None),
            (4, "other"),
            (99, "night"),
        ],
    )
    result = fit_domain_classifier(
        docs, labels_df, ["day", "night", "never"]
    ).posteriors(docs)

    counts = [Counter(red=3, sun=1, sky=1), Counter(blue=1, sky=1, sea=1)]
    for doc_id, row in collect_by_id(result).items():
        words = [
            word
            for word in map(str.lower, words_of(texts[doc_id]))
            if word in counts[0] + counts[1]
        ]
        logits = [
            sum(
                math.log((word_counts[word] + 0.05) / (word_counts.total() + 0.25))
                for word in words
            )
            for word_counts in counts
        ]
        odds = np.exp(np.array(logits) - max(logits)) * [2, 1]
        assert row["posteriors"] == pytest.approx([*odds / odds.sum(), 0])
        assert (row["n_tokens"], row["rows"]) == (
            len(words_of(texts[doc_id])),
            1 + (doc_id == 3),
        )
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Pandas", "Arrow")
    )


def test_expected_token_counts_match_feasible_targets(spark):
    memberships_df, token_counts, posteriors = soft_memberships(spark)
    rates = collect_rates(
        fit_sampling_rates(
            memberships_df, [2, 2, 1], 30_000, max_rate=4, tolerance=1e-5
        )
    )
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [12_000, 12_000, 6_000], rel=1e-3
    )


def test_rates_are_clipped_to_bounds_at_every_iteration(spark):
    memberships_df, token_counts, posteriors = soft_memberships(spark)
    domain_tokens = token_counts @ posteriors
    target_tokens = token_counts.sum() * np.array([0, 0.3, 0.7])
    expected = np.ones(len(token_counts))
    max_delta = math.inf
    while max_delta > 0.004 * token_counts.sum():
        residuals = (
            (expected * token_counts) @ posteriors - target_tokens
        ) / domain_tokens
        previous = expected
        expected = np.clip(expected - posteriors @ residuals, 0, 2)
        max_delta = abs(((expected - previous) * token_counts) @ posteriors).max()
    assert {0, 2} <= set(expected)
    assert collect_rates(
        fit_sampling_rates(
            memberships_df, [0, 0.3, 0.7], None, max_rate=2, tolerance=0.004
        )
    ) == pytest.approx(expected)


def test_sampled_mix_matches_targets_regardless_of_partitioning(spark):
    rng = Random(1)
    vocabularies = {"common": "a b c", "rare": "x y z", "unwanted": "p q r"}
    domains = rng.choices(list(vocabularies), [8, 2, 2], k=1500)
    docs = create_documents_df(
        spark,
        enumerate(
            " ".join(rng.choices(vocabularies[domain].split(), k=20))
            for domain in domains
        ),
    )
    labels_df = labels(spark, enumerate(domains[:300]))
    targets = {"common": 1, "rare": 1, "unwanted": 0, "unseen": 5}

    sampled_rows, repartitioned_rows = (
        collect_rows(
            apply_sampling_plan(df, mixing_plan(df, labels_df, targets, sample_rows=60))
        )
        for df in (docs, docs.repartition(5))
    )

    assert Counter(domains[row["doc_id"]] for row in sampled_rows) == pytest.approx(
        {"common": 750, "rare": 750}, rel=0.05
    )
    assert len({(row["doc_id"], row["copy"]) for row in sampled_rows}) == len(
        sampled_rows
    )
    assert list(sampled_rows[0]) == [*docs.columns, "copy"]
    assert_same_rows(sampled_rows, repartitioned_rows)


def test_small_domain_is_oversampled_to_reach_target(spark):
    domains = ["rare"] * 5 + ["common"] * 95
    docs = create_documents_df(spark, enumerate(f"{domain} " * 9 for domain in domains))
    plan = mixing_plan(docs, labels(spark, enumerate(domains)), EQUAL_WEIGHTS)
    assert dict(plan.groupBy("domain").sum("rate").collect()) == pytest.approx(
        {"rare": 50, "common": 50}
    )


def test_classifier_retains_word_seen_once_in_large_sample(spark):
    docs = create_documents_df(
        spark, enumerate(["word " * 100_000 + "once", "word " * 100_000, "once"])
    )
    classifier = fit_domain_classifier(
        docs, labels(spark, enumerate(EQUAL_WEIGHTS)), list(EQUAL_WEIGHTS)
    )
    assert collect_by_id(classifier.posteriors(docs))[2]["posteriors"][0] > 0.9


def test_every_row_is_sampled_once_when_labels_are_empty(spark):
    docs = create_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (3, EDGE_CASE_TEXTS[3]),
            (3, "other"),
            (None, "no id"),
        ],
    )
    plan = mixing_plan(docs, labels(spark, []), {"any": 1})
    assert {(row.domain, row.rate) for row in plan.collect()} == {(None, 1.0)}
    assert_same_rows(
        apply_sampling_plan(docs.selectExpr("*", "'old' AS copy"), plan),
        docs.selectExpr("*", "1 AS copy"),
    )
    assert (
        mixing_plan(
            create_documents_df(spark, []), labels(spark, [(1, "any")]), {"any": 1}
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="Targets"):
        mixing_plan(docs, labels(spark, []), {"any": 0})


def test_domain_ties_are_broken_by_target_order(spark):
    docs = create_documents_df(spark, [(1, "same"), (2, "same")])
    labels_df = labels(spark, [(1, "a"), (2, "b")])
    assert {
        row.domain for row in mixing_plan(docs, labels_df, {"b": 1, "a": 1}).collect()
    } == {"b"}
