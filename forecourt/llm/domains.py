"""A multinomial naive Bayes document classifier, trained and applied using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    lower,
    posexplode_outer,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.words import select_id_and_text, split_words
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize

SAMPLE_ROWS = 20_000

# Additive smoothing applies to every word, so a larger value would penalize domains with few training examples.
_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted naive Bayes domain classifier.

    ``priors`` holds each domain's fraction of documents, and ``profiles`` holds per-domain word log-probabilities.
    Most words are rare and have the same counts as many others, so ``words`` only maps each word to a shared profile.
    """

    words: DataFrame
    profiles: DataFrame
    priors: Sequence[float]

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return ``rows``, ``n_tokens`` and ``posteriors`` per distinct ``doc_id`` and ``version`` (the text hash).

        Text is tokenized on ASCII whitespace. Documents with no in-vocabulary words fall back to the priors.
        """
        domain_ids = range(len(self.priors))
        tokens = (
            select_id_and_text(docs)
            .withColumn("version", xxhash64("text"))
            .select(
                "doc_id",
                "version",
                posexplode_outer(split_words(col("text"))).alias("place", "word"),
            )
            .withColumn("word", xxhash64(lower("word")))
        )
        log_likelihoods = (
            lookup_join(
                lookup_join(tokens, self.words, ["word"], stored=True),
                self.profiles,
                ["profile"],
                stored=True,
            )
            .groupBy("doc_id", "version")
            .agg(
                count_if(zeroifnull("place") == 0).alias("rows"),
                F.count("place").alias("tokens"),
                *(
                    zeroifnull(F.sum(f"log_{domain_id}")).alias(f"log_{domain_id}")
                    for domain_id in domain_ids
                ),
            )
        )
        logits = [
            (
                col(f"log_{domain_id}") / col("rows") + math.log(prior)
                if prior
                else lit(None).cast("double")
            )
            for domain_id, prior in enumerate(self.priors)
        ]
        odds = {
            f"odds_{domain_id}": zeroifnull(exp(logit - col("best")))
            for domain_id, logit in enumerate(logits)
        }
        scored = log_likelihoods.withColumn(
            "best", array_max(array(*logits))
        ).withColumns(odds)
        normalizer = greatest(sum(map(col, odds)), lit(1.0))
        probabilities = array(*(col(name) / normalizer for name in odds)).alias(
            "posteriors"
        )
        return scored.select(
            "doc_id",
            "version",
            "rows",
            expr("tokens div rows").alias("n_tokens"),
            probabilities,
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
) -> DomainClassifier:
    """Train a classifier for ``domains`` on ``docs``, using the ``doc_id`` and ``domain`` columns of ``labels``.

    At most ``sample_rows`` labels are sampled by ID hash, and all words in their documents are lowercased and used.
    Null labels, duplicates, and labels for unknown domains or missing documents are ignored. A domain with no
    training examples has a prior of zero.
    """
    valid_labels = (
        labels.select(col("doc_id").cast("bigint"), "domain")
        .filter(col("domain").isin(*domains))
        .distinct()
    )
    matched_labels = materialize(
        valid_labels.join(
            select_id_and_text(docs).select("doc_id"), "doc_id", "left_semi"
        )
    )
    sample_key = uniform_hash("doc_id")
    candidates = matched_labels.filter(
        sample_key * matched_labels.count() < 2 * sample_rows
    )
    sample = materialize(
        candidates.orderBy(sample_key, "doc_id", "domain").limit(sample_rows)
    )
    count_exprs = [
        count_if(col("domain") == name).alias(f"count_{domain_id}")
        for domain_id, name in enumerate(domains)
    ]
    word_counts = materialize(
        select_id_and_text(docs)
        .join(broadcast(sample), "doc_id")
        .select("domain", explode(split_words(col("text"))).alias("word"))
        .groupBy(xxhash64(lower("word")).alias("word"))
        .agg(*count_exprs)
    )
    smoothed = [
        col(f"count_{domain_id}") + _PSEUDO_COUNT for domain_id in range(len(domains))
    ]
    totals = word_counts.agg(*map(F.sum, smoothed)).first()
    doc_counts = sample.agg(*count_exprs).first()
    log_probs = (
        log(count / lit(totals[domain_id])).alias(f"log_{domain_id}")
        for domain_id, count in enumerate(smoothed)
    )
    profile_id = xxhash64(*smoothed).alias("profile")
    words = materialize(word_counts.select("word", profile_id))
    profiles = materialize(word_counts.select(profile_id, *log_probs).distinct())
    return DomainClassifier(
        words, profiles, [count / max(sum(doc_counts), 1) for count in doc_counts]
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
