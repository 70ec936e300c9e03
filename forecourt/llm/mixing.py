"""Resample a corpus to match target domain weights, given probabilistic domain assignments.

A document with ``n`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected ``r * n * p[k]``
tokens to domain ``k``. Projected gradient descent minimises the squared errors between those totals and the
targets, each divided by its domain's size. A document's per-token gradient is the posterior-weighted mean of the
relative errors, and a step size of one never overshoots, so each step needs one aggregation and one projection.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.domains import SAMPLE_ROWS, fit_domain_classifier, uniform_hash
from forecourt.llm.words import text_or_empty
from forecourt.sources.storage import materialize, release, releases_scratch

_STEPS_PER_TABLE = 8


@releases_scratch
def mixing_plan(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document sampling rates that split ``token_budget`` across domains according to ``targets``.

    ``labelled`` provides ``doc_id`` and ``domain`` for a subset of documents, of which at most ``sample_rows`` are
    used to train the classifier. The budget defaults to the corpus token count. Rates start uniform and are clipped
    to ``[0, max_rate]``, with no upper bound by default. Gradient descent stops when a step changes no domain total
    by more than ``tolerance`` times the budget. Infeasible targets are approximated as closely as possible, and the
    weight of a domain with no examples is redistributed to the others.

    Returns ``doc_id``, ``version``, ``n_tokens``, the most likely ``domain`` (ties follow the order of ``targets``),
    all ``posteriors``, the ``rate``, and ``copies``: the rate rounded up or down using a hash of ``seed``, id and
    text. Rows with the same id and text are deduplicated in the output, but each counts towards the totals. A null
    id is treated as a regular id. Null text is treated as empty, and texts are never truncated. Without usable
    labels, ``domain`` is null and rates are uniform. Empty input gives empty output, and other columns are ignored.
    """
    if (
        not targets
        or min(targets.values()) < 0
        or min(max(targets.values()), max_rate, tolerance) <= 0
    ):
        raise ValueError(
            "Targets must not be negative, and one of them, max_rate and tolerance must be positive."
        )
    domains = list(targets)
    posteriors_df = materialize(
        fit_domain_classifier(docs, labelled, domains, sample_rows).posteriors(docs)
    )
    rates_df = fit_sampling_rates(
        posteriors_df, list(targets.values()), token_budget, max_rate, tolerance
    )
    domain_names = array(*map(lit, domains))
    max_prob = array_max("posteriors")
    rounding_offset = uniform_hash(lit(seed), "doc_id", "version")
    return rates_df.select(
        "doc_id",
        "version",
        "n_tokens",
        when(
            max_prob > 0,
            get(domain_names, array_position("posteriors", max_prob).cast("int") - 1),
        ).alias("domain"),
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + rounding_offset).alias("copies"),
    )


def apply_sampling_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, numbering them from 1 in ``copy`` (overwritten if it already exists)."""
    copy_counts = plan.select(
        col("doc_id").alias("planned_id"), "version", "copies"
    ).filter(col("copies") > 0)
    keyed_docs = docs.select(
        struct("*").alias("row"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_version"),
    )
    join_condition = col("doc_id").eqNullSafe(col("planned_id")) & (
        col("text_version") == col("version")
    )
    copies = keyed_docs.join(copy_counts, join_condition).select(
        "row", explode(sequence(lit(1), "copies")).alias("copy")
    )
    return copies.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )


def fit_sampling_rates(
    posteriors_df: DataFrame,
    weights: Sequence[float],
    token_budget: float | None,
    max_rate: float,
    tolerance: float,
) -> DataFrame:
    """Fit a ``rate`` column from ``rows``, ``n_tokens`` and ``posteriors``. Only per-domain sums are collected."""
    tokens = col("rows") * col("n_tokens")
    posteriors = [col("posteriors")[domain] for domain in range(len(weights))]

    def sum_expected_tokens(df: DataFrame, probs: Sequence[Column]) -> Sequence[float]:
        return df.agg(
            *(zeroifnull(F.sum(col("rate") * tokens * prob)) for prob in probs)
        ).first()

    corpus_size, *domain_sizes = sum_expected_tokens(
        posteriors_df.withColumn("rate", lit(1.0)), [lit(1), *posteriors]
    )
    budget = corpus_size if token_budget is None else token_budget
    active_weight = (
        math.fsum(weight for weight, size in zip(weights, domain_sizes) if size) or 1
    )
    target_totals = [budget * weight / active_weight for weight in weights]
    initial_rate = min(budget / corpus_size if corpus_size else 1.0, max_rate)
    df, rate, totals = (
        posteriors_df,
        lit(float(initial_rate)),
        [initial_rate * size for size in domain_sizes],
    )
    steps, max_change = 0, math.inf
    while max_change > tolerance * budget:
        errors = [
            (total - target) / size if size else 0.0
            for total, target, size in zip(totals, target_totals, domain_sizes)
        ]
        gradient = sum(
            posterior * error for posterior, error in zip(posteriors, errors)
        )
        rate = least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))
        steps += 1
        if steps % _STEPS_PER_TABLE == 0:
            previous_df, df, rate = (
                df,
                materialize(df.withColumn("rate", rate)),
                col("rate"),
            )
            if previous_df is not posteriors_df:
                release(previous_df)
        previous_totals, totals = totals, sum_expected_tokens(
            df.withColumn("rate", rate), posteriors
        )
        max_change = max(
            abs(current - previous)
            for current, previous in zip(totals, previous_totals)
        )
    return df.withColumn("rate", rate)
