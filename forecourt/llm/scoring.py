"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Two n-gram models share the same order, smoothing and vocabulary: a target model trained on the target documents
and a background model trained on the whole corpus. Background counts are scaled down to the target's size so that
both are smoothed equally. Neither model is pruned or collected: each document block gets only the counts it needs.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forecourt.llm.counting import DocumentBlocks
from forecourt.llm.words import (
    RaggedArray,
    combine,
    select_id_and_text,
    mix64,
    hash_whitespace_tokens,
)

_UNKNOWN, _START, _END, _ANY_TOKEN = mix64(np.arange(1, 5, dtype=np.uint64))
_TARGET, _BACKGROUND = 0, 1
# Interpolation weight of the corpus unigram frequencies in both models, which keeps every probability above zero.
_FLOOR_FRACTION = 0.1
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "in_target": pa.bool_(),
        "n_words": pa.int64(),
        "n_unknown": pa.int64(),
        "target_loss": pa.float64(),
        "background_loss": pa.float64(),
        "score": pa.float64(),
    }
)


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior: float = 2000.0,
) -> DataFrame:
    """Score each document's similarity to the documents in ``target_ids``; a lower ``score`` is more similar.

    Returns ``doc_id``, ``in_target``, ``n_words``, ``n_unknown``, both models' losses in bits per token, and
    ``score`` (mean target loss minus background loss) for each row. Text is tokenized on ASCII whitespace and an
    end token is appended. The shared vocabulary contains the words that occur at least ``min_count`` times in the
    target; all others map to a single unknown token. Each order is smoothed with ``prior`` pseudo-counts from the
    next lower order. Scoring is leave-one-out: a document's own n-grams are subtracted from both models, so target
    membership does not bias its score.

    Null or blank text gets null losses and a null score. Rows with a null id are dropped, and duplicate rows are
    each counted and returned. Null, duplicate or unmatched target ids have no effect; with an empty target, every
    word is unknown. Texts are never truncated, empty input gives empty output, and other columns are ignored.
    """
    if min(order, min_count, prior) <= 0:
        raise ValueError("order, min_count and prior must be positive.")
    # Shuffle the target ids into their documents' blocks as marker rows to avoid joining against the texts.
    markers = target_ids.select(
        col("doc_id").cast("bigint"), lit(""), lit(True)
    ).distinct()
    rows = select_id_and_text(docs).withColumn("marker", lit(False)).union(markers)
    blocks = DocumentBlocks(rows.filter(col("doc_id").isNotNull()))

    def build_ngrams(block: pa.Table, word_totals: np.ndarray) -> _Ngrams:
        return _Ngrams(
            _TokenizedBlock(block),
            word_totals.reshape(-1, 2)[:, _TARGET] >= min_count,
            order,
        )

    def score_block(
        block: pa.Table, word_totals: np.ndarray, ngram_totals: np.ndarray
    ) -> pa.Table:
        return build_ngrams(block, word_totals).scores(
            ngram_totals.reshape(-1, 2), prior
        )

    word_counts = blocks.totals(lambda block: _TokenizedBlock(block).word_counts())
    ngram_counts = blocks.totals(
        lambda block, word_totals: build_ngrams(block, word_totals).counts(),
        word_counts,
    )
    return blocks.apply(score_block, _SCORES_SCHEMA, word_counts, ngram_counts)


class _TokenizedBlock:
    """A block's documents, with words encoded as indices into the block's sorted ``lexicon``."""

    def __init__(self, block: pa.Table) -> None:
        documents = block.filter(pc.invert(block["marker"]))
        self.ids = documents["doc_id"].to_numpy()
        self.in_target = np.isin(
            self.ids, block["doc_id"].filter(block["marker"]).to_numpy()
        )
        words = hash_whitespace_tokens(documents["text"])
        self.lexicon, codes = np.unique(words.values, return_inverse=True)
        self.words = RaggedArray(codes, words.offsets)

    def word_counts(self) -> tuple[np.ndarray, np.ndarray]:
        in_target = np.repeat(self.in_target, self.words.sizes())
        return self.lexicon, _tally(self.words.values, in_target, len(self.lexicon))


class _Ngrams:
    """The n-grams of every order ending at each token of a block, encoded as indices into the sorted ``_keys``."""

    def __init__(
        self, texts: _TokenizedBlock, in_vocabulary: np.ndarray, order: int
    ) -> None:
        self._texts = texts
        words = np.where(in_vocabulary, texts.lexicon, _UNKNOWN)[texts.words.values]
        self._tokens = RaggedArray.of_sizes(
            np.insert(words, texts.words.offsets[1:], _END), texts.words.sizes() + 1
        )
        self._owners, self._firsts = self._tokens.owners(), self._tokens.offsets[:-1]
        hashes = [self._tokens.values]
        for context_length in range(1, order):
            hashes.append(
                mix64(
                    combine(
                        self._previous(hashes[-1], _START + context_length), hashes[0]
                    )
                )
            )
        self._keys, codes = np.unique(
            np.concatenate([*hashes, [_ANY_TOKEN]]), return_inverse=True
        )
        self._codes = np.split(codes[:-1].astype(np.int32), order)
        self._any_token = codes[-1]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        in_target = self._texts.in_target[self._owners]
        counts = sum(_tally(codes, in_target, len(self._keys)) for codes in self._codes)
        counts[self._any_token] = in_target.sum(), len(in_target)
        return self._keys, counts

    def scores(self, totals: np.ndarray, prior: float) -> pa.Table:
        texts = self._texts
        n_words = self._texts.words.sizes()
        in_doc_counts = [self._own_counts(codes) for codes in self._codes]
        target_size, corpus_size = totals[self._any_token]
        corpus_probs = totals[self._codes[0], _BACKGROUND] / corpus_size
        scaled_prior = prior * corpus_size / max(target_size, 1)
        target_losses = self._losses(
            totals[:, _TARGET], in_doc_counts, texts.in_target, corpus_probs, prior
        )
        background_losses = self._losses(
            totals[:, _BACKGROUND],
            in_doc_counts,
            np.ones_like(texts.in_target),
            corpus_probs,
            scaled_prior,
        )
        n_unknown = np.add.reduceat(
            self._tokens.values == _UNKNOWN, self._firsts, dtype=np.int64
        )
        mean_losses = [
            pa.array(
                np.add.reduceat(losses, self._firsts) / (n_words + 1), mask=n_words == 0
            )
            for losses in (
                target_losses,
                background_losses,
                target_losses - background_losses,
            )
        ]
        return pa.table(
            [texts.ids, texts.in_target, n_words, n_unknown, *mean_losses],
            schema=_SCORES_SCHEMA,
        )

    def _losses(
        self,
        totals: np.ndarray,
        in_doc_counts: list[np.ndarray],
        in_model: np.ndarray,
        corpus_probs: np.ndarray,
        prior: float,
    ) -> np.ndarray:
        """Return each token's loss in bits under one model, leaving out its document's counts where ``in_model``."""
        adjusted_counts = [
            totals[codes] - counts * in_model[self._owners]
            for codes, counts in zip(self._codes, in_doc_counts)
        ]
        n_tokens = (totals[self._any_token] - self._tokens.sizes() * in_model)[
            self._owners
        ]
        frequency = np.divide(
            adjusted_counts[0], n_tokens, out=corpus_probs.copy(), where=n_tokens > 0
        )
        probability = (1 - _FLOOR_FRACTION) * frequency + _FLOOR_FRACTION * corpus_probs
        n_docs = adjusted_counts[0][self._tokens.offsets[1:] - 1]
        for lower_order, higher_order in pairwise(adjusted_counts):
            probability = (higher_order + prior * probability) / (
                self._previous(lower_order, n_docs) + prior
            )
        return -np.log2(probability)

    def _own_counts(self, codes: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(
            self._owners << 32 | codes, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[inverse]

    def _previous(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._firsts] = fill_value
        return shifted


def _tally(codes: np.ndarray, in_target: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(codes[in_target], minlength=size),
            np.bincount(codes, minlength=size),
        ]
    )
