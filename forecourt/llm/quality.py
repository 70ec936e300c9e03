"""Heuristic quality rules: a table of thresholds compiled into one column expression."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from forecourt.llm.words import WORD_PATTERN, split_words, text_or_empty


class QualityRule(NamedTuple):
    """A threshold rule that a text passes if ``low <= count / per <= high``.

    ``count`` and ``per`` are keys of ``METRICS``. If ``per`` is ``None``, the bounds apply to the raw count. A bound
    of ``None`` is not enforced. A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None
    low: float | None
    high: float | None


METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words inside a three-word window that occurs more than once",
    "n_stop_words": "words that are stop words when lower-cased",
    "n_letter_words": "words that have a letter",
    "n_capitals": "upper-case letters",
    "n_lines": "lines that have a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}

RULES = (
    QualityRule("too_short", "n_words", None, 50, None),
    QualityRule("odd_word_length", "word_chars", "n_words", 3, 12),
    QualityRule("many_symbols", "n_symbols", "n_words", None, 0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_words", 0.04, None),
    QualityRule("few_letters", "n_letter_words", "n_words", 0.7, None),
    QualityRule("shouting", "n_capitals", "word_chars", None, 0.4),
    QualityRule("repeated_words", "n_repeat_words", "n_words", None, 0.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
    QualityRule("bullet_list", "n_bullet_lines", "n_lines", None, 0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", None, 0.3),
)

# Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have in is it not of on or that the this to was were which with
    au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich sie und von zu
    al como con de del el en es la las lo los más no para pero por que se su un una y
    """.split())

_WINDOW_WORDS = 3


def quality_report(
    docs: DataFrame,
    rules: Iterable[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all ``METRICS``, the ``failed_rules`` names and a ``kept`` flag for each row.

    Rows are evaluated independently, with no shuffle or Python UDF, so duplicate rows and null ids are preserved
    and empty input gives empty output. Null text is treated as empty, with all metrics zero. Bounds are inclusive.
    Texts are never truncated, and ``n`` words take ``O(n log n)`` time. Other columns are ignored.
    """
    result = compile_rules(text_or_empty(), rules, stop_words)
    return docs.select("doc_id", inline(array(result)))


def apply_quality_filter(
    docs: DataFrame,
    rules: Iterable[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``quality_report`` flags as ``kept``, unchanged."""
    return docs.filter(compile_rules(text_or_empty(), rules, stop_words)["kept"])


def compile_rules(
    text: Column,
    rules: Iterable[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Build a struct column containing the text's ``METRICS``, ``failed_rules`` and ``kept``."""
    rules = [QualityRule(*rule) for rule in rules]
    if (
        unknown := {
            name for rule in rules for name in (rule.count, rule.per or rule.count)
        }
        - METRICS.keys()
    ):
        raise ValueError(f"Unknown counts in quality rules: {sorted(unknown)}")

    def evaluate_rules(metrics: Column) -> Column:
        violations = array(
            *(when(_violates_rule(rule, metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = array_compact(violations)
        fields = (metrics[name].alias(name) for name in METRICS)
        return struct(
            *fields,
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(split_words(text).alias("words"), lines.alias("lines"))
    return _evaluate_once(
        _evaluate_once(
            tokenized,
            lambda doc: _compute_metrics(text, doc["words"], doc["lines"], stop_words),
        ),
        evaluate_rules,
    )


def _violates_rule(rule: QualityRule, metrics: Column) -> Column:
    value = (
        try_divide(metrics[rule.count], metrics[rule.per])
        if rule.per
        else metrics[rule.count]
    )
    return (value < lit(rule.low)) | (value > lit(rule.high))


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > _WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_letter_words": regexp_count(text, lit(r"\p{L}[^\x20\x09-\x0D]*")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$"))
        ),
    }
    return struct(*(metrics[name].cast("bigint").alias(name) for name in METRICS))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting the n-grams so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, _WINDOW_WORDS), " ").alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                get(ngrams, index - 1)["text"], get(ngrams, index + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    ngrams = sort_array(
        transform(sequence(lit(1), size(words) - _WINDOW_WORDS + 1), build_ngram)
    )
    return _evaluate_once(
        _evaluate_once(ngrams, find_duplicate_starts), count_covered_words
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark otherwise recomputes it per element in array lambdas."""
    return transform(array(value), lambda x: func(x))[0]
