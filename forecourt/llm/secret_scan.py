"""Find and redact credentials in texts.

The trigram index is partitioned by document, as in a search engine: each task indexes the segments it reads and
runs every rule's query locally. This bounds posting lists by the segment size and avoids shuffling any text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, concat_ws, transform, when
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.trigrams import TrigramIndex, derive_query
from forecourt.llm.words import iter_segments, text_or_empty


class SecretRule(NamedTuple):
    """A rule that flags capture ``group`` of ``pattern`` as a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer ([\w.~+/-]+=*)", group=1, min_length=32),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", group=1, min_length=3),
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:[^-]|-(?!----))*+-----END \1-----",
    ),
)

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_secrets(
    docs: DataFrame,
    rules: Iterable[SecretRule] = RULES,
    full_match_kinds: Collection[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``: the ``kind``, ``start`` and ``end`` of each detected secret.

    Each rule's matches are leftmost and non-overlapping, but matches from different rules may overlap. Offsets are
    in code points with exclusive ends, and findings are sorted by start, then by rule order. Patterns are compiled
    with ``re.ASCII``; a pattern with no required trigram is run on every text. For kinds in ``full_match_kinds``,
    a finding spans the whole match, such as a key-value pair, instead of just the secret.

    Rows are scanned independently and in full, so duplicate rows and null ids are preserved and empty input gives
    empty output. Null or empty text has no findings. Other columns are ignored.
    """
    scanner = _Scanner(rules, full_match_kinds)

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [findings for _, findings in scanner.scan(texts)], _FINDINGS_TYPE
        )

    return docs.select("doc_id", scan_udf(text_or_empty()).alias("findings"))


def redact_secrets(
    docs: DataFrame,
    rules: Iterable[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with ``placeholder``; overlapping secrets share one placeholder.

    All rows and columns are preserved, and null text stays null.
    """
    scanner = _Scanner(rules)

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact(text, findings, placeholder)
                for text, findings in scanner.scan(texts)
            ],
            texts.type,
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), redact_udf(text_or_empty()))
    )


def format_findings(findings: Column) -> Column:
    """Format findings as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
        ",",
    )


class _Scanner:
    def __init__(
        self, rules: Iterable[SecretRule], full_match_kinds: Collection[str] = ()
    ) -> None:
        rules = [SecretRule(*rule) for rule in rules]
        self._in_full = frozenset(full_match_kinds)
        self._rules = [
            (rule, re.compile(rule.pattern, re.ASCII), derive_query(rule.pattern))
            for rule in rules
        ]
        self._trigrams = set().union(*(query.trigrams() for _, _, query in self._rules))

    def scan(self, column: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
        """Yield ``(text, findings)`` for each text in the column."""
        for segment in iter_segments([pa.record_batch({"text": column})]):
            index, texts = (
                TrigramIndex(segment["text"], self._trigrams),
                segment["text"].to_pylist(),
            )
            findings_by_row = [[] for _ in texts]
            for rule, pattern, query in self._rules:
                for row in index.candidates(query).tolist():
                    findings_by_row[row] += [
                        (
                            rule.kind,
                            *match.span(
                                0 if rule.kind in self._in_full else rule.group
                            ),
                        )
                        for match in pattern.finditer(texts[row])
                        if len(match[rule.group] or "") >= rule.min_length
                    ]
            yield from zip(
                texts,
                (
                    sorted(findings, key=lambda finding: finding[1])
                    for findings in findings_by_row
                ),
            )


def _redact(text: str, findings: list[tuple], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in findings:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
