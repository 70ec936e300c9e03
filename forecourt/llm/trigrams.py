"""Prefilter regular expression searches with an inverted trigram index (based on Cox, 2012).

Trigrams are three bytes of UTF-8 text with A-Z lowercased, so one index supports patterns regardless of case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa

from forecourt.llm.words import sorted_unique, encode_texts

# A subpattern that can match more strings than this is treated as matching anything.
_MAX_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query: the AND of ``parts``, or their OR if ``either`` is set. Each part is a trigram or subquery."""

    parts: frozenset[bytes | TrigramQuery] = frozenset()
    either: bool = False

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                part.trigrams() if isinstance(part, TrigramQuery) else {part}
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery()


def derive_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that matches ``pattern`` under ``re.ASCII``; at worst ``MATCH_ALL``."""
    return _to_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


class TrigramIndex:
    """Posting lists for the requested trigrams over one segment of texts."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        trigrams = sorted(trigrams)
        codes = np.array([int.from_bytes(trigram) for trigram in trigrams], np.int64)
        is_prefix = np.zeros(1 << 16, np.bool_)
        is_prefix[codes >> 8] = True
        data, offsets = encode_texts(texts)
        lowercased = np.frombuffer(data.lower(), np.uint8)
        bigrams = lowercased[:-2].astype(np.uint16) << 8 | lowercased[1:-1]
        positions = np.flatnonzero(is_prefix[bigrams])
        candidate_codes = (
            bigrams[positions].astype(np.int64) << 8 | lowercased[positions + 2]
        )
        is_match = _isin_sorted(candidate_codes, codes)
        postings = sorted_unique(
            candidate_codes[is_match] << 32
            | np.searchsorted(offsets, positions[is_match], "right") - 1
        )
        self._rows = np.arange(len(texts))
        self._postings = dict(
            zip(
                trigrams,
                np.split(
                    postings & 0xFFFFFFFF, np.searchsorted(postings, codes[1:] << 32)
                ),
            )
        )

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of the rows that satisfy ``query``, in ascending order."""
        if isinstance(query, bytes):
            return self._postings[query]
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        if query.either:
            return sorted_unique(np.concatenate(posting_lists))
        return (
            reduce(lambda acc, rows: acc[_isin_sorted(acc, rows)], posting_lists)
            if posting_lists
            else self._rows
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        np.append(sorted_values, -1)[np.searchsorted(sorted_values, values)] == values
    )


# Result of analyzing a subpattern: the set of strings it can match if that is small, otherwise a query.
_MatchInfo = frozenset[bytes] | TrigramQuery
_EMPTY_MATCH = frozenset({b""})


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Build the cross product of adjacent nodes' strings, flushing it to a query whenever it cannot be extended."""
    strings, required = _EMPTY_MATCH, []
    for match_info in (_analyze_node(str(opcode), args) for opcode, args in nodes):
        if isinstance(match_info, TrigramQuery):
            required += [_to_query(strings), match_info]
            strings = _EMPTY_MATCH
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            required.append(_to_query(strings))
            strings = match_info
        else:
            strings = frozenset(
                prefix + suffix for prefix in strings for suffix in match_info
            )
    return _and_queries([*required, _to_query(strings)]) if required else strings


def _analyze_node(opcode: str, args: object) -> _MatchInfo:
    match opcode, args:
        case "LITERAL", code:
            return frozenset({chr(code).encode(errors="surrogatepass").lower()})
        case "RANGE", (low, high) if high - low < _MAX_STRINGS:
            return _analyze_alternation(
                [_analyze_node("LITERAL", code) for code in range(low, high + 1)]
            )
        case "IN", items:
            return _analyze_alternation(
                [_analyze_node(str(item_op), item_args) for item_op, item_args in items]
            )
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (*_, body):
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, body):
            return _analyze_alternation([_EMPTY_MATCH, _analyze_sequence(body)])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (min_repeats, _, body):
            return _to_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _EMPTY_MATCH
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        not any(isinstance(branch, TrigramQuery) for branch in branches)
        and sum(map(len, branches)) <= _MAX_STRINGS
    ):
        return frozenset().union(*branches)
    return _or_queries(map(_to_query, branches))


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _or_queries(
        TrigramQuery(
            frozenset(text[start : start + 3] for start in range(len(text) - 2))
        )
        for text in known
    )


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        frozenset().union(
            *({query} if query.either else query.parts for query in queries)
        )
    )


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    clauses = frozenset(queries)
    if MATCH_ALL in clauses:
        return MATCH_ALL
    return (
        TrigramQuery(clauses, either=True) if len(clauses) > 1 else next(iter(clauses))
    )
