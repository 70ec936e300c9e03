"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from forecourt.llm.secret_scan import RULES, SecretRule, redact_secrets, scan_secrets
from forecourt.llm.trigrams import MATCH_ALL, TrigramIndex, derive_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
)
from tests.support.compare import assert_same_rows

EXAMPLES = {
    "assign": 'API_KEY" : "made.up.value',
    "access": "AKIA" + "MADEUP" * 2,
    "hex": "0f" * 16,
    "github": "ghp_" + "Zz" * 18,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "Zz" * 8,
    "google": "AIza" + "Z" * 35,
    "jwt": ".".join(["eyJ" + "Z" * 9] * 3),
    "bearer": "Bearer " + "Z" * 32,
    "url_password": "https://nobody:madeup@host.example/",
    "private_key": "-----BEGIN {0}-----\nmade up\n-----END {0}-----".format(
        "TEST PRIVATE KEY"
    ),
}

PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "abc",
            "Bca",
            "é",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            r"\w",
            r"\b",
            "^",
            "(?=ab)",
            "(?!cab)",
        ]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}?"])).map(
            lambda pair: "(?:%s)%s" % pair
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=8,
)


def full_scan(text, rules=RULES, in_full=()):
    groups = [0 if rule.kind in in_full else rule.group for rule in rules]
    findings = [
        (
            match.start(groups[rule_index]),
            rule_index,
            rule.kind,
            match.end(groups[rule_index]),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def get_finding_spans(row):
    return [
        (finding["kind"], finding["start"], finding["end"])
        for finding in row["findings"]
    ]


@settings(deadline=None, max_examples=400)
@given(
    PATTERNS,
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "c", "abc", "Bca", "ABC", "é", " "]), max_size=5
        ).map("".join)
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    query = derive_query(pattern)
    candidates = TrigramIndex(
        pa.array(texts, pa.string()), query.trigrams()
    ).candidates(query)
    assert {
        row for row, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= set(candidates.tolist())


@pytest.mark.parametrize(
    ("pattern", "rows"),
    [
        ("AKIA[A-Z]+", [0]),
        ("api_?key", [2, 3]),
        ("(akia|_key).*aki", [0]),
        ("[0-9a-f]{32,}", [0, 1, 2, 3]),
        ("akia|x", [0, 1, 2, 3]),
    ],
)
def test_index_prunes_candidates_only_when_trigrams_are_required(pattern, rows):
    query = derive_query(pattern)
    index = TrigramIndex(
        pa.array(["an akia", "aki", "APIKEY", "api_key"]), query.trigrams()
    )
    assert index.candidates(query).tolist() == rows


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if derive_query(rule.pattern) == MATCH_ALL] == [
        "hex"
    ]


def test_findings_match_full_scan(spark):
    rng = Random(7)
    fragments = [
        *EXAMPLES.values(),
        "token=",
        "secret: short ",
        " ",
        " ",
        "😀",
        "\n",
        "abc",
    ]
    texts = [
        *EXAMPLES.values(),
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 300_000)} {EXAMPLES['access']}",
    ]
    texts += ["".join(rng.choices(fragments, k=6)) for _ in range(200)]
    result = scan_secrets(create_documents_df(spark, enumerate(texts)))
    rows_by_id = collect_by_id(result)
    assert [
        get_finding_spans(rows_by_id[doc_id]) for doc_id in range(len(texts))
    ] == list(map(full_scan, texts))
    assert [[kind for kind, _, _ in full_scan(text)] for text in EXAMPLES.values()] == [
        [rule.kind] for rule in RULES
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_offsets_use_code_points_and_matches_below_min_length_consume_input(spark):
    cases = {
        f"é😀 token='{'ab' * 16}'": [("assign", 10, 42), ("hex", 10, 42)],
        "token=token: abcdefghij": [],
        "passwd=1234567 passwd=12345678": [("assign", 22, 30)],
        f"AKIA{'Z' * 11} {'a' * 31} toKen=12345678": [],
    }
    rows_by_id = collect_by_id(
        scan_secrets(create_documents_df(spark, enumerate(cases)))
    )
    assert [
        get_finding_spans(rows_by_id[doc_id]) for doc_id in range(len(cases))
    ] == list(cases.values())


def test_redaction_masks_secrets_and_preserves_rows_and_columns(spark):
    texts = {
        f'é token = "{"ab" * 20}" and {EXAMPLES["access"]}.': 'é token = "[REDACTED]" and [REDACTED].',
        EXAMPLES["url_password"]: "https://nobody:[REDACTED]@host.example/",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    ids = [1, None, *[2] * len(EDGE_CASE_TEXTS)]
    assert_same_rows(
        redact_secrets(create_documents_df(spark, [*zip(ids, texts)] * 2)),
        create_documents_df(spark, [*zip(ids, texts.values())] * 2),
    )
    assert (
        scan_secrets(
            create_documents_df(spark, []), [SecretRule("digits", r"\d+")]
        ).count()
        == 0
    )
