"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

import hashlib
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from forecourt.llm.chat import (
    TAGS,
    digest_chats,
    format_chats,
    parse_tagged,
    tagged_template,
)
from forecourt.llm.tables import SCHEMAS
from forecourt.llm.template_syntax import Node, TemplateError
from forecourt.llm.templates import ChatTemplate, unescape
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import assert_same_rows, group_rows, collect_rows

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Ho 😀"},
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [*TAGS.values(), "<", "\\", "turn>", "/", "\n", "### Assistant: ", "é"]
    )
).map("".join)


def looped(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def create_conversations_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"])
    )


def expected_digests(rows):
    def sort_key(row):
        return (
            row["turn"] is None,
            row["turn"] or 0,
            row["role"] or "",
            row["text"] or "",
        )

    for (conv_id,), turns in group_rows(rows, "conv_id").items():
        turns = [
            (row["role"] or "", row["text"] or "")
            for row in sorted(turns, key=sort_key)
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        }


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (
            "{{ m['role'] | upper + ':' + m.content | trim }};",
            "USER:Hi;ASSISTANT:Ho 😀;",
        ),
        ("{{ loop.index ~ '/' ~ loop.length }}{{ ', ' if not loop.last }}", "1/2, 2/2"),
        (
            "{% if m.role == 'system' %}S{% elif loop.index0 % 2 == 0 and loop.first %}U{% else %}A{% endif %}",
            "UA",
        ),
        ("{{ m.role not in ['user', 'tool'] or none }}{{ (5 - 1 - 2) % 3 }}", "2True2"),
        (
            "{% if loop.first %}{% set size = m.content | length %}{% endif %}[{{ size }}]",
            "[4][]",
        ),
        (" a \n{{- '}}%}\\n' -}} \n b {# {{ nothing }} #}", " a}}%}\nb " * 2),
        ("{{ m | tojson if loop.last }}", '{"role": "assistant", "content": "Ho 😀"}'),
    ],
)
def test_renders_supported_template_syntax(body, text):
    assert ChatTemplate(looped(body)).render(MESSAGES) == (text, [])


def test_constant_folding_collapses_expressions_branches_and_text():
    source = (
        "<{{ bos | upper ~ (1 + 2) }}{% if off and 1 %}no{% elif bos in ['s'] or off %}>{% endif %}"
        + looped("")
    )
    template = ChatTemplate(source, {"bos": "s", "off": False})
    assert template.tree.children[:-1] == (
        Node("print", children=(Node("constant", "<S3>"),)),
    )


@pytest.mark.parametrize(
    "source",
    [
        *map(
            looped,
            [
                "{{ m.__class__ }}",
                "{{ m['_' ~ 'x'] }}",
                "{{ m.content.upper() }}",
                "{{ open }}",
                "{{ m | eval }}",
            ],
        ),
        *map(
            looped,
            [
                "{{ 'a' * 9 }}",
                "{{ '%9s' % 'a' }}",
                "{% import os %}",
                "{% if 1 %}",
                "{{ m",
                "{{ }}",
                "{{ messages }}",
            ],
        ),
        looped(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        looped("{% set bos = 1 %}"),
        looped(looped("")),
        looped("") * 2,
        "no loop",
    ],
)
def test_rejects_unsafe_or_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source, {"bos": "s"})


@settings(deadline=None)
@given(st.lists(st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_tagged_format_round_trips_adversarial_text(turns):
    text, spans = tagged_template().render(
        [{"role": role, "content": content} for role, content in turns]
    )
    assert parse_tagged(text) == turns
    assert all(text.count(tag) == len(turns) for tag in TAGS.values())
    assert [unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


def test_generation_prompt_opens_an_assistant_turn():
    assert tagged_template(True).render(MESSAGES[:1]) == (
        "<turn>user<text> Hi </turn>\n<turn>assistant<text>",
        [],
    )


def test_long_conversation_parts_concatenate_to_full_text(spark):
    body = "{{ loop.index ~ of ~ loop.length }}{% generation %}{{ m.content }}{% endgeneration %}"
    template = ChatTemplate(
        "{% set of = '/' %}[" + looped(body + "{{ ',' if not loop.last }}") + "]"
    )
    rows = [(1, turn // 3, "user", f"{turn:03d}") for turn in range(100)]
    shuffled_df = create_conversations_df(spark, Random(0).sample(rows, 100))
    parts = format_chats(shuffled_df, template, part_turns=8).orderBy("part").collect()
    expected_text, _ = template.render(
        [{"role": role, "content": text} for _, _, role, text in rows]
    )
    assert len(parts) == 13 and "".join(part.text for part in parts) == expected_text
    assert [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ] == [row[3] for row in rows]


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_edge_case_conversations_round_trip(spark, part_turns):
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "\\<turn>" * 300_000])
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, "a"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
    ]
    rows += [
        (-7, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    turns_df = create_conversations_df(spark, [*rows, (None, 0, "user", "lost")])
    digests_df = digest_chats(format_chats(turns_df, part_turns=part_turns))
    assert_same_rows(
        digests_df.drop("formatted_chars"),
        expected_digests(collect_rows(create_conversations_df(spark, rows))),
    )
    assert digest_chats(format_chats(turns_df.limit(0))).count() == 0
