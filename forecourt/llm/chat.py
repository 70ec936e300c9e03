"""Render conversations as training text with a loss mask, and parse rendered text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.templates import ChatTemplate, unescape
from forecourt.llm.words import text_or_empty
from forecourt.operators.grouping import count_before, with_running_aggregates
from forecourt.operators.joins import lookup_join

TAGGED_TEMPLATE_SOURCE = r"""
{%- for message in messages -%}
    {{ turn_start ~ message.role | escape ~ text_start }}
    {%- if message.role == "assistant" -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ turn_end ~ "\n" }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ "assistant" ~ text_start }}{% endif -%}
"""
TAGS = {"turn_start": "<turn>", "text_start": "<text>", "turn_end": "</turn>"}
TURNS_PER_PART = 1024

_TAGGED_TURN = re.compile(
    "{turn_start}(.*?){text_start}(.*?){turn_end}\n".format(**TAGS), re.DOTALL
)
_ROWS_PER_BATCH = 256
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def tagged_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build a template of newline-terminated ``<turn>role<text>content</turn>`` turns, with loss on assistant text only."""
    return ChatTemplate(
        TAGGED_TEMPLATE_SOURCE,
        TAGS | {"add_generation_prompt": add_generation_prompt},
        list(TAGS.values()),
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a chat template (default: ``tagged_template``).

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans`` (end-exclusive code point offsets into ``text``).
    Each conversation is split into parts of at most ``part_turns`` turns, one row per part. Parts are numbered
    from 0 and rendered by separate tasks; concatenating them reproduces the full conversation text exactly.

    Turns are ordered by ``turn`` with nulls last, breaking ties by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and text is never truncated. Rows with a null
    ``conv_id`` are dropped and extra columns are ignored. Empty input produces empty output.
    """
    template = template or tagged_template()
    messages_df = turns_df.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("content"),
    )
    sort_cols = ["unnumbered", "turn", "role", "content"]
    turn_counts_df = messages_df.groupBy("conv_id").agg(count("*").alias("total"))
    joined_df = lookup_join(
        messages_df, turn_counts_df.where(col("total") > part_turns), ["conv_id"]
    )
    long_chats_df = with_running_aggregates(
        joined_df.where(col("total").isNotNull()),
        ["conv_id"],
        sort_cols,
        before=count_before(),
    )
    indexed_df = (
        joined_df.where(col("total").isNull())
        .withColumn("before", lit(0))
        .unionByName(long_chats_df)
    )
    parts_df = indexed_df.groupBy(
        "conv_id", floor(col("before") / part_turns).alias("part"), "total"
    ).agg(sort_array(collect_list(struct(*sort_cols))).alias("messages"))

    def render_part(row: dict) -> dict:
        text, spans = template.render(
            row["messages"], row["part"] * part_turns, row["total"]
        )
        return row | {"text": text, "loss_spans": spans}

    return parts_df.mapInArrow(
        lambda batches: _to_record_batches(
            map(render_part, _rows(batches)), _PARTS_SCHEMA
        ),
        from_arrow_schema(_PARTS_SCHEMA),
    )


def parse_tagged(text: str) -> list[tuple[str, str]]:
    """Parse text rendered by ``tagged_template`` into one ``(role, content)`` pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TAGGED_TURN.findall(text)
    ]


def digest_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse tagged conversations and compute checksums and counts for validating each against its source.

    ``turns_sha256`` hashes the newline-terminated role and content of all ``n_turns`` turns. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans, and ``formatted_chars`` is the total rendered length.
    Hashing is sequential, so a conversation's parts stream through one task, with only a few in memory at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _digest_conversation(*group)
                for group in groupby(_rows(batches), itemgetter("conv_id"))
            ),
            _DIGESTS_SCHEMA,
        )

    sorted_df = (
        formatted_df.select(*_PARTS_SCHEMA.names)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return sorted_df.mapInArrow(digest_partition, from_arrow_schema(_DIGESTS_SCHEMA))


def _digest_conversation(conv_id: int, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = parse_tagged(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGESTS_SCHEMA.names, values))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
