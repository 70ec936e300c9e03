"""Extract fields from HTML pages.

Spark's XPath functions only accept well-formed XML, so parsing runs in Python on Arrow batches.
Instead of building a DOM tree, a single pass records where the selected elements start and end.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import count
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column

from forecourt.functions.documents import parse_each

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+"""
# Splitting on this pattern yields alternating text and tags; comments, scripts, styles and declarations yield None.
_TOKEN = re.compile(
    rf"""<(?:(?!(?:script|style)[\s/>])(?-i:(/?[a-zA-Z]{_TAG_BODY})>)
        |!--.*?(?:-->|\Z)
        |script(?=[\s/>]){_TAG_BODY}.*?(?:</script\s*>|\Z)
        |style(?=[\s/>]){_TAG_BODY}.*?(?:</style\s*>|\Z)
        |/?[a-z].*
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/)\Z""", re.ASCII
)
# HTML elements that never have an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Most tags repeat on every card, so each is parsed once and cached.
_MAX_CACHED_TAGS = 5000


@dataclass(frozen=True, eq=False)
class ElementSelector:
    """Matches a start tag by name, a subset of its classes, and an attribute value or prefix."""

    tag: str | None = None
    classes: tuple[str, ...] = ()
    equals: tuple[str, str] | None = None
    starts_with: tuple[str, str] | None = None

    @property
    def clue(self) -> str:
        """A prefilter substring found in every matching tag, unless the tag uses character references."""
        return max(
            [
                *self.classes,
                *(pair[1] for pair in (self.equals, self.starts_with) if pair),
                "",
            ],
            key=len,
        )

    def matches(self, tag: str, attributes: dict[str, str]) -> bool:
        return (
            self.tag in (None, tag)
            and (not self.equals or attributes.get(self.equals[0]) == self.equals[1])
            and (
                not self.starts_with
                or attributes.get(self.starts_with[0], "").startswith(
                    self.starts_with[1]
                )
            )
            and (
                not self.classes
                or set(self.classes).issubset(attributes.get("class", "").split())
            )
        )


@dataclass(frozen=True)
class Field:
    """Specifies the value to extract from elements that match a selector.

    The value is the element's text, its ``attribute``, or a struct of nested ``fields``.
    ``pick`` selects which matches to return. ``inside`` restricts matches to descendants of any
    matching container, or of the first one if ``first_container`` is set.
    """

    element: ElementSelector
    attribute: str | None = None
    fields: Mapping[str, Field] | None = None
    pick: Literal["first", "last", "all"] = "first"
    inside: ElementSelector | None = None
    first_container: bool = False


def extract_fields(html: Column, fields: Mapping[str, Field]) -> Column:
    """Extract a page's fields into a struct. Parsing is best-effort for null, truncated and malformed pages."""
    tag_cache = _TagCache(
        {selector: selector.clue for selector in _iter_selectors(fields)}
    )

    def parse_page(markup: str | None) -> dict:
        if len(tag_cache) > _MAX_CACHED_TAGS:
            tag_cache.clear()
        page = _ParsedPage(markup or "", tag_cache)
        return dict(zip(fields, *page.read(fields, [[0, len(page.tokens), None]])))

    return parse_each(html, parse_page, _struct_type(fields))


def _struct_type(fields: Mapping[str, Field]) -> pa.StructType:
    dtypes = {
        name: _struct_type(field.fields) if field.fields else pa.string()
        for name, field in fields.items()
    }
    return pa.struct(
        {
            name: pa.list_(dtype) if fields[name].pick == "all" else dtype
            for name, dtype in dtypes.items()
        }
    )


def _iter_selectors(fields: Mapping[str, Field]) -> Iterator[ElementSelector]:
    for field in fields.values():
        yield from filter(None, (field.element, field.inside))
        yield from _iter_selectors(field.fields or {})


class _TagCache(dict):
    """Caches ``(name, is_opening, is_closing, attributes, matching selectors)``, keyed by raw tag text."""

    def __init__(self, prefilters: Mapping[ElementSelector, str]) -> None:
        self.clues = prefilters

    def __missing__(self, tag: str | None) -> tuple:
        if tag is None:
            return None, False, False, None, ()
        name_match = _TAG_NAME.match(tag)
        name, is_closing, attributes = name_match[1].lower(), tag[0] == "/", None
        is_opening = not is_closing and name not in _VOID_TAGS
        has_char_refs = "&" in tag
        selectors = (
            []
            if is_closing
            else [
                sel
                for sel, substr in self.clues.items()
                if has_char_refs or substr in tag
            ]
        )
        if selectors or is_opening and tag[-1] == "/":
            attr_matches = _ATTRIBUTE.findall(tag, name_match.end())
            attributes = {
                key.lower(): double or single or unquoted
                for key, double, single, unquoted, _ in attr_matches
            }
            if has_char_refs:
                attributes = {key: unescape(value) for key, value in attributes.items()}
            is_opening = is_opening and not (attr_matches and attr_matches[-1][4])
            selectors = [sel for sel in selectors if sel.matches(name, attributes)]
        self[tag] = parsed_tag = name, is_opening, is_closing, attributes, selectors
        return parsed_tag


class _ParsedPage:
    """Holds a page's tokens and the ``[start, end, attributes]`` spans matched by each selector."""

    def __init__(self, html: str, tag_cache: _TagCache):
        self.tokens = tokens = _TOKEN.split(html)
        self.spans = spans = {selector: [] for selector in tag_cache.clues}
        open_stack, open_counts = [], {}
        parsed_tags = map(tag_cache.__getitem__, tokens[1::2])
        for index, (name, is_opening, is_closing, attributes, matched_selectors) in zip(
            count(1, 2), parsed_tags
        ):
            if is_closing:
                # An end tag implicitly closes any unclosed descendants.
                while open_counts.get(name):
                    closed_name, span = open_stack.pop()
                    open_counts[closed_name] -= 1
                    if span:
                        span[1] = index
                    if closed_name == name:
                        break
                continue
            span = None
            if matched_selectors:
                span = [index, len(tokens) if is_opening else index, attributes]
                for selector in matched_selectors:
                    spans[selector].append(span)
            if is_opening:
                open_stack.append((name, span))
                open_counts[name] = open_counts.get(name, 0) + 1
        self._starts = {
            selector: [span[0] for span in selector_spans]
            for selector, selector_spans in spans.items()
        }

    def read(self, fields: Mapping[str, Field], parents: Sequence[list]) -> list[tuple]:
        """Return a tuple of field values per parent span. Each field is extracted for all parents in one batch."""
        return (
            list(zip(*[self._column(field, parents) for field in fields.values()]))
            if parents
            else []
        )

    def _column(self, field: Field, parents: Sequence[list]) -> list:
        spans_by_parent = self._within(field.element, parents)
        if field.inside:
            container_limit = 1 if field.first_container else None
            spans_by_parent = [
                [
                    span
                    for span in spans
                    if _is_contained_in(span, containers[:container_limit])
                ]
                for spans, containers in zip(
                    spans_by_parent, self._within(field.inside, parents)
                )
            ]
        if field.pick == "all":
            return [self._values(field, spans) for spans in spans_by_parent]
        match_index = -1 if field.pick == "last" else 0
        values = iter(
            self._values(
                field, [spans[match_index] for spans in spans_by_parent if spans]
            )
        )
        return [next(values) if spans else None for spans in spans_by_parent]

    def _within(
        self, selector: ElementSelector, parents: Sequence[list]
    ) -> list[list[list]]:
        spans = self.spans[selector]
        starts = self._starts[selector]
        return [
            spans[bisect_right(starts, start) : bisect_left(starts, end)]
            for start, end, _ in parents
        ]

    def _values(self, field: Field, spans: Sequence[list]) -> list:
        if field.fields:
            return self.read(field.fields, spans)
        if field.attribute:
            return [attributes.get(field.attribute) for _, _, attributes in spans]
        tokens = self.tokens
        return [
            (
                unescape(tokens[start + 1]).strip()
                if end == start + 2
                else "".join(
                    map(
                        str.strip,
                        map(unescape, filter(None, tokens[start + 1 : end : 2])),
                    )
                )
            )
            for start, end, _ in spans
        ]


def _is_contained_in(span: list, containers: Sequence[list]) -> bool:
    for start, end, _ in containers:
        if start < span[0] < end:
            return True
    return False
