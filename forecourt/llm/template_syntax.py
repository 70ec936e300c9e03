"""Parse chat templates, written in a small subset of Jinja, into abstract syntax trees.

Literal text is emitted unchanged. ``{{ value }}`` prints an expression, ``{# ... #}`` is a comment, and a ``-`` just
inside a tag strips whitespace on that side. Supported statements are ``for``, ``if`` with ``elif`` and ``else``,
``set`` and ``generation``. Expressions support literals, lists, variables, field access, ``| filters``, ``%``, ``+``,
``-``, ``~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``. Function calls are not supported.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


class Node(NamedTuple):
    """An AST node. ``kind`` is the statement or expression type; ``label`` is its constant, name or operator."""

    kind: str
    label: object = None
    children: tuple[Node, ...] = ()


_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY = rf"""((?:{_STRING}|[^'"])*?)"""
_TAG = re.compile(
    rf"(?:\s*\{{\{{-|\{{\{{){_TAG_BODY}(?:-\}}\}}\s*|\}}\}})|(?:\s*\{{%-|\{{%){_TAG_BODY}(?:-%\}}\s*|%\}})|\{{#.*?#\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators from lowest to highest precedence; unary ``not`` binds between ``and`` and the comparisons.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)
_COMPARISON_LEVEL = 2


def parse_template(source: str) -> Node:
    segments, offset = deque(), 0
    for tag in _TAG.finditer(source):
        segments.append(_text_node(source[offset : tag.start()]))
        if tag[1] is not None:
            segments.append(_TagParser(f"print {tag[1]}"))
        elif tag[2] is not None:
            segments.append(_TagParser(tag[2]))
        offset = tag.end()
    segments.extend([_text_node(source[offset:]), _TagParser("end")])
    tree = _block(segments, "end")[0]
    if segments:
        raise TemplateError("Unexpected 'end'.")
    return tree


def _text_node(text: str) -> Node:
    if re.search(r"\{[{%#]", text):
        raise TemplateError(f"A tag is not closed in {text!r}.")
    return Node("print", children=(Node("constant", text),))


def _block(segments: deque, *end_keywords: str) -> tuple[Node, _TagParser]:
    """Parse statements until one of ``end_keywords``, and return the block and its closing tag."""
    statements = []
    while (
        isinstance(segment := segments.popleft(), Node)
        or segment.keyword not in end_keywords
    ):
        statements.append(
            segment
            if isinstance(segment, Node)
            else _parse_statement(segment, segments)
        )
    return Node("block", children=tuple(statements)), segment


def _parse_statement(tag: _TagParser, segments: deque) -> Node:
    match tag.keyword:
        case "print":
            return Node("print", children=(tag.rest(),))
        case "set":
            return Node("set", tag.name_before("="), (tag.rest(),))
        case "for":
            return Node(
                "for",
                tag.name_before("in"),
                (tag.rest(), _block(segments, "endfor")[0]),
            )
        case "generation":
            return Node("generation", children=(_block(segments, "endgeneration")[0],))
        case "if":
            return _parse_if(tag, segments)
    raise TemplateError(f"Unexpected {tag.keyword!r}.")


def _parse_if(tag: _TagParser, segments: deque) -> Node:
    condition, (body, end_tag) = tag.rest(), _block(segments, "elif", "else", "endif")
    if end_tag.keyword == "elif":
        return Node("if", children=(condition, body, _parse_if(end_tag, segments)))
    else_body = (
        _block(segments, "endif")[0] if end_tag.keyword == "else" else Node("block")
    )
    return Node("if", children=(condition, body, else_body))


class _TagParser:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, source: str) -> None:
        self._source = source
        self._tokens = deque(_TOKEN.findall(source))
        self.keyword = self._next()

    def name_before(self, separator: str) -> str:
        name = self._name()
        self._expect(separator)
        return name

    def rest(self) -> Node:
        expr = self._value()
        if self._tokens:
            raise self._error(f"Unexpected {self._tokens[0]!r}")
        return expr

    def _value(self) -> Node:
        expr = self._binary(0)
        if not self._accept("if"):
            return expr
        condition = self._binary(0)
        return Node(
            "if",
            children=(
                condition,
                expr,
                self._value() if self._accept("else") else Node("constant", ""),
            ),
        )

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed(self._atom())
        if level == _COMPARISON_LEVEL and self._accept("not"):
            return Node("apply", "not", (self._binary(level),))
        expr = self._binary(level + 1)
        while operator := self._accept(*_PRECEDENCE_LEVELS[level]):
            if operator == "not":
                operator = f"not {self._expect('in')}"
            expr = Node("apply", operator, (expr, self._binary(level + 1)))
        return expr

    def _suffixed(self, expr: Node) -> Node:
        while suffix := self._accept(".", "[", "|"):
            if suffix == "|":
                expr = Node(
                    "apply",
                    f"|{self._name()}",
                    (expr, *(self._list(")") if self._accept("(") else ())),
                )
            else:
                keys = (
                    self._list("]")
                    if suffix == "["
                    else (Node("constant", self._name()),)
                )
                expr = Node("apply", "field", (expr, *keys))
        return expr

    def _atom(self) -> Node:
        if self._accept("("):
            expr = self._value()
            self._expect(")")
            return expr
        if self._accept("["):
            return Node("apply", "list", self._list("]"))
        token = self._next()
        if token.lower() in _LITERALS:
            return Node("constant", _LITERALS[token.lower()])
        if token.isidentifier():
            return Node("name", token)
        try:
            return Node("constant", ast.literal_eval(token.replace("\n", r"\n")))
        except (SyntaxError, ValueError):
            raise self._error(f"Unexpected {token!r}") from None

    def _list(self, closing_token: str) -> tuple[Node, ...]:
        items = []
        while not self._accept(closing_token):
            if items:
                self._expect(",")
            items.append(self._value())
        return tuple(items)

    def _name(self) -> str:
        if not (token := self._next()).isidentifier():
            raise self._error(f"Unexpected {token!r}")
        return token

    def _next(self) -> str:
        if not self._tokens:
            raise self._error("Something is missing")
        return self._tokens.popleft()

    def _accept(self, *tokens: str) -> str | None:
        return self._next() if self._tokens and self._tokens[0] in tokens else None

    def _expect(self, token: str) -> str:
        if not self._accept(token):
            raise self._error(f"Expected {token!r}")
        return token

    def _error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self._source.strip()!r}.")
