"""Compile chat templates into closures.

Templates are sandboxed: they can read only their constants and the current message's fields, and use only the
operations listed here, so they cannot access Python objects. A template has a single top-level loop over ``messages``,
and variables set in a turn are scoped to that turn. Any range of turns can therefore be rendered independently.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from forecourt.llm.template_syntax import Node, TemplateError, parse_template


def _to_string(value: object) -> str:
    return "" if value is None else str(value)


_OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_string(left) + _to_string(right),
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "list": lambda *values: values,
    "field": operator.getitem,
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
}
_ALLOWED_FIELDS = {"role", "content", "index", "index0", "first", "last", "length"}


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the spans of its generation blocks, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    size: int = 0


_Closure = Callable[[dict, RenderBuffer], object]


class ChatTemplate:
    """A compiled template. ``tree`` is its AST after constant folding.

    ``constants`` maps names to fixed strings, integers or booleans. The ``escape`` filter doubles backslashes and
    inserts one after the first character of each of the ``control_strings``, so none appears in the escaped text.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        control_strings: Sequence[str] = (),
    ) -> None:
        constants = dict(constants or {})
        if not all(isinstance(value, str | int | None) for value in constants.values()):
            raise TemplateError(
                "Constants must be texts, whole numbers, truth values or None."
            )
        if any(len(text) < 2 or "\\" in text for text in control_strings):
            raise TemplateError(
                "A control string has at least two characters and no backslash."
            )
        first_char_patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
        )
        escape_pattern = re.compile("|".join([r"\\", *first_char_patterns]))
        self._operations = _OPERATIONS | {
            "|escape": lambda text: escape_pattern.sub(r"\g<0>\\", text)
        }

        parsed = parse_template(source)
        self._check(parsed, set(constants), constants, ())
        self.tree = self._fold(parsed, constants)
        statements = self.tree.children
        loop_indices = [i for i, node in enumerate(statements) if node.kind == "for"]
        if len(loop_indices) != 1:
            raise TemplateError("A template has exactly one loop.")
        header = statements[: loop_indices[0]]
        loop = statements[loop_indices[0]]
        footer = statements[loop_indices[0] + 1 :]
        self._variable, self._turn = loop.label, self._generate(loop.children[1])
        self._header, self._footer = (
            self._generate(Node("block", children=nodes)) for nodes in (header, footer)
        )

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        start_index: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render messages with ``role`` and ``content``, and return the text and its generation spans.

        ``messages`` is the slice at ``start_index`` of a conversation with ``total`` turns; by default, all of it.
        """
        total = len(messages) if total is None else total
        context, out = {}, RenderBuffer()
        self._header(context, RenderBuffer() if start_index else out)
        for index, message in enumerate(messages, start_index + 1):
            loop = {
                "index0": index - 1,
                "index": index,
                "first": index == 1,
                "last": index == total,
                "length": total,
            }
            turn = {"role": message["role"], "content": message["content"]}
            self._turn(context | {self._variable: turn, "loop": loop}, out)
        if start_index + len(messages) == total:
            self._footer(context, out)
        return "".join(out.pieces), out.spans

    def _check(
        self,
        node: Node,
        scope: set[str],
        constants: Mapping,
        ancestor_kinds: tuple[str, ...],
    ) -> None:
        """Validate a node against the sandbox restrictions, adding any variables it assigns to ``scope``."""
        children = node.children
        match node:
            case Node("name", name) if name not in scope:
                raise TemplateError(f"Unknown name {name!r}.")
            case Node("apply", name) if name not in self._operations and name not in (
                "and",
                "or",
            ):
                raise TemplateError(f"Unknown filter {name!r}.")
            case Node("apply", "field", (_, *keys)) if keys not in (
                [Node("constant", name)] for name in _ALLOWED_FIELDS
            ):
                raise TemplateError(f"The only fields are {sorted(_ALLOWED_FIELDS)}.")
            case Node("set" | "for", name) if name in constants:
                raise TemplateError(f"The constant {name!r} cannot be set.")
            case Node("generation") if "generation" in ancestor_kinds:
                raise TemplateError("Generation markers cannot be nested.")
            case Node("for", name, (iterable, body)):
                if ancestor_kinds != ("block",) or iterable != Node("name", "messages"):
                    raise TemplateError(
                        "A loop runs over 'messages', at the top level."
                    )
                scope, children = scope | {name, "loop"}, (body,)
        for child in children:
            self._check(child, scope, constants, (*ancestor_kinds, node.kind))
        if node.kind == "set":
            scope.add(node.label)

    def _fold(self, node: Node, constants: Mapping) -> Node:
        """Fold constant expressions, eliminate dead branches and merge adjacent literal text."""
        node = node._replace(
            children=tuple(self._fold(child, constants) for child in node.children)
        )
        match node:
            case Node("name", name) if name in constants:
                return Node("constant", constants[name])
            case Node("apply", "and" | "or" as name, (left, right)):
                branches = (right, left) if name == "and" else (left, right)
                return (
                    self._fold(Node("if", children=(left, *branches)), {})
                    if left.kind == "constant"
                    else node
                )
            case Node("apply", name, operands) if all(
                operand.kind == "constant" for operand in operands
            ):
                try:
                    return Node(
                        "constant",
                        self._operations[name](
                            *(operand.label for operand in operands)
                        ),
                    )
                except (TypeError, ArithmeticError) as error:
                    raise TemplateError(
                        f"{name!r} does not fit its operands: {error}"
                    ) from None
            case Node("if", _, (Node("constant", condition), then_branch, else_branch)):
                return then_branch if condition else else_branch
            case Node("block", _, statements):
                return Node("block", children=_merge_statements(statements))
        return node

    def _generate(self, node: Node) -> _Closure:
        child_fns = [self._generate(child) for child in node.children]
        match node.kind, node.label, child_fns:
            case "constant", value, _:
                return lambda context, out: value
            case "name", name, _:
                return lambda context, out: context.get(name)
            case "apply", "and", (left, right):
                return lambda context, out: left(context, out) and right(context, out)
            case "apply", "or", (left, right):
                return lambda context, out: left(context, out) or right(context, out)
            case "apply", name, _:
                operation = self._operations[name]
                return lambda context, out: operation(
                    *[fn(context, out) for fn in child_fns]
                )
            case "if", _, (condition, then_branch, else_branch):
                return lambda context, out: (
                    then_branch if condition(context, out) else else_branch
                )(context, out)
            case "set", name, (value,):
                return lambda context, out: context.update({name: value(context, out)})
            case "print", _, (value,):
                return lambda context, out: _write(out, _to_string(value(context, out)))
            case "generation", _, (body,):
                return lambda context, out: _render_generation_block(body, context, out)
        return lambda context, out: [fn(context, out) for fn in child_fns]


def unescape(text: str) -> str:
    """Undo the ``escape`` filter."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _merge_statements(statements: Iterable[Node]) -> tuple[Node, ...]:
    """Flatten nested blocks and merge adjacent statements that print constants."""
    merged = []
    for node in (
        inner
        for outer in statements
        for inner in (outer.children if outer.kind == "block" else [outer])
    ):
        match merged, node:
            case [*_, Node("print", _, (Node("constant", left),))], Node(
                "print", _, (Node("constant", right),)
            ):
                merged[-1] = Node(
                    "print",
                    children=(Node("constant", _to_string(left) + _to_string(right)),),
                )
            case _, Node("print", _, (Node("constant", ""),)):
                pass
            case _:
                merged.append(node)
    return tuple(merged)


def _write(out: RenderBuffer, text: str) -> None:
    out.pieces.append(text)
    out.size += len(text)


def _render_generation_block(body: _Closure, context: dict, out: RenderBuffer) -> None:
    start = out.size
    body(context, out)
    out.spans.append((start, out.size))
