"""A small, sandboxed template language, compiled to Python closures.

``{{ expression }}`` writes a value, ``{% for x in list %}``, ``{% if test %}``,
``{% elif test %}`` and ``{% else %}`` control the flow, and everything inside
``{% generation %}`` ... ``{% endgeneration %}`` is recorded as text that a model
is trained to produce.  Expressions know names, constants, ``a.b`` and ``a['b']``
(both look up keys only), ``+``, comparisons, ``in``, ``and``, ``or``, ``not``,
``x if test else y`` and filters (``value | name``, which take all before them in).  There are no calls and no
access to Python attributes.  Constant expressions are computed at compile time,
and branches that can't be taken are dropped.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
               ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """The template is malformed or uses something outside the language."""


@dataclass
class Output:
    """Text written so far, its length, and the spans inside generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    value: Any

    def __call__(self, scope: Mapping[str, Any]) -> Any:
        return self.value


Expression = Callable[[Mapping[str, Any]], Any]
Statement = Callable[[dict[str, Any], Output], None]


def _lookup(value: Any, key: Any) -> Any:
    if isinstance(value, (Mapping, list, tuple)):
        return value[key]
    raise TemplateError(f"only mappings and lists can be looked into, not {type(value).__name__}")


def _expression(source: str, filters: Mapping[str, Callable[[Any], Any]]) -> Expression:
    try:
        tree = ast.parse(source.strip(), mode="eval").body
    except SyntaxError as e:
        raise TemplateError(f"bad expression {source.strip()!r}") from e

    def folded(function: Callable[..., Any], *parts: Expression) -> Expression:
        if all(isinstance(p, Constant) for p in parts):
            return Constant(function(*(p.value for p in parts)))
        return lambda scope: function(*(p(scope) for p in parts))

    def build(node: ast.AST) -> Expression:
        match node:
            case ast.Constant(value=value):
                return Constant(value)
            case ast.Name(id=name):
                return lambda scope: scope[name]
            case ast.Attribute(value=value, attr=key):
                return folded(lambda v: _lookup(v, key), build(value))
            case ast.Subscript(value=value, slice=key):
                return folded(_lookup, build(value), build(key))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
                return folded(filters[name], build(left))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return folded(operator.add, build(left), build(right))
            case ast.UnaryOp(op=ast.Not(), operand=value):
                return folded(operator.not_, build(value))
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARISONS:
                return folded(COMPARISONS[type(op)], build(left), build(right))
            case ast.BoolOp(op=op, values=values):
                *rest, result = map(build, values)
                for value in reversed(rest):
                    result = choice(value, result, value) if isinstance(op, ast.And) else choice(value, value, result)
                return result
            case ast.IfExp(test=test, body=body, orelse=other):
                return choice(build(test), build(body), build(other))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    def choice(test: Expression, yes: Expression, no: Expression) -> Expression:
        if isinstance(test, Constant):
            return yes if test.value else no
        return lambda scope: yes(scope) if test(scope) else no(scope)

    return build(tree)


def _write(value: Expression) -> Statement:
    if isinstance(value, Constant):
        text = str(value.value)
        return lambda scope, out: out.write(text)
    return lambda scope, out: out.write(str(value(scope)))


def _sequence(body: list[tuple[str, Any]]) -> Statement:
    """Run statements in order; neighbouring constant texts become one."""
    merged: list[tuple[str, Any]] = []
    for kind, item in body:
        if kind == "text" and merged and merged[-1][0] == "text":
            merged[-1] = ("text", merged[-1][1] + item)
        else:
            merged.append((kind, item))
    steps = [_write(Constant(item)) if kind == "text" else item for kind, item in merged]

    def run(scope: dict[str, Any], out: Output) -> None:
        for step in steps:
            step(scope, out)

    return steps[0] if len(steps) == 1 else run


def _loop(name: str, items: Expression, body: Statement) -> Statement:
    def run(scope: dict[str, Any], out: Output) -> None:
        for item in items(scope):
            body({**scope, name: item}, out)

    return run


def _generation(body: Statement) -> Statement:
    def run(scope: dict[str, Any], out: Output) -> None:
        start = out.length
        body(scope, out)
        out.spans.append((start, out.length))

    return run


def _branches(branches: list[tuple[Expression, Statement]]) -> Statement:
    def run(scope: dict[str, Any], out: Output) -> None:
        for test, body in branches:
            if test(scope):
                return body(scope, out)

    return run


def compile_template(source: str, filters: Mapping[str, Callable[[Any], Any]] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's variables that returns the text and the
    spans (start, end) of its generation blocks, in code points."""
    filters = filters or {}
    tokens: list[tuple[str, str]] = []
    at = 0
    for tag in TAG.finditer(source):
        tokens += [("text", source[at:tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    tokens = [t for t in [*tokens, ("text", source[at:]), ("tag", "end")] if t != ("text", "")]
    place = iter(tokens)

    def block(*ends: str) -> tuple[Statement, str]:
        """Statements up to one of the tags ``ends``, and that tag."""
        body: list[tuple[str, Any]] = []
        for kind, token in place:
            word = token.split(None, 1)[0] if kind == "tag" and token else ""
            if kind == "text":
                body.append((kind, token))
            elif kind == "value":
                value = _expression(token, filters)
                body.append(("text", str(value.value)) if isinstance(value, Constant) else ("run", _write(value)))
            elif word in ends:
                return _sequence(body), token
            elif found := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", token, re.DOTALL):
                body.append(("run", _loop(found[1], _expression(found[2], filters), block("endfor")[0])))
            elif token == "generation":
                body.append(("run", _generation(block("endgeneration")[0])))
            elif word == "if":
                branches, test = [], token[2:]
                while test:
                    inner, end = block("elif", "else", "endif")
                    branches.append((_expression(test, filters), inner))
                    test = {"else": "True", "endif": ""}.get(end, end[4:])
                possible = [b for b in branches if not (isinstance(b[0], Constant) and not b[0].value)]
                body.append(("run", possible[0][1] if possible and isinstance(possible[0][0], Constant) else _branches(possible)))
            else:
                raise TemplateError(f"unexpected tag {token!r}")
        raise TemplateError(f"missing tag {' or '.join(ends)}")

    program, _ = block("end")
    if next(place, None):
        raise TemplateError("text after the end")

    def render(**scope: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        program(scope, out)
        return "".join(out.parts), out.spans

    return render
