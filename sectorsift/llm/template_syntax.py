"""Syntax tree and parser for chat templates, a small, sandboxed, Jinja-like language.

``{{ value }}`` prints, ``{# ... #}`` is a comment, and ``{% ... %}`` contains ``for``, ``if``,
``elif``, ``else``, ``set`` or ``generation``. A dash inside a delimiter strips the whitespace on
that side. Every operator and filter is one of the pure functions listed here, and ``a.b`` only
looks up a key, so a template can only access the values passed to it.
"""

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Print:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class Branch:
    test: "Expression"
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class Loop:
    name: str
    items: "Expression"
    body: "Block"


@dataclass(frozen=True)
class Generation:
    """A block whose output the model is trained to generate."""

    body: "Block"


Expression = Constant | Variable | Apply | Conditional
Statement = Print | Assign | Branch | Loop | Generation
Block = tuple[Statement, ...]


def as_text(value: Any) -> str:
    """Convert a value to text, rendering ``none`` as an empty string."""
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    return container.get(key) if isinstance(container, dict) else container[key]


_FILTERS = {
    "capitalize": lambda value: as_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "lower": lambda value: as_text(value).lower(),
    "trim": lambda value: as_text(value).strip(),
    "upper": lambda value: as_text(value).upper(),
}
# Binary operators, from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, items: item in items,
    },
    {"~": lambda left, right: as_text(left) + as_text(right)},
    {"+": operator.add, "-": operator.sub},
    {"%": lambda left, right: operator.index(left) % right},
)
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
_CODE = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(r"(\{#.*?#\}|\{\{" + _CODE + r"\}\}|\{%" + _CODE + r"%\})", re.DOTALL)


def parse(source: str) -> Block:
    """Return the syntax tree of a template."""
    try:
        return _Parser(_tokenise(source)).block(until=(None,))
    except RecursionError:
        raise TemplateError("The template is nested too deeply") from None


def _tokenise(source: str) -> list[str | Constant]:
    """Return the delimiters and tokens of all tags, and the text between them as constants."""
    segments = ["", *_TAG.split(source), ""]
    tokens = []
    for prev_tag, text, tag in zip(segments[::2], segments[1::2], segments[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        tokens.append(Constant(text.rstrip() if tag[2:3] == "-" else text))
        if tag[:2] in ("{{", "{%"):
            code = tag[2:-2].removeprefix("-").removesuffix("-")
            tokens += [tag[:2], *_TOKEN.findall(code), tag[-2:]]
    return tokens


class _Parser:
    def __init__(self, tokens: list[str | Constant]):
        self._tokens = [None, None, *reversed(tokens)]

    def block(self, until: tuple[str | None, ...]) -> Block:
        """Parse statements up to a closing keyword in ``until``; ``None`` means end of input."""
        statements = []
        while True:
            if isinstance(self._tokens[-1], Constant):
                statements.append(Print(self._tokens.pop()))
            elif self._accept("{{"):
                statements.append(Print(self._expression()))
                self._expect("}}")
            else:
                self._accept("{%")
                if self._tokens[-1] in until:
                    return tuple(statements)
                statements.append(self._statement(until))

    def _statement(self, end_tokens: tuple[str | None, ...]) -> Statement:
        match self._tokens.pop():
            case "if":
                return self._branch()
            case "for":
                name = self._name()
                self._expect("in")
                return Loop(name, self._expression(), self._body("endfor"))
            case "generation":
                return Generation(self._body("endgeneration"))
            case "set":
                name = self._name()
                self._expect("=")
                value = self._expression()
                self._expect("%}")
                return Assign(name, value)
            case None:
                raise TemplateError(f"The template ends before {end_tokens[-1]}")
            case keyword:
                raise TemplateError(f"Unexpected statement {keyword!r}")

    def _body(self, end_token: str) -> Block:
        self._expect("%}")
        body = self.block((end_token,))
        self._expect(end_token, "%}")
        return body

    def _branch(self) -> Branch:
        test = self._expression()
        self._expect("%}")
        then = self.block(("elif", "else", "endif"))
        if self._accept("elif"):
            return Branch(test, then, (self._branch(),))
        if self._accept("else"):
            return Branch(test, then, self._body("endif"))
        self._expect("endif", "%}")
        return Branch(test, then, ())

    def _expression(self) -> Expression:
        value = self._disjunction()
        if not self._accept("if"):
            return value
        test = self._disjunction()
        return Conditional(
            test, value, self._expression() if self._accept("else") else Constant(None)
        )

    def _disjunction(self) -> Expression:
        left = self._conjunction()
        return (
            Conditional(left, left, self._disjunction()) if self._accept("or") else left
        )

    def _conjunction(self) -> Expression:
        left = self._negation()
        return (
            Conditional(left, self._conjunction(), left)
            if self._accept("and")
            else left
        )

    def _negation(self) -> Expression:
        return (
            Apply(operator.not_, (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_OPERATORS):
            return self._postfix()
        value = self._binary(level + 1)
        while self._tokens[-1] in _OPERATORS[level]:
            function = _OPERATORS[level][self._tokens.pop()]
            value = Apply(function, (value, self._binary(level + 1)))
        return value

    def _postfix(self) -> Expression:
        value = self._atom()
        while True:
            if self._accept("."):
                value = Apply(_get_item, (value, Constant(self._name())))
            elif self._accept("["):
                value = Apply(_get_item, (value, self._expression()))
                self._expect("]")
            elif self._accept("|"):
                if (name := self._name()) not in _FILTERS:
                    raise TemplateError(f"Unknown filter {name!r}")
                arguments = self._sequence(")") if self._accept("(") else ()
                value = Apply(_FILTERS[name], (value, *arguments))
            else:
                return value

    def _atom(self) -> Expression:
        token = self._tokens[-1] or " "
        if self._accept("("):
            value = self._expression()
            self._expect(")")
            return value
        if self._accept("["):
            return Apply(lambda *items: items, self._sequence("]"))
        if self._accept("-"):
            return Apply(operator.neg, (self._postfix(),))
        if token[0] in "'\"":
            escaped = self._tokens.pop()[1:-1]
            return Constant(
                re.sub(r"(?s)\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), escaped)
            )
        if token.isdecimal():
            return Constant(int(self._tokens.pop()))
        name = self._name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Variable(name)

    def _sequence(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self._accept(end_token):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name(self) -> str:
        token = self._tokens.pop()
        if not (isinstance(token, str) and token.isidentifier()) or token.startswith(
            "_"
        ):
            raise TemplateError(f"Expected a public name, not {token!r}")
        return token

    def _accept(self, token: str) -> bool:
        return self._tokens[-1] == token and bool(self._tokens.pop())

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise TemplateError(f"Expected {token!r}, not {self._tokens[-1]!r}")
