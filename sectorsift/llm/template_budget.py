"""Static checks that reject templates that could use too much memory or time.

The size of each value and the cost of each statement are bounded relative to the turn being
rendered. The result therefore depends only on the template, and conversations are never truncated.
"""

from collections.abc import Mapping
from typing import Any

from sectorsift.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Branch,
    Conditional,
    Constant,
    Expression,
    Generation,
    Loop,
    Print,
    Statement,
    TemplateError,
    Variable,
    as_text,
)

_MAX_COST = 2**20
_ITERATION_COST = 256
_MAX_DEPTH = 64


def check_budget(tree: Block, constants: Mapping[str, Any]) -> None:
    """Raise a ``TemplateError`` if a template exceeds the nesting depth or cost limit."""
    _estimate_cost(
        tree, {name: 1 + len(as_text(value)) for name, value in constants.items()}, 0
    )


def _estimate_cost(
    node: Block | Statement | Expression, sizes: dict[str, int], depth: int
) -> int:
    def sum_costs(
        *children: Block | Statement | Expression, scope: dict[str, int] = sizes
    ) -> int:
        return 1 + sum(_estimate_cost(child, scope, depth + 1) for child in children)

    if depth > _MAX_DEPTH:
        raise TemplateError("The template is nested too deeply")
    match node:
        case Constant(value):
            cost = 1 + len(as_text(value))
        case Variable(name):
            cost = sizes.get(name, _ITERATION_COST)
        case Assign(name, value):
            cost = sum_costs(value)
            sizes[name] = max(cost, sizes.get(name, 0))
        case Loop(name, items, body):
            size = sum_costs(items)
            n_iterations = 1 if items == Variable("messages") and depth == 1 else size
            cost = n_iterations * sum_costs(body, scope=sizes | {name: size})
        case Branch(test, then, otherwise) | Conditional(test, then, otherwise):
            cost = sum_costs(test, then, otherwise)
        case Print(value):
            cost = sum_costs(value)
        case Apply(_, children) | Generation(children) | (tuple() as children):
            cost = sum_costs(*children)
    if cost > _MAX_COST:
        raise TemplateError("The template could build too much text")
    return cost
