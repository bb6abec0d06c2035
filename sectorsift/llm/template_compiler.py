"""Chat template compiler: folds constants, then compiles the syntax tree to nested closures."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from sectorsift.llm.template_budget import check_budget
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
    parse,
)


@dataclass(frozen=True)
class Messages:
    """A chunk of consecutive turns, plus the conversation metadata available to a template.

    Attributes:
        turns: The messages to render, each with a ``role`` and a ``content``.
        before: The number of turns before this chunk.
        total: The number of turns in the full conversation.
        first: The conversation's first message.
    """

    turns: Sequence[dict[str, str]]
    before: int
    total: int
    first: dict[str, str]

    def __len__(self) -> int:
        return self.total

    def __getitem__(self, index: Any) -> dict[str, str]:
        if index != 0:
            raise TemplateError(
                "Outside the loop over messages, only messages[0] can be read"
            )
        return self.first


@dataclass
class Output:
    """Rendered text, with the start and end offsets of its generation blocks in code points."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Scope = dict[str, Any]
Step = Callable[[Scope, Output], None]


def compile_template(
    source: str, constants: Mapping[str, Any]
) -> Callable[[Messages], Output]:
    """Return a function that renders a conversation, or any chunk of consecutive turns.

    A template must have exactly one top-level loop over ``messages``. Content before the loop is
    emitted with the first turn, and content after it with the last. Assignments inside a loop are
    scoped to one iteration, so separately rendered chunks concatenate to the full output.
    Undefined variables evaluate to ``none``.
    """
    check_budget(parsed := parse(source), constants)
    tree = fold_constants(parsed, dict(constants))
    loop_indices = [
        i
        for i, statement in enumerate(tree)
        if isinstance(statement, Loop) and statement.items == Variable("messages")
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "A chat template needs exactly one top-level loop over messages"
        )
    i = loop_indices[0]
    prologue = _block(tree[:i])
    turn_loop = _compile_loop(tree[i])
    epilogue = _block(tree[i + 1 :])

    def render(messages: Messages) -> Output:
        scope = {**constants, "messages": messages}
        output = Output()
        prologue(scope, Output() if messages.before else output)
        turn_loop(scope, output, messages.turns, messages.before, messages.total)
        if messages.before + len(messages.turns) == messages.total:
            epilogue(scope, output)
        return output

    return render


def fold_constants(block: Block, constants: Scope) -> Block:
    """Evaluate expressions that depend only on ``constants``, which assignments update in place."""
    folded: list[Statement] = []
    for statement in (new for old in block for new in _fold_statement(old, constants)):
        match folded[-1:], statement:
            case _, Print(Constant("" | None)):
                pass
            case [Print(Constant(left))], Print(Constant(right)):
                folded[-1] = Print(Constant(as_text(left) + as_text(right)))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(statement: Statement, constants: Scope) -> Block:
    match statement:
        case Print(value):
            return (Print(_fold_expression(value, constants)),)
        case Generation(body):
            return (Generation(fold_constants(body, constants)),)
        case Assign(name, value):
            value = _fold_expression(value, constants)
            constants.pop(name, None)
            if isinstance(value, Constant):
                constants[name] = value.value
            return (Assign(name, value),)
        case Loop(name, items, body):
            loop_scope = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            return (
                Loop(
                    name,
                    _fold_expression(items, constants),
                    fold_constants(body, loop_scope),
                ),
            )
        case Branch(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, constants)
            else_scope = dict(constants)
            branch = Branch(
                test,
                fold_constants(then, constants),
                fold_constants(otherwise, else_scope),
            )
            for name in [
                k
                for k in constants
                if k not in else_scope or else_scope[k] is not constants[k]
            ]:
                del constants[name]
            return (branch,)


def _fold_expression(expression: Expression, constants: Scope) -> Expression:
    match expression:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, arguments):
            folded = Apply(
                function, tuple(_fold_expression(arg, constants) for arg in arguments)
            )
            if all(isinstance(arg, Constant) for arg in folded.arguments):
                return Constant(_compile_expression(folded)({}))
            return folded
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Conditional(
                test,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
    return expression


def _compile_expression(expression: Expression) -> Callable[[Scope], Any]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return lambda scope: scope.get(name)
        case Conditional(test, then, otherwise):
            test_fn = _compile_expression(test)
            then_fn = _compile_expression(then)
            else_fn = _compile_expression(otherwise)
            return lambda scope: then_fn(scope) if test_fn(scope) else else_fn(scope)
        case Apply(function, arguments):
            operands = [_compile_expression(arg) for arg in arguments]

            def apply(scope: Scope) -> Any:
                try:
                    return function(*[operand(scope) for operand in operands])
                except (ArithmeticError, LookupError, TypeError) as error:
                    raise TemplateError(f"An expression failed: {error}") from error

            return apply


def _block(block: Block) -> Step:
    steps = [_step(statement) for statement in block]

    def run(scope: Scope, output: Output) -> None:
        for step in steps:
            step(scope, output)

    return run


def _step(statement: Statement) -> Step:
    match statement:
        case Print(expression):
            evaluate = _compile_expression(expression)

            def step(scope: Scope, output: Output) -> None:
                output.pieces.append(as_text(evaluate(scope)))
                output.length += len(output.pieces[-1])

        case Assign(name, expression):
            evaluate = _compile_expression(expression)

            def step(scope: Scope, output: Output) -> None:
                scope[name] = evaluate(scope)

        case Branch(test, then, otherwise):
            test_fn = _compile_expression(test)
            then_fn = _block(then)
            else_fn = _block(otherwise)

            def step(scope: Scope, output: Output) -> None:
                (then_fn if test_fn(scope) else else_fn)(scope, output)

        case Generation(body):
            run_body = _block(body)

            def step(scope: Scope, output: Output) -> None:
                start = output.length
                n_prior_spans = len(output.spans)
                run_body(scope, output)
                output.spans[n_prior_spans:] = [(start, output.length)]

        case Loop(_, expression, _):
            evaluate, run_loop = _compile_expression(expression), _compile_loop(
                statement
            )

            def step(scope: Scope, output: Output) -> None:
                if not isinstance(items := evaluate(scope), tuple):
                    raise TemplateError("An inner loop can only run over a list")
                run_loop(scope, output, items, 0, len(items))

    return step


def _compile_loop(loop: Loop) -> Callable[[Scope, Output, Sequence, int, int], None]:
    """Compile a loop to a function that can run on a slice of its items."""
    run_body = _block(loop.body)

    def run(
        scope: Scope, output: Output, items: Sequence, offset: int, total: int
    ) -> None:
        for i, item in enumerate(items, offset):
            loop_context = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i + 1 == total,
            }
            run_body({**scope, loop.name: item, "loop": loop_context}, output)

    return run
