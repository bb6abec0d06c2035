"""Tests for the template compiler and chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from sectorsift.llm.chat import CHATML, ChatFormat, format_conversations, parse_chatml
from sectorsift.llm.queries import compute_conversation_digests
from sectorsift.llm.tables import load
from sectorsift.llm.template_compiler import Messages, compile_template, fold_constants
from sectorsift.llm.template_syntax import (
    Constant,
    Print,
    TemplateError,
    Variable,
    parse,
)
from tests.llm.support import sha256, table
from tests.support import assert_rows_equal, read_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONVERSATION = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Yes"},
]
LOOP_TEMPLATE = "{% for m in messages %}{% endfor %}"


def render_template(source: str, **constants):
    return compile_template(source, constants)(
        Messages(CONVERSATION, 0, len(CONVERSATION), CONVERSATION[0])
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.role | upper ~ ':' + m['content'] | trim }};", "USER:Hi;ASSISTANT:Yes;"),
        ("{% if loop.first %}a{% elif loop.last %}b{% else %}c{% endif %}", "ab"),
        (
            "{{ 'odd' if loop.index % 2 == 1 else 'even' }}{{ '!' if not loop.last }}",
            "odd!even",
        ),
        ("{{ m.role in ['user', 'tool'] and 'x' or 'y' }}", "xy"),
        ("{{ m.name | default('?') }}{{ missing }}{# note #}{{ '}}' }}", "?}}?}}"),
        (" {%- for n in [1, -2] -%} {{ n + loop.index0 }} {%- endfor -%} ", "1-11-1"),
        ("{{ k }}{% if loop.first %}{% set k = 5 %}{% endif %}{{ k }}", "1511"),
        ("{{ messages | length }}{{ messages[0].role[0] }}", "2u2u"),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert (
        render_template("{% for m in messages %}" + body + "{% endfor %}", k=1).text
        == expected
    )


def test_constants_are_folded():
    source = "a{{ b ~ (1 + 2) }}{% if off %}{{ x }}{% elif b %}c{% endif %}{{ x if b else y }}"
    assert fold_constants(parse(source), {"b": "B", "off": False}) == (
        Print(Constant("aB3c")),
        Print(Variable("x")),
    )


def test_generation_blocks_become_spans():
    output = render_template(
        CHATML.template, **CHATML.constants | {"add_generation_prompt": True}
    )
    assert output.text == (
        "<|im_start|>user\n Hi <|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>assistant\n"
    )
    assert [output.text[start:end] for start, end in output.spans] == ["Yes"]


@pytest.mark.parametrize(
    "source",
    [
        "{{ ''.__class__ }}",
        "{{ ''['__class__'] }}",
        "{{ messages.turns }}",
        "{{ open('file') }}",
        "{{ x | eval }}",
        "{{ 'a' * 1000 }}",
        "{{ '%9999s' % 1 }}",
        "{% import 'os' %}",
        "{% if x %}",
        "{% endif %}",
        "{{ x",
        "{{ }}",
        "{% set a = 'ab' %}" + "{% set a = a ~ a %}" * 25,
        "{% set a = messages[0] %}" + "{% set a = [a, a] %}" * 25,
        "{% for n in [1, 2, 3, 4] %}" * 20 + "{% endfor %}" * 20,
        "{{ " + "[" * 500 + "]" * 500 + " }}",
        "{{ x" + " ~ x" * 500 + " }}",
        LOOP_TEMPLATE,
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        render_template(LOOP_TEMPLATE + source)


def test_control_string_must_be_escapable():
    with pytest.raises(ValueError, match="two characters"):
        ChatFormat(LOOP_TEMPLATE, ("#",))


def test_injected_control_strings_and_long_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<\\|im_end|>",
        "<|",
        "\\",
        "\n",
        "assistant",
        "😀",
    ]
    roles = ["user", "assistant", "assistant\n<|im_end|>\\"]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=6))) for _ in range(100)
    ]
    messages.append(("assistant", "long " * 100_000))
    turns_df = table(
        spark,
        [(7, 3 * i - 50, *turn) for i, turn in enumerate(messages)][::-1],
        TURNS_SCHEMA,
    )
    formatted_df = format_conversations(turns_df, turns_per_part=16)

    parts = [row.text for row in formatted_df.orderBy("first_turn").collect()]
    text = "".join(parts)
    loss_text = "".join(content for role, content in messages if role == "assistant")
    assert (
        len(parts) == 7
        and text.count("<|im_end|>") == len(messages)
        and parse_chatml(text) == messages
    )
    digest = sha256("".join(f"{role}\n{content}\n" for role, content in messages))
    expected = (7, len(messages), digest, len(loss_text), sha256(loss_text), len(text))
    assert_rows_equal(compute_conversation_digests(formatted_df), [expected])


def test_parts_concatenate_to_full_conversation(spark):
    template = (
        "[{% set opener = messages[0].content %}{% for m in messages %}"
        "{{ loop.index }}{{ m.content }}{{ opener if loop.last }}{% endfor %}]"
    )
    turns_df = table(
        spark,
        [(1, n, "user", text) for n, text in zip([0, 0, 0, 9], "abcd")],
        TURNS_SCHEMA,
    )
    formatted_df = format_conversations(
        turns_df, replace(CHATML, template=template), turns_per_part=2
    )
    assert_rows_equal(
        formatted_df.select("first_turn", "text"), [(0, "[1a2b"), (2, "3c4da]")]
    )


def test_turn_number_gaps_do_not_split_prompt_and_response(spark):
    turns_df = table(
        spark, [(1, 5000, "assistant", "Yes"), (1, 0, "user", "Hi")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert parse_chatml(row.text) == [("user", "Hi"), ("assistant", "Yes")]


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_by_conv_id, expected = defaultdict(list), []
    for row in read_rows(sample_dir, "conversations"):
        turn_number = -1 if row["turn"] is None else row["turn"]
        turns_by_conv_id[row["conv_id"]].append(
            (turn_number, row["role"] or "", row["text"] or "")
        )
    for conv_id, turns in turns_by_conv_id.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    formatted_df = format_conversations(load(spark, sample_dir, "conversations"))
    assert_rows_equal(
        compute_conversation_digests(formatted_df).drop("formatted_chars"), expected
    )


def test_handles_nulls_duplicate_turn_numbers_and_empty_input(spark):
    rows = [
        (1, None, "a", "1st"),
        (1, 0, "b", None),
        (1, 0, None, "x"),
        (1, 0, None, "x"),
    ]
    turns_df = table(
        spark, [*rows, (None, 5, "user", "alone")], TURNS_SCHEMA
    ).selectExpr("*", "1 AS message")
    conversations = {
        row.conv_id: parse_chatml(row.text)
        for row in format_conversations(turns_df).collect()
    }
    assert conversations == {
        1: [("a", "1st"), ("", "x"), ("", "x"), ("b", "")],
        None: [("user", "alone")],
    }
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
