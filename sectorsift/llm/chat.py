"""Render conversations as training text, with spans for loss masking."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorsift.llm.batches import Columns, map_slices
from sectorsift.llm.template_compiler import Messages, compile_template

_FORMATTED_SCHEMA = (
    "conv_id long, first_turn long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_CHATML_TURN = re.compile(
    r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)


@dataclass(frozen=True)
class ChatFormat:
    """A model's chat template and its settings.

    Attributes:
        template: Template source, in the syntax defined by ``template_syntax``.
        control_strings: Special tokens to escape in messages, each at least two characters long.
        constants: Values available to the template, such as ``add_generation_prompt``.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )


CHATML = ChatFormat(
    template=r"""
{%- for message in messages -%}
    {{ start ~ message.role ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ end ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt -%}
    {{ start ~ 'assistant\n' }}
{%- endif -%}
""",
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    constants={
        "start": "<|im_start|>",
        "end": "<|im_end|>",
        "add_generation_prompt": False,
    },
)


def escape(text: Column, control_strings: tuple[str, ...]) -> Column:
    """Double each backslash, then insert one after the first character of each control string."""
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    if not control_strings:
        return escaped
    control_pattern = "|".join(rf"\Q{control}\E" for control in control_strings)
    return F.regexp_replace(escaped, f"(?s)(?={control_pattern}).", r"$0\\")


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``CHATML`` into one ``(role, content)`` pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _CHATML_TURN.findall(text)
    ]


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = CHATML, turns_per_part: int = 1024
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation produces one row with its ``text`` and the ``loss_spans`` of the template's
    generation blocks, as code point offsets. Conversations longer than ``turns_per_part`` turns are
    rendered in parallel as chunks of that size, one row each. Concatenate the chunks in
    ``first_turn`` order to get the full conversation.

    Text and roles are escaped, including newlines in roles, and nulls become empty strings. Turns
    are sorted by turn number (nulls first), role and text, and are not deduplicated. Rows with a
    null ``conv_id`` form a single conversation. Long turns are never split or truncated. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    render = compile_template(chat_format.template, chat_format.constants)

    def render_batch(batch: pa.RecordBatch) -> Columns:
        rows = batch.select(["turns", "before", "total", "first"]).to_pylist()
        outputs = [render(Messages(**row)) for row in rows]
        return {
            "conv_id": batch["conv_id"],
            "first_turn": batch["before"],
            "n_turns": [len(row["turns"]) for row in rows],
            "text": [output.text for output in outputs],
            "loss_spans": [output.spans for output in outputs],
        }

    def escape_column(name: str) -> Column:
        return escape(F.coalesce(name, F.lit("")), chat_format.control_strings)

    message = F.struct(
        "turn",
        F.replace(escape_column("role"), F.lit("\n"), F.lit("\\\n")).alias("role"),
        escape_column("text").alias("content"),
    )
    messages = turns.select(F.col("conv_id").cast("long"), message.alias("message"))
    return map_slices(
        _chunk_conversations(messages, turns_per_part), render_batch, _FORMATTED_SCHEMA
    )


def _chunk_conversations(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Group messages into bounded chunks, each with its offset in the conversation."""
    bucket = F.floor(F.greatest("message.turn", F.lit(0)) / turns_per_part).alias(
        "stretch"
    )
    # Wrap the join key in a struct to make the comparison null-safe.
    bucketed = messages.select(F.struct("conv_id", bucket).alias("band"), "message")

    stats = bucketed.groupBy("band").agg(
        F.count("*").alias("size"), F.min("message").alias("first")
    )
    conv_window = Window.partitionBy("band.conv_id")
    metadata = stats.select(
        "band",
        (F.sum("size").over(conv_window.orderBy("band.stretch")) - F.col("size")).alias(
            "start"
        ),
        F.sum("size").over(conv_window).alias("total"),
        F.min("first").over(conv_window).alias("first"),
        (F.count("*").over(conv_window) == 1).alias("is_whole"),
    )

    pos = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("band").orderBy("message"))
        - 1
    )

    def build_chunks(buckets: DataFrame, key: str) -> DataFrame:
        metadata_cols = {"conv_id": "band.conv_id", "total": "total", "first": "first"}
        indexed = bucketed.join(buckets, "band").withColumn(
            "before", pos - pos % turns_per_part
        )
        chunks = indexed.groupBy(F.col(key).alias("key"), "before").agg(
            F.sort_array(F.collect_list("message")).alias("turns"),
            *(F.first(source).alias(name) for name, source in metadata_cols.items()),
        )
        return chunks.drop("key")

    # Most conversations fit in a single bucket and do not need another shuffle.
    single_bucket = metadata.filter("is_whole")
    multi_bucket = metadata.filter("NOT is_whole")
    return build_chunks(single_bucket, "band").union(
        build_chunks(multi_bucket, "band.conv_id")
    )
