"""Tokenisation and padding of text into transformer input ids and attention masks."""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.functions.arrow import slice_batches
from sectorsift.operators.lookups import lookup_join
from sectorsift.sources import filesystem
from sectorsift.workspace import materialise

MAX_SEQUENCE_LENGTH = 512


def encode_texts(
    df: DataFrame, tokenizer_file: str, max_length: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise ``text`` and replace it with an ``input_ids`` column.

    Args:
        tokenizer_file: A JSON file for the ``tokenizers`` package, which must be installed on the
            executors. It may be local or on any filesystem Spark can read. No start or end
            tokens are added, and null text is treated as empty.
        max_length: The model's maximum sequence length; longer sequences are truncated at the end.
    """
    spark = df.sparkSession
    tokenizer_json = filesystem.read_text(
        spark, filesystem.prefer_local(tokenizer_file)
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_padding()
        # Encode special tokens as plain text so that page content cannot inject them.
        tokenizer.encode_special_tokens = True
        for batch in slice_batches(batches, 2**20):
            texts = batch.fill_null("").to_pylist()
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            yield pa.array(
                [encoding.ids[:max_length] for encoding in encodings],
                pa.list_(pa.int32()),
            )

    input_ids = F.arrow_udf(encode_batches, "array<int>")("text")
    return df.withColumn("input_ids", input_ids).drop("text")


def pad_sequences(
    df: DataFrame, pad_id: int, group_col: str | None = None
) -> DataFrame:
    """Pad ``input_ids`` to the maximum length, overall or per group, and add ``attention_mask``."""
    length = F.array_size("input_ids")
    df = materialise(df)
    if group_col is None:
        df = df.withColumn("_longest", df.agg(F.max(length)).scalar())
    else:
        max_lengths_df = df.groupBy(group_col).agg(F.max(length).alias("_longest"))
        df = lookup_join(df, materialise(max_lengths_df), [group_col])
    pad_length = F.col("_longest") - length
    mask = F.concat(
        F.array_repeat(F.lit(1), length), F.array_repeat(F.lit(0), pad_length)
    )
    padded_ids = F.concat("input_ids", F.array_repeat(F.lit(pad_id), pad_length))
    return df.withColumns({"input_ids": padded_ids, "attention_mask": mask}).drop(
        "_longest"
    )
