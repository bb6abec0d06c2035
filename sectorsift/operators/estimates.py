"""One-pass estimates that guide the choice of vocabulary size, caps and minimum word count."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.functions.arrow import code_points, slice_batches
from sectorsift.functions.ngrams import (
    MAX_NGRAM_LENGTH,
    MIN_NGRAM_LENGTH,
    prepare_ngram_text,
)
from sectorsift.functions.text import terms, word_count

PERCENTILES = (5, 25, 50, 75, 95, 99)

# A sketch of 2^15 registers has a standard error of 0.6%.
_SKETCH_BITS = 15

# Sentinel: the largest 21-bit value, which is not a valid Unicode code point.
_END_OF_TEXT = 2**21 - 1


def estimate_vocabulary_sizes(df: DataFrame, group_col: str) -> DataFrame:
    """Estimate distinct term and text counts per ``group_col``, plus an overall ``all`` row.

    The overall row merges the groups' HyperLogLog sketches, so the texts are read once.
    """
    text = F.col("text")
    is_first = F.coalesce("place", F.lit(0)) == 0
    hashed = df.select(
        group_col, text, F.when(text.isNotNull(), F.xxhash64(text)).alias("hash")
    )
    exploded = hashed.select(
        group_col, "hash", F.posexplode_outer(terms(text)).alias("place", "term")
    )
    sketches = exploded.groupBy(group_col).agg(
        F.count_if(is_first).alias("n_rows"),
        F.hll_sketch_agg("term", _SKETCH_BITS).alias("terms"),
        F.hll_sketch_agg(F.when(is_first, F.col("hash")), _SKETCH_BITS).alias("texts"),
    )
    default_total = df.sparkSession.range(1).select(
        F.lit("all").alias(group_col), F.lit(0).alias("n_rows")
    )
    return (
        sketches.withColumn(group_col, F.explode(F.array(group_col, F.lit("all"))))
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("terms")).alias("n_terms"),
            F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("n_texts"),
        )
    )


def estimate_length_quantiles(
    df: DataFrame, group_col: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each group's word count at each percentile ``pct``, within 0.01% rank error."""
    length = F.coalesce(word_count(F.col("text")), F.lit(0))
    quantiles = F.percentile_approx(length, [pct / 100 for pct in percentiles], 10_000)
    summary = df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"), quantiles.alias("lengths")
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "lengths"))
    exploded = summary.select(
        group_col, "n_rows", by_percentile.alias("pct", "n_words")
    )
    return exploded.select(group_col, "pct", "n_rows", "n_words")


def find_frequent_ngrams(
    df: DataFrame, min_support: float = 0.05, error: float = 0.01
) -> DataFrame:
    """Find all character n-grams in at least ``min_support`` of the rows, with their ``doc_count``.

    Uses lossy counting. Each batch emits only the n-grams found in more than ``error`` of its
    rows, so the long tail is never shuffled. Totals are undercounted by at most ``error`` of all
    rows, and no n-gram with support below ``min_support - error`` is returned.
    """
    sources = df.select(
        prepare_ngram_text(F.coalesce("text", F.lit(""))).alias("source")
    )
    batch_counts = sources.mapInArrow(
        partial(_count_frequent_ngrams, error=error), "gram string, n long"
    )
    totals = batch_counts.groupBy("gram").agg(F.sum("n").alias("doc_count"))
    return totals.where(
        F.col("doc_count") >= round((min_support - error) * df.count(), 6)
    )


def _count_frequent_ngrams(
    batches: Iterator[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """Count n-grams of increasing length per batch, pruning infrequent prefixes at each step."""
    for batch in slice_batches(batches):
        sources = batch["source"].to_pylist()
        joined = "".join(source + " " for source in sources)
        char_codes = code_points(joined).astype(np.int64)
        lengths = np.array([len(source) + 1 for source in sources])
        char_codes[lengths.cumsum() - 1] = _END_OF_TEXT
        doc_ids = np.repeat(np.arange(len(sources), dtype=np.int32), lengths)
        offsets = np.arange(len(char_codes), dtype=np.int32)
        ngram_ids = 0
        for size in range(1, MAX_NGRAM_LENGTH + 1):
            ngram_ids, unique_keys = pd.factorize(
                ngram_ids << 21 | char_codes[size - 1 :].take(offsets)
            )
            pairs = np.sort(ngram_ids << 32 | doc_ids)
            doc_counts = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] >> 32)
            is_frequent = (doc_counts > error * len(sources)) & (
                unique_keys & _END_OF_TEXT != _END_OF_TEXT
            )
            if size >= MIN_NGRAM_LENGTH:
                ngram_offsets = np.empty(len(unique_keys), np.int32)
                ngram_offsets[ngram_ids] = offsets
                ngrams = [
                    joined[start : start + size]
                    for start in ngram_offsets[is_frequent].tolist()
                ]
                columns = {
                    "gram": pa.array(ngrams, pa.string()),
                    "n": doc_counts[is_frequent],
                }
                yield pa.record_batch(columns)
            should_extend = is_frequent.take(ngram_ids)
            offsets = offsets[should_extend]
            ngram_ids = ngram_ids[should_extend]
            doc_ids = doc_ids[should_extend]
