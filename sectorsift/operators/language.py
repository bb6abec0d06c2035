"""Naive Bayes language detection using within-word character n-grams of length 1 to 3."""

from collections.abc import Mapping
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sectorsift.concurrency import run_concurrently
from sectorsift.functions.arrow import code_points, slice_batches
from sectorsift.operators.lookups import SideTable
from sectorsift.workspace import materialise

# Afrikaans is accepted because short Dutch pages are often mistaken for it.
DUTCH = ("nl", "af")

_NGRAM_SIZES = (1, 2, 3)
_LANGUAGES_AT_A_TIME = 32

# Scoring needs dozens of bytes per character, so it uses smaller slices than other helpers.
_SLICE_BYTES = 2**20

# Fixed-point scale for log probabilities. They are summed as integers so that summation order
# cannot break a tie between two languages.
_UNITS_PER_NAT = 2**30


def _extract_letter_ngrams(text: Column) -> Column:
    lowered = F.lower(text)
    patterns = (rf"(?=(\p{{L}}{{{size}}}))\p{{L}}" for size in _NGRAM_SIZES)
    return F.concat(
        *(F.regexp_extract_all(lowered, F.lit(pattern), 1) for pattern in patterns)
    )


class LanguageDetector:
    """Detects languages using profiles learned from a table of ``lang`` and ``text``.

    Uses Laplace smoothing: an n-gram's probability in a language is its count plus one, divided by
    the sum of the language's total count and the number of distinct n-grams in all samples.
    """

    def __init__(self, samples: DataFrame):
        self._samples = samples.dropna(subset=["lang", "text"])

    @cached_property
    def _profiles(self) -> tuple[SideTable, dict[str, int]] | None:
        """Lazily compute the n-gram counts and each language's smoothing denominator."""
        ngram = F.explode_outer(_extract_letter_ngrams(F.col("text")))
        ngrams = self._samples.select("lang", ngram.alias("gram"))
        counts = materialise(
            ngrams.groupBy("lang", "gram").agg(F.count("gram").alias("count"))
        )
        non_null_counts = counts.dropna()
        language_totals = counts.groupBy("lang").sum("count").orderBy("lang")
        table, vocab_size, totals = run_concurrently(
            counts.sparkSession,
            [
                lambda: SideTable(non_null_counts, "gram"),
                lambda: non_null_counts.select("gram").distinct().count(),
                language_totals.collect,
            ],
        )
        if vocab_size == 0:
            return None
        return table, {language: total + vocab_size for language, total in totals}

    def detect(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its most likely language, ``lang``, without a shuffle.

        Out-of-vocabulary n-grams are ignored, and ``lang`` is null if no n-grams remain. Ties
        resolve to the first language in sorted order.
        """
        if self._profiles is None:
            return texts.withColumn("lang", F.lit(None).cast("string")).drop("text")
        counts, denominators = self._profiles
        predict_fn = partial(_predict_languages, denominators=denominators)
        text = F.col("text")
        detected = counts.with_column(
            texts,
            "lang",
            predict_fn,
            StringType(),
            text,
            keys=_extract_letter_ngrams(text),
        )
        return detected.drop("text")


def _predict_languages(
    counts: pa.Table, texts: pa.Array, denominators: Mapping[str, int]
) -> pa.Array:
    slices = slice_batches([texts], _SLICE_BYTES)
    return pa.concat_arrays(
        [_score_slice(counts, text_slice, denominators) for text_slice in slices]
    )


def _score_slice(
    counts: pa.Table, texts: pa.Array, denominators: Mapping[str, int]
) -> pa.Array:
    """Predict languages, scoring the prefixes of each distinct three-character window only once."""
    lowered = [f"{text or ''} ".lower() for text in texts.to_pylist()]
    joined = "".join(lowered) + "  "
    char_codes = code_points(joined).astype(np.int64)
    window_ids, unique_windows = pd.factorize(
        char_codes[:-2] << 42 | char_codes[1:-1] << 21 | char_codes[2:]
    )
    window_offsets = np.empty(len(unique_windows), np.int64)
    window_offsets[window_ids] = np.arange(len(window_ids))

    ngrams = counts["gram"].combine_chunks().dictionary_encode()
    ngram_ids_by_size = []
    for size in _NGRAM_SIZES:
        prefixes = pa.array(
            [joined[start : start + size] for start in window_offsets.tolist()]
        )
        ngram_ids_by_size.append(
            pc.index_in(prefixes, ngrams.dictionary).fill_null(-1).to_numpy()
        )
    text_offsets = np.cumsum([0, *map(len, lowered[:-1])])

    def sum_per_text(window_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(window_values.take(window_ids), text_offsets)

    best_language = np.full(len(texts), None)
    best_score = np.full(len(texts), np.iinfo(np.int64).min)
    for batch in batched(denominators.items(), _LANGUAGES_AT_A_TIME):
        for (language, _), log_probs in zip(
            batch, _compute_log_likelihoods(counts, ngrams, dict(batch))
        ):
            score = sum_per_text(sum(log_probs[ids] for ids in ngram_ids_by_size))
            best_language[score > best_score], best_score = language, np.maximum(
                score, best_score
            )
    best_language[sum_per_text(sum(ids >= 0 for ids in ngram_ids_by_size)) == 0] = None
    return pa.array(best_language, pa.string())


def _compute_log_likelihoods(
    counts: pa.Table, ngrams: pa.DictionaryArray, denominators: Mapping[str, int]
) -> np.ndarray:
    """Return fixed-point n-gram log probabilities, with one row per language in ``denominators``.

    A trailing column of zeros represents out-of-vocabulary n-grams.
    """
    language_ids = (
        pc.index_in(counts["lang"], pa.array(list(denominators)))
        .fill_null(-1)
        .to_numpy()
    )
    in_batch = language_ids >= 0
    smoothed = np.ones((len(denominators), len(ngrams.dictionary)))
    smoothed[language_ids[in_batch], ngrams.indices.to_numpy()[in_batch]] += counts[
        "count"
    ].to_numpy()[in_batch]
    scaled_log_probs = np.rint(
        np.log(smoothed / np.c_[list(denominators.values())]) * _UNITS_PER_NAT
    )
    return np.pad(scaled_log_probs.astype(np.int64), [(0, 0), (0, 1)])
