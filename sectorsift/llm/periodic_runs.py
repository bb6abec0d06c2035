"""Detect periodic runs (tandem repeats) of words, as seen in degenerate model output and spam.

Every run has a period that is the longest Lyndon word at its position, under either the symbol
order or its reverse (Bannai et al., 2017). Each position therefore has two candidates, derived from
the suffix ranks. A candidate is extended right using its text's suffix tree and left using that of
the reversed text, each in constant time. Worst-case running time is near-linear.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.llm.arrays import (
    to_list_array,
    coverage_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from sectorsift.llm.batches import Columns, with_computed_columns
from sectorsift.llm.suffix_trees import SuffixTrees
from sectorsift.llm.words import Words

_RESULT_SCHEMA = (
    "runs array<struct<start long, length long, period long>>, collapsed_text string, "
    "n_words long, n_dropped long"
)
# Sized so that a slice's suffix trees fit in the CPU cache.
_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds that a repetition must meet to count as a run.

    Attributes:
        min_words: The minimum run length, in words.
        min_periods: The minimum number of full periods in a run.
    """

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self):
        if self.min_periods < 2:
            raise ValueError(f"A run needs two periods or more, not {self.min_periods}")


def find_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Add each text's ``runs``, its ``collapsed_text``, ``n_words`` and ``n_dropped``.

    A run is a maximal periodic sequence of words, reported with its smallest ``period``. Runs use
    zero-based word offsets, are sorted by start and then period, and may overlap. Collapsing drops
    every word after a run's first period, along with its trailing whitespace. Words are compared
    by exact match.

    Rows are processed independently without a shuffle, so ids may be null or duplicated, and empty
    input gives an empty result. Null and blank texts have no runs and are left unchanged. Long
    texts are not truncated and need about 400 bytes of memory per word.
    """

    def find_runs_in_batch(texts: pa.Array) -> Columns:
        words = Words(texts)
        starts, lengths, periods = _runs(words, config)
        local_starts = starts - words.offsets[words.owners[starts]]
        runs = pa.record_batch(
            {"start": local_starts, "length": lengths, "period": periods}
        )
        drop_mask = coverage_mask(starts + periods, starts + lengths, len(words))
        return {
            "runs": to_list_array(
                runs.to_struct_array(), starts.searchsorted(words.offsets)
            ),
            "collapsed_text": pc.if_else(
                texts.is_valid(), words.without(drop_mask), None
            ),
            "n_words": words.counts,
            "n_dropped": segment_sums(drop_mask, words.offsets),
        }

    return with_computed_columns(
        docs, F.col("text"), find_runs_in_batch, _RESULT_SCHEMA, _SLICE_BYTES
    )


def _runs(
    words: Words, config: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, length and period of every run, sorted by start and then period."""
    word_ids = words.strings.dictionary_encode().indices.to_numpy()
    symbols = np.insert(word_ids + 1, words.offsets[1:], 0)
    offsets = lengths_to_offsets(words.counts + 1)
    trees = SuffixTrees(symbols, offsets)

    roots = np.tile(np.arange(len(symbols)), 2)
    text_ids = np.tile(lengths_to_parent_indices(words.counts + 1), 2)
    ends = np.concatenate([_lyndon_ends(trees.ranks), _lyndon_ends(-trees.ranks)])
    roots, ends, text_ids = _filter_arrays(
        ends < offsets[text_ids + 1], roots, ends, text_ids
    )
    periods = ends - roots
    right_ext = trees.common_length(roots, ends)
    # Report each run only at its first Lyndon root, where the left extension is under one period.
    min_left_ext = (
        np.maximum(config.min_words, config.min_periods * periods) - periods - right_ext
    )
    candidates = _filter_arrays(
        min_left_ext < periods, roots, text_ids, periods, right_ext, min_left_ext
    )
    roots, text_ids, periods, right_ext, min_left_ext = candidates

    left_ext = _common_suffix_lengths(
        symbols, offsets, text_ids, roots, roots + periods
    )
    starts = roots - left_ext - text_ids
    lengths = left_ext + periods + right_ext
    runs = _filter_arrays(
        (min_left_ext <= left_ext) & (left_ext < periods), starts, lengths, periods
    )
    return _filter_arrays(np.lexsort([runs[2], runs[0]]), *runs)


def _filter_arrays(indexer: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(column[indexer] for column in columns)


def _lyndon_ends(ranks: np.ndarray) -> np.ndarray:
    """Return the end of the longest Lyndon word at each position, i.e. the next smaller suffix."""
    padded_ranks = [*ranks.tolist(), -math.inf]
    ends = [0] * len(ranks)
    for start in reversed(range(len(ranks))):
        rank, end = padded_ranks[start], start + 1
        while padded_ranks[end] > rank:
            end = ends[end]
        ends[start] = end
    return np.array(ends, np.int64)


def _common_suffix_lengths(
    symbols: np.ndarray,
    offsets: np.ndarray,
    text_ids: np.ndarray,
    left_ends: np.ndarray,
    right_ends: np.ndarray,
) -> np.ndarray:
    """Return the longest common suffix length before each position pair, using reversed texts."""
    if not len(text_ids):
        return np.zeros(0, np.int64)
    unique_ids, inverse = np.unique(text_ids, return_inverse=True)
    lengths = np.diff(offsets)[unique_ids]
    terminators = offsets[unique_ids + 1] - 1
    # Each text is reversed from its last word, so it ends with the previous text's terminator.
    reversed_symbols = symbols[-concat_ranges(1 - terminators, lengths)]
    reversed_offsets = lengths_to_offsets(lengths)
    bases = (reversed_offsets[:-1] + terminators)[inverse]
    return SuffixTrees(reversed_symbols, reversed_offsets).common_length(
        bases - left_ends, bases - right_ends
    )
