"""Character n-gram extraction."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sectorsift.functions.arrow import code_points, map_arrays
from sectorsift.functions.text import collapse_whitespace

MIN_NGRAM_LENGTH = 3
MAX_NGRAM_LENGTH = 6

# Extraction uses over 100 bytes per character; this slice size keeps the work in the CPU cache.
_SLICE_BYTES = 2**15


def prepare_ngram_text(text: Column, longest: int = MAX_NGRAM_LENGTH) -> Column:
    """Normalise text for n-gram extraction; text shorter than ``longest`` becomes empty."""
    return F.when(F.length(text) < longest, "").otherwise(
        collapse_whitespace(F.lower(text))
    )


def gram_text(
    text: Column, shortest: int = MIN_NGRAM_LENGTH, longest: int = MAX_NGRAM_LENGTH
) -> Column:
    """Return a text's distinct n-grams, sorted and joined by spaces.

    N-grams span word boundaries. Spaces within an n-gram become underscores, so the result can be
    processed like any other text, with each n-gram treated as a word.
    """
    if not 1 <= shortest <= longest:
        raise ValueError(f"Not a range of gram lengths: {shortest} to {longest}")

    def extract_batch(strings: pa.Array) -> pa.Array:
        grams = _extract_ngrams(strings.fill_null(""), shortest, longest)
        return pc.if_else(strings.is_valid(), grams, None)

    return map_arrays(
        prepare_ngram_text(text, longest), extract_batch, StringType(), _SLICE_BYTES
    )


def gram_count(grams: Column) -> Column:
    """Count the n-grams in the output of ``gram_text``."""
    n_separators = F.octet_length(grams) - F.octet_length(F.replace(grams, F.lit(" ")))
    return F.when(grams == "", 0).otherwise(n_separators + 1).cast("long")


def _extract_ngrams(strings: pa.Array, shortest: int, longest: int) -> pa.Array:
    """Extract n-grams from a batch of strings without allocating an object per n-gram.

    Every n-gram is a prefix of the window of ``longest`` characters at its position. Once a
    string's windows are sorted, the prefixes that a window does not share with the previous one
    are the distinct n-grams in sorted order. Spark's array functions are several times slower.
    """
    codepoints = code_points("".join(strings.to_pylist()))
    is_used = np.bincount(codepoints) > 0
    alphabet = np.flatnonzero(is_used)
    index_dtype = np.min_scalar_type(len(strings))
    row_indices = np.repeat(
        np.arange(len(strings), dtype=index_dtype), pc.utf8_length(strings)
    )
    # Character ids start at 1; 0 pads the last windows of each string and separates the n-grams.
    starts = np.arange(len(codepoints)) + longest * row_indices.astype(np.int64)
    char_ids = np.zeros(
        len(codepoints) + longest * len(strings), np.min_scalar_type(len(alphabet))
    )
    char_ids[starts] = np.cumsum(is_used)[codepoints]
    order = np.lexsort(
        [
            *(char_ids[starts + offset] for offset in reversed(range(longest))),
            row_indices,
        ]
    )
    windows = char_ids[starts[order, None] + np.arange(longest + 1)]
    windows[:, longest] = 0

    is_new = windows > 0
    differs = windows[1:] != windows[:-1]
    differs[:, 0] |= row_indices[1:] != row_indices[:-1]
    is_new[1:] &= np.logical_or.accumulate(differs, axis=1)
    sizes = range(shortest, longest + 1)
    offsets = [offset for size in sizes for offset in (*range(size), longest)]
    output_mask = is_new.take(
        [size - 1 for size in sizes for _ in range(size + 1)], axis=1
    )
    output_ids = windows.take(offsets, axis=1)[output_mask]

    id_to_codepoint = np.append(
        ord(" "), np.where(alphabet == ord(" "), ord("_"), alphabet)
    )
    joined = (
        id_to_codepoint.astype(np.uint32).take(output_ids).tobytes().decode("utf-32-le")
    )
    chars_per_window = sum(is_new[:, size - 1] * (size + 1) for size in sizes)
    ends = (
        np.cumsum(np.bincount(row_indices, chars_per_window, len(strings)))
        .astype(int)
        .tolist()
    )
    texts = [
        joined[start : max(end - 1, start)] for start, end in zip([0, *ends], ends)
    ]
    return pa.array(texts, pa.string())
