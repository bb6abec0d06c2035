"""Line-level quality filtering: remove non-prose lines, then flag which documents to keep."""

import re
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
    segment_sums,
)
from sectorsift.llm.batches import Columns, with_computed_columns
from sectorsift.llm.words import Words

# Phrases that identify a short line as website boilerplate.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SYMBOLS = r"[#*$%&|<>]"
_UTF8_CONTINUATION = r"[\x80-\xBF]"
_UP_TO_LAST_SENTENCE_END = r"""^.*(?:[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？])"""
_MENU_SEPARATOR = r"\s[|>»›·•](?:\s|$)"
_REPEAT_WINDOW = 5
_MAX_TOLERATED_MARKS = 3

_METRICS_SCHEMA = (
    "clean_text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_punctuation_lines long, n_navigation_lines long, "
    "n_boilerplate_lines long, lost_chars long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents.

    Attributes:
        max_unfinished_share: Punctuation: maximum fraction of a line after its last sentence end.
        max_mark_share: Punctuation: maximum fraction of symbols and exclamation marks in a line.
        max_menu_entry_words: Navigation: maximum mean words per entry for a line to be a menu.
        boilerplate: Boilerplate: case-insensitive phrases. Duplicate lines are also boilerplate.
        max_boilerplate_words: Boilerplate: lines with more words are exempt from phrase matching.
        max_lost_share: Maximum fraction of a document's word characters that may be removed.
        min_words: Minimum number of words in a document, before cleaning.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated 5-grams.
    """

    max_unfinished_share: float = 0.5
    max_mark_share: float = 0.1
    max_menu_entry_words: int = 3
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to each document.

    ``clean_text`` omits lines that fail a punctuation, navigation or boilerplate rule; a line is
    counted under every rule it fails. ``base_failed`` flags text that is too short or repetitive.
    A document is kept unless ``base_failed`` is true or ``lost_chars`` exceeds the threshold.

    Rows are processed independently with no shuffle, so ids may be null or duplicated. Null or
    blank text has zero words and is returned unchanged with ``kept`` false. Blank lines are never
    removed. Very long texts are processed in full, and empty input gives empty output.
    """
    metrics_df = with_computed_columns(
        docs, F.col("text"), lambda texts: _clean_batch(texts, rules), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    within_loss_limit = F.col("lost_chars") <= rules.max_lost_share * F.col(
        "word_chars"
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _clean_batch(texts: pa.Array, rules: QualityRules) -> Columns:
    doc_lines = pc.split_pattern(texts.fill_null(""), "\n")
    lines = doc_lines.flatten()
    n_lines = doc_lines.value_lengths().to_numpy()
    line_offsets = lengths_to_offsets(n_lines)
    doc_indices = lengths_to_parent_indices(n_lines)
    words = Words(lines)
    n_chars = segment_sums(
        words.ends - words.starts, words.offsets
    ) - words.count_bytes(_UTF8_CONTINUATION)
    n_symbols = words.count_bytes(_SYMBOLS)
    has_words = words.counts > 0

    is_duplicate = has_words & _is_duplicate_line(lines, doc_indices)
    n_marks = n_symbols + words.count_bytes("!")
    is_noisy = n_marks > np.maximum(
        rules.max_mark_share * n_chars, _MAX_TOLERATED_MARKS
    )
    has_bad_punctuation = has_words & (
        is_noisy | _lacks_terminal_punctuation(lines, rules)
    )
    is_navigation = _is_menu(lines, words.counts, rules)
    is_boilerplate = is_duplicate | _is_boilerplate(lines, words.counts, rules)
    keep_mask = ~(has_bad_punctuation | is_navigation | is_boilerplate)

    retained_lines = to_list_array(
        lines.filter(keep_mask), lengths_to_offsets(keep_mask)[line_offsets]
    )
    line_metrics = {
        "n_words": words.counts,
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": is_duplicate,
        "n_punctuation_lines": has_bad_punctuation,
        "n_navigation_lines": is_navigation,
        "n_boilerplate_lines": is_boilerplate,
        "lost_chars": n_chars * ~keep_mask,
    }
    return {
        name: segment_sums(values, line_offsets)
        for name, values in line_metrics.items()
    } | {
        "clean_text": pc.if_else(
            texts.is_valid(), pc.binary_join(retained_lines, "\n"), None
        ),
        "n_repeat_words": _count_repeated_words(words, words.offsets[line_offsets]),
    }


def _lacks_terminal_punctuation(lines: pa.Array, rules: QualityRules) -> np.ndarray:
    trailing_text = pc.replace_substring_regex(lines, _UP_TO_LAST_SENTENCE_END, "")
    line_lengths = pc.binary_length(lines).to_numpy()
    return (
        pc.binary_length(trailing_text).to_numpy()
        > rules.max_unfinished_share * line_lengths
    )


def _is_menu(lines: pa.Array, n_words: np.ndarray, rules: QualityRules) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    has_short_entries = n_words - n_separators <= rules.max_menu_entry_words * (
        n_separators + 1
    )
    return (n_separators > 0) & has_short_entries


def _is_boilerplate(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    has_phrase = np.zeros(len(lines), bool)
    if rules.boilerplate:
        is_short = n_words <= rules.max_boilerplate_words
        pattern = "|".join(map(re.escape, rules.boilerplate))
        has_phrase[is_short] = pc.match_substring_regex(
            lines.filter(is_short), pattern, ignore_case=True
        )
    return has_phrase


def _is_duplicate_line(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    dedup_keys = doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(words: Words, word_offsets: np.ndarray) -> np.ndarray:
    """Count the words in each document covered by n-grams that occur more than once in it."""
    doc_indices = lengths_to_parent_indices(np.diff(word_offsets))
    starts = np.flatnonzero(
        doc_indices[: 1 - _REPEAT_WINDOW] == doc_indices[_REPEAT_WINDOW - 1 :]
    )
    repeats, _ = words.repeats(
        starts, np.full(len(starts), _REPEAT_WINDOW), doc_indices[starts]
    )
    starts = starts[repeats]
    return segment_sums(
        coverage_mask(starts, starts + _REPEAT_WINDOW, len(words)), word_offsets
    )
