"""Document-level and span-level language identification.

A word's script determines its candidate languages, which are scored by character n-grams. Viterbi
decoding then finds the best label sequence, applying a penalty to each language switch.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.functions.arrow import code_points
from sectorsift.llm.arrays import (
    to_list_array,
    byte_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from sectorsift.llm.batches import Columns, map_partitions, with_computed_columns

UNDETERMINED = "und"

# The main Unicode blocks of each script. All other letters fall into one catch-all script.
_SCRIPT_RANGES = {
    "Latin": [(0x0000, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFF)],
}
_N_SCRIPTS = len(_SCRIPT_RANGES) + 2
_CODE_POINT_LIMIT = 0x34000

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BUCKET_BITS = 18
_BACKGROUND_WEIGHT = 0.01
_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language identification parameters for each of ``languages``.

    Attributes:
        priors: The log prior of each language, from its fraction of the training texts.
        candidates: A boolean mask of the candidate languages for each script.
        gram_offsets: Each n-gram bucket's offset into ``gram_languages`` and ``gram_scores``.
        gram_languages: The indices of the languages observed in each bucket.
        gram_scores: Their log-likelihood ratios against a language not observed in that bucket.
    """

    languages: list[str]
    priors: np.ndarray
    candidates: np.ndarray
    gram_offsets: np.ndarray
    gram_languages: np.ndarray
    gram_scores: np.ndarray

    def scores_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return a dense score matrix with one row per bucket and one column per language."""
        sizes = self.gram_offsets[buckets + 1] - self.gram_offsets[buckets]
        entries = concat_ranges(self.gram_offsets[buckets], sizes)
        scores = np.zeros((len(buckets), len(self.languages)), np.float32)
        scores[lengths_to_parent_indices(sizes), self.gram_languages[entries]] = (
            self.gram_scores[entries]
        )
        return scores


class _Alphabet:
    """Lookup tables by code point: letter flag, script id (0 for none) and lowercase form."""

    def __init__(self):
        characters = [chr(codepoint) for codepoint in range(_CODE_POINT_LIMIT + 1)]
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self.is_letter = categories == "L"
        self.lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self.scripts = np.ones(len(characters), np.uint8)
        for script, blocks in enumerate(_SCRIPT_RANGES.values(), 2):
            for first, last in blocks:
                self.scripts[first : last + 1] = script
        self.scripts[~self.is_letter & (categories != "M")] = 0


class _ScriptRuns:
    """A batch of texts tokenized into words: same-script runs of letters and combining marks."""

    def __init__(self, texts: pa.Array, alphabet: _Alphabet):
        strings = texts.fill_null("").to_pylist()
        char_codes = np.minimum(
            code_points(" ".join([*strings, ""])), _CODE_POINT_LIMIT
        )
        scripts = alphabet.scripts[char_codes]
        boundaries = run_offsets(scripts)
        is_word = np.logical_or.reduceat(
            alphabet.is_letter[char_codes], boundaries[:-1]
        )
        self.starts = boundaries[:-1][is_word]
        self.ends = boundaries[1:][is_word]
        self.text_offsets = lengths_to_offsets([len(string) + 1 for string in strings])
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

        lowered = alphabet.lower[char_codes]
        encoded = byte_slices(
            lowered.tobytes(), 4 * self.starts, 4 * self.ends
        ).dictionary_encode()
        self.kinds = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[self.kinds] = np.arange(len(self.kinds))
        self.kind_scripts = scripts[self.starts[representatives]]

        lengths = (self.ends - self.starts)[representatives]
        self.kind_offsets = lengths_to_offsets(lengths + 2)
        self._padded = np.full(self.kind_offsets[-1], ord(" "), np.uint32)
        letters = lowered[concat_ranges(self.starts[representatives], lengths)]
        self._padded[concat_ranges(self.kind_offsets[:-1] + 1, lengths)] = letters

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a valid-start mask and hash buckets per n-gram length for the padded vocabulary."""
        remaining = np.repeat(self.kind_offsets[1:], np.diff(self.kind_offsets))
        remaining -= np.arange(len(remaining))
        hashes = np.zeros(len(remaining), np.uint32)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + np.roll(self._padded, -shift)) * _NGRAM_HASH_MULTIPLIER
            yield remaining > shift, hashes >> (32 - _BUCKET_BITS)


def fit_language_model(
    samples: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Fit a model on the full text of every row with a non-null ``lang`` and ``text``.

    A language is a candidate for each script that covers at least ``min_script_share`` of its
    words. A script with no candidates falls back to all languages. Rows are not deduplicated. The
    model has at most one entry per language and n-gram bucket, regardless of corpus size.
    """
    alphabet = _Alphabet()

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = _count_features(texts, alphabet)
                seen = np.flatnonzero(counts)
                yield {
                    "lang": pa.repeat(language, len(seen)),
                    "feature": seen,
                    "n": counts[seen],
                }

    labelled = samples.select("lang", "text").dropna()
    partial_counts = map_partitions(
        labelled, count_partition_features, "lang string, feature int, n double"
    )
    feature_counts = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    return _estimate_model(feature_counts.sort_by("feature"), min_script_share)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add each text's language ``spans``, its dominant language ``lang_pred``, and a ``score``.

    Spans start and end on word boundaries and use zero-based, end-exclusive code point offsets. The
    score is the expected fraction of letters in the dominant language; ties go to the language
    that sorts first. A text that is null or has no letters gets ``und``, a score of 0 and no
    spans, as does every text if the model has no languages. No other column is read or shuffled.
    Long texts are not truncated, and empty input gives an empty result.

    Args:
        switch_penalty: The log-likelihood cost of a language switch, in nats.
    """
    alphabet = _Alphabet()
    return with_computed_columns(
        docs,
        F.col("text"),
        lambda texts: _identify_batch(texts, model, alphabet, switch_penalty),
        "lang_pred string, score double, spans array<struct<start long, end long, lang string>>",
        n_bytes=12 * 2**20 // max(len(model.languages), 4),
    )


def _count_features(texts: pa.Array, alphabet: _Alphabet) -> np.ndarray:
    """Return the text count, per-script word counts and per-bucket n-gram counts as one array."""
    words = _ScriptRuns(texts, alphabet)
    frequencies = np.bincount(words.kinds)
    script_counts = np.bincount(words.kind_scripts, frequencies, _N_SCRIPTS)
    weights = np.repeat(frequencies, np.diff(words.kind_offsets))
    ngram_counts = sum(
        np.bincount(buckets, weights * mask, 2**_BUCKET_BITS)
        for mask, buckets in words.grams()
    )
    return np.concatenate([[len(texts)], script_counts[1:], ngram_counts], dtype=float)


def _estimate_model(feature_counts: pa.Table, min_script_share: float) -> LanguageModel:
    names = feature_counts["lang"].unique().sort()
    columns = (
        feature_counts["feature"],
        pc.index_in(feature_counts["lang"], names),
        feature_counts["n"],
    )
    features, languages, counts = (column.to_numpy() for column in columns)
    is_ngram = features >= _N_SCRIPTS
    script_counts = np.zeros((_N_SCRIPTS, len(names)))
    script_counts[features[~is_ngram], languages[~is_ngram]] = counts[~is_ngram]
    priors, script_counts[0] = np.log(script_counts[0] / script_counts[0].sum()), 0
    candidates = script_counts >= min_script_share * np.maximum(script_counts.sum(0), 1)
    candidates[~candidates.any(1)] = True

    buckets = features[is_ngram] - _N_SCRIPTS
    languages = languages[is_ngram]
    probs = counts[is_ngram] / np.bincount(languages, counts[is_ngram])[languages]
    # Smooth across all languages so an unseen n-gram does not rule out a low-resource language.
    background = (
        _BACKGROUND_WEIGHT * np.bincount(buckets, probs) / max(len(names), 1) + 1e-9
    )
    scores = np.log1p(probs / background[buckets]).astype(np.float32)
    offsets = buckets.searchsorted(np.arange(2**_BUCKET_BITS + 1))
    return LanguageModel(
        names.to_pylist(), priors, candidates, offsets, languages, scores
    )


def _score_words(words: _ScriptRuns, model: LanguageModel) -> np.ndarray:
    ngrams = list(words.grams())
    is_used = np.zeros(2**_BUCKET_BITS, bool)
    for _, buckets in ngrams:
        is_used[buckets] = True
    bucket_scores = model.scores_of(np.flatnonzero(is_used))
    bucket_to_row = np.cumsum(is_used) - 1
    char_scores = sum(
        bucket_scores.take(bucket_to_row[buckets], axis=0) * mask[:, None]
        for mask, buckets in ngrams
    )
    # N-grams of different lengths are highly correlated, so average their scores.
    scores = np.add.reduceat(char_scores, words.kind_offsets[:-1]) / _MAX_NGRAM_LENGTH
    masked = np.where(model.candidates[words.kind_scripts], scores, -np.inf)
    relative = np.maximum(masked - masked.max(1, keepdims=True), _EXCLUDED_SCORE)
    return relative.astype(float).take(words.kinds, axis=0)


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label for each row of ``scores``, with sequences delimited by ``offsets``."""
    lengths = np.diff(offsets)
    # Pack rows by time step, longest sequence first, to vectorise each step across sequences.
    n_active = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    sequence_starts = offsets[np.argsort(-lengths, kind="stable")]
    rows = sequence_starts[concat_ranges(0, n_active)] + lengths_to_parent_indices(
        n_active
    )
    best = scores.take(rows, axis=0)
    step_offsets = lengths_to_offsets(n_active).tolist()
    for previous_start, start, end in zip(
        step_offsets, step_offsets[1:], step_offsets[2:]
    ):
        previous = best[previous_start : previous_start + end - start]
        best[start:end] += np.maximum(
            previous, previous.max(1, keepdims=True) - penalty
        )

    path_scores = np.empty(scores.shape[::-1])
    path_scores[:, rows] = best.T
    # Backtrack: a path keeps its label until a row where switching to the best label scores higher.
    switches = np.where(
        path_scores < path_scores.max(0) - penalty, np.arange(len(scores)), -1
    )
    last_switch = np.maximum.accumulate(switches, axis=1)
    labels = np.empty(len(scores), np.int64)
    first = offsets[:-1][lengths > 0]
    last = offsets[1:][lengths > 0] - 1
    while len(last):
        best_labels = path_scores[:, last].argmax(0)
        start = np.maximum(last_switch[best_labels, last] + 1, first)
        labels[concat_ranges(start, last + 1 - start)] = np.repeat(
            best_labels, last + 1 - start
        )
        first, last = first[start > first], start[start > first] - 1
    return labels


def _identify_batch(
    texts: pa.Array, model: LanguageModel, alphabet: _Alphabet, penalty: float
) -> Columns:
    words = _ScriptRuns(texts, alphabet)
    if not model.languages or not len(words.kinds):
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
        return {name: [value] * len(texts) for name, value in defaults.items()}
    n_words = np.diff(words.offsets)
    scores = _score_words(words, model)
    text_ids = lengths_to_parent_indices(n_words)
    scores[words.offsets[:-1][n_words > 0]] += model.priors
    labels = viterbi(scores, words.offsets, penalty)

    span_offsets = run_offsets(text_ids, labels)
    first_words = span_offsets[:-1]
    last_words = span_offsets[1:] - 1
    span_scores = np.add.reduceat(scores, first_words)
    odds = np.exp(span_scores - span_scores.max(1, keepdims=True))
    n_letters = np.add.reduceat(words.ends - words.starts, first_words)
    expected_letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        expected_letters,
        text_ids[first_words],
        odds * (n_letters / odds.sum(1))[:, None],
    )

    names = pa.array(model.languages)
    text_starts = words.text_offsets[text_ids[first_words]]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words] - text_starts,
            words.ends[last_words] - text_starts,
            names.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    return {
        "lang_pred": pc.if_else(
            n_words > 0, names.take(expected_letters.argmax(1)), UNDETERMINED
        ),
        "score": expected_letters.max(1) / np.maximum(expected_letters.sum(1), 1),
        "spans": to_list_array(spans, np.searchsorted(first_words, words.offsets)),
    }
