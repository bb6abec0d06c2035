"""Vectorised tokenisation and n-gram hashing for a batch of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sectorsift.llm.arrays import (
    to_list_array,
    byte_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)

# Word character classes. Both match every non-ASCII character, so they are safe on UTF-8 bytes.
NON_SPACE = r"[^\x20\x09-\x0D]"
LOWER_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)


class Words:
    """A tokenised batch of texts, with words indexed consecutively. Null texts have no words.

    Attributes:
        data: The concatenated UTF-8 bytes of the texts, each followed by a space.
        text_offsets: The byte offset of each text in ``data``.
        starts, ends: The start and end byte offsets of each word in ``data``.
        offsets: The index of each text's first word.
        counts: The word count of each text.
    """

    def __init__(
        self, texts: pa.Array, char_class: str = NON_SPACE, *, lower: bool = False
    ):
        encoded = texts.cast(pa.binary()).fill_null(b"")
        data = b" ".join([*encoded.to_numpy(zero_copy_only=False), b""])
        self.data = data.lower() if lower else data
        self.text_offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        boundaries = np.flatnonzero(np.diff(self.bytes_in(char_class), prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, char_class: str) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that match ``char_class``."""
        pattern = re.compile(char_class)
        lookup_table = bytes(
            pattern.match(chr(byte)) is not None for byte in range(256)
        )
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def count_bytes(self, char_class: str) -> np.ndarray:
        """Count the bytes in each text that match ``char_class``, which must not match a space."""
        match_offsets = np.flatnonzero(self.bytes_in(char_class))
        return np.diff(np.searchsorted(match_offsets, self.text_offsets))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def strings(self) -> pa.BinaryArray:
        """The bytes of each word."""
        return byte_slices(self.data, self.starts, self.ends).cast(pa.binary())

    def sequences(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the n-grams with the given start indices and lengths as lists of words."""
        return to_list_array(
            self.strings.take(concat_ranges(start_indices, lengths)),
            lengths_to_offsets(lengths),
        )

    def without(self, to_remove: np.ndarray) -> pa.StringArray:
        """Return the texts with the selected words and their trailing whitespace removed."""
        text_ends = self.text_offsets[1:] - 1
        next_starts = np.minimum(
            np.append(self.starts, len(self.data))[1:], text_ends[self.owners]
        )
        cut_starts = np.sort(np.append(self.starts[to_remove], text_ends))
        cut_ends = np.sort(np.append(next_starts[to_remove], text_ends + 1))
        segments = byte_slices(self.data, np.append(0, cut_ends[:-1]), cut_starts).cast(
            pa.string()
        )
        return pc.binary_join(
            to_list_array(segments, np.searchsorted(cut_starts, self.text_offsets)), ""
        )

    def windows(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def fingerprints(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each n-gram. Hashes are stable across batches."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def repeats(
        self, start_indices: np.ndarray, lengths: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of all n-grams duplicated within a group, and of their first occurrences.

        Hashes only identify candidates, which are then compared exactly to rule out collisions.
        """
        hashes = self.fingerprints(start_indices, lengths) ^ mix64(
            group_ids.astype(np.uint64)
        )
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = pa.array(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        candidates = np.flatnonzero(pc.is_in(hashes, duplicate_hashes))
        ngrams = pc.binary_join(
            self.sequences(start_indices[candidates], lengths[candidates]), b" "
        )
        ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
        unique = np.unique_all(group_ids[candidates] << 32 | ngram_ids)
        is_repeated = unique.counts > 1
        return (
            candidates[is_repeated[unique.inverse_indices]],
            candidates[unique.indices[is_repeated]],
        )

    def winnow(
        self, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Select the minimum-hash n-gram in each window, with n half of ``window_size`` rounded up.

        The selection depends only on the window's content, so equal windows select equal n-grams.
        For each run of windows that select the same n-gram, return its signed hash, its start
        index, the start index of the run's first window, and the number of windows.
        """
        ngram_size = (window_size + 1) // 2
        positions = np.arange(max(len(self) - ngram_size + 1, 0))
        hashes = self.fingerprints(positions, ngram_size)
        min_keys = (hashes & ~_POSITION_MASK) | positions.view(np.uint64)
        for _ in range(window_size - ngram_size):
            min_keys = np.minimum(min_keys[:-1], min_keys[1:])
        window_starts = self.windows(window_size)
        min_positions = (min_keys[window_starts] & _POSITION_MASK).view(np.int64)
        run_bounds = run_offsets(min_positions)
        ngram_starts = min_positions[run_bounds[:-1]]
        return (
            hashes[ngram_starts].view(np.int64),
            ngram_starts,
            window_starts[run_bounds[:-1]],
            np.diff(run_bounds),
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of ``hash * base ** position`` and the inverse powers, modulo 2 ** 64."""
        powers = np.cumprod(np.full(len(self), _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self._hashes() * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers

    def _hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks."""
        word_lengths = self.ends - self.starts
        n_chunks = (word_lengths + 7) >> 3
        word_indices = lengths_to_parent_indices(n_chunks)
        chunk_offsets = lengths_to_offsets(n_chunks)[:-1]
        byte_offsets = (np.arange(len(word_indices)) - chunk_offsets[word_indices]) << 3
        excess_bits = np.maximum(byte_offsets + 8 - word_lengths[word_indices], 0) << 3
        unaligned_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        chunks = unaligned_view[
            self.starts[word_indices] + byte_offsets
        ] << excess_bits.view(np.uint64)
        chunk_hashes = mix64(chunks + byte_offsets.view(np.uint64) * _HASH_BASE)
        return mix64(
            np.add.reduceat(chunk_hashes, chunk_offsets) + word_lengths.view(np.uint64)
        )
