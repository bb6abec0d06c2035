"""A per-shard FM-index that computes matching statistics by backward search.

Follows Ohlebusch, Gog and Kügel (2010): a match is extended left one symbol at a time. On a
mismatch, it is shortened to the longest prefix shared by more suffixes (the parent LCP interval).
"""

import numpy as np

from sectorsift.llm.arrays import lengths_to_offsets, concat_ranges
from sectorsift.llm.wavelet_tree import WaveletTree

_NO_OWNER = np.iinfo(np.int64).max


class FMIndex:
    """An index over sequences of the symbols 0 to n, each with an integer owner id."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        offsets = lengths_to_offsets(lengths + 1)
        text = np.zeros(offsets[-1], np.int64)
        text[concat_ranges(offsets[:-1], lengths)] = symbols + 1
        suffix_array, lcp = _build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._owners = _RangeMinimumTree(np.repeat(owners, lengths + 1)[suffix_array])
        self._shared = np.concatenate([[-1], lcp, [-1]], dtype=np.int32)
        self._wider_low = _previous_smaller(self._shared)
        self._wider_high = len(text) - _previous_smaller(self._shared[::-1])[::-1]

    def matching_statistics(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        owners: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the longest match length from each position among sequences with a lower owner id.

        The search is vectorised across sequences. Values below ``min_length`` may be reported as 0.
        """
        offsets = lengths_to_offsets(lengths)
        zeros = np.zeros(len(lengths), np.int64)
        initial_high = zeros + self._first_rows[-1]
        state = np.stack(
            [offsets[:-1], offsets[1:] - 1, owners, zeros, initial_high, zeros]
        )
        statistics = np.zeros(len(symbols), np.int64)
        active = lengths >= max(min_length, 1)
        while active.any():
            state = state.compress(active, axis=1)
            start, pos, owner, low, high, match_length = state
            symbol = symbols[pos] + 1
            ranks = self._preceding.rank(symbol, np.stack([low, high]))
            new_low, new_high = self._first_rows[symbol] + ranks
            found = self._owners.minima(new_low, new_high) < owner
            statistics[pos[found]] = match_length[found] + 1

            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            pos -= found | (match_length == 0)
            match_length[:] = np.where(
                found, match_length + 1, np.maximum(self._shared[boundary], 0)
            )
            low[:] = np.where(found, new_low, self._wider_low[boundary])
            high[:] = np.where(found, new_high, self._wider_high[boundary])
            active = (pos >= start) & (pos - start + 1 + match_length >= min_length)
        return statistics


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 is treated as a unique sentinel, so comparisons never cross a sequence boundary.
    """
    ranks = np.where(text == 0, np.arange(len(text)), text + len(text))
    ranks_by_level = []
    while True:
        keys = ranks << 32 | np.roll(ranks, -(1 << len(ranks_by_level)))
        ranks_by_level.append(ranks)
        suffix_array = np.argsort(keys)
        ranks = np.empty_like(ranks)
        ranks[suffix_array] = lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        if ranks[suffix_array[-1]] == len(text) - 1:
            break
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each element.

    The first and last elements must be minimum sentinels, and both map to 0.
    """
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    previous[[0, -1]] = 0
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


class _RangeMinimumTree:
    """A tournament tree for range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def minima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        result = np.full(len(starts), _NO_OWNER)
        queries = np.arange(len(starts))
        left = starts
        right = ends - 1
        for values in self._levels:
            if not len(active := np.flatnonzero(left <= right)):
                break
            queries = queries[active]
            left = left[active]
            right = right[active]
            result[queries] = np.minimum(
                result[queries], np.minimum(values[left], values[right])
            )
            left, right = (left + 1) >> 1, (right - 1) >> 1
        return result
