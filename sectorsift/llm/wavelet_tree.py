"""A wavelet tree with vectorised rank queries."""

from dataclasses import dataclass

import numpy as np

from sectorsift.llm.arrays import lengths_to_offsets

_LOW_BIT_MASKS = (1 << np.arange(64, dtype=np.uint64)) - 1


class _BitVector:
    """A packed bit vector with a cumulative popcount for each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits = self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        return self._ones_before.take(word_indices) + np.bitwise_count(low_bits)


@dataclass(frozen=True)
class _Level:
    """The internal nodes at one depth, with their bit vectors concatenated.

    Attributes:
        starts, ones: The number of bits, and of set bits, before each node.
        splits: The smallest symbol in each node's right subtree.
        children: Next-level indices of all left children, then all right children; -1 for a leaf.
    """

    bits: _BitVector
    starts: np.ndarray
    ones: np.ndarray
    splits: np.ndarray
    children: np.ndarray


class WaveletTree:
    """A symbol sequence stored in space close to its entropy. Every symbol from 0 to n must occur.

    Splits are balanced by frequency rather than alphabet size, so common symbols have short paths.
    """

    def __init__(self, symbols: np.ndarray):
        offsets = lengths_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        self._levels: list[_Level] = []
        self.n_bits = 0
        while (high - low > 1).any():
            sizes = offsets[high] - offsets[low]
            splits = np.searchsorted(offsets, offsets[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            goes_right = symbols >= np.repeat(splits, sizes)
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1

            bits = _BitVector(goes_right)
            starts = lengths_to_offsets(sizes)[:-1]
            children = np.where(is_internal, lengths_to_offsets(is_internal)[:-1], -1)
            self._levels.append(
                _Level(bits, starts, bits.ones_before(starts), splits, children)
            )
            self.n_bits += len(symbols)

            symbols = np.concatenate([symbols[~goes_right], symbols[goes_right]])
            symbols = symbols[np.repeat(is_internal, offsets[high] - offsets[low])]
            low, high = low[is_internal], high[is_internal]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        ranks = positions.copy()
        queries = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for level in self._levels:
            goes_right = symbols >= level.splits.take(nodes)
            ones = level.bits.ones_before(level.starts.take(nodes) + positions)
            ones -= level.ones.take(nodes)
            positions = np.where(goes_right, ones, positions - ones)
            nodes = level.children.take(nodes + len(level.splits) * goes_right)
            if len(finished := np.flatnonzero(nodes < 0)):
                ranks[:, queries.take(finished)] = positions.take(finished, axis=1)
                active = np.flatnonzero(nodes >= 0)
                queries = queries.take(active)
                nodes = nodes.take(active)
                symbols = symbols.take(active)
                positions = positions.take(active, axis=1)
        return ranks
