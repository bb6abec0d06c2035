"""Suffix trees for constant-time longest common prefix (LCP) queries.

The LCP length of two suffixes is the string depth of their leaves' lowest common ancestor, which is
the shallowest node that an Euler tour visits between the two leaves.
"""

import itertools

import numpy as np

from sectorsift.llm.arrays import lengths_to_offsets, run_offsets

_BLOCK_SIZE = 16


class SuffixTrees:
    """One suffix tree per input sequence, using memory linear in their total length.

    Args:
        symbols: Concatenated sequences of positive integers, each terminated by a 0.
        offsets: The start of each sequence, followed by the end of the last one.

    Attributes:
        ranks: For each position, a sort key that orders the suffixes of its sequence.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        parents, depths, starts = (
            np.array(c, np.int64) for c in _build_trees(symbols, offsets)
        )
        entry_times, exit_times = _euler_tour(
            parents, symbols[starts + depths[parents]]
        )
        # Label nodes by entry time, so ancestors have smaller labels than their descendants.
        tour = np.empty(2 * len(parents), np.int32)
        tour[entry_times], tour[exit_times] = entry_times, entry_times[parents]
        self._depths = np.zeros(len(tour), np.int64)
        self._depths[entry_times] = depths
        self._highest = _RangeMinimumQuery(tour)
        self.ranks = entry_times[: len(symbols)]

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of distinct positions in the same sequence."""
        l_ranks = self.ranks[left]
        r_ranks = self.ranks[right]
        ancestors = self._highest.between(
            np.minimum(l_ranks, r_ranks), np.maximum(l_ranks, r_ranks) + 1
        )
        return self._depths[ancestors]


def _build_trees(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[list[int], list[int], list[int]]:
    """Build the trees with Ukkonen's algorithm and return each node's parent, depth and start.

    A leaf's id is the position of its suffix, and a root is its own parent. A node's path label is
    the ``depth`` symbols beginning at ``start``.
    """
    text, size = symbols.tolist(), len(symbols)
    parent = [0] * size
    depth = [size] * size
    start = list(range(size))
    link, children = [0] * size, [None] * size

    def add_node(
        parent_id: int, length: int, suffix: int, edges: dict[int, int]
    ) -> None:
        parent.append(parent_id)
        depth.append(length)
        start.append(suffix)
        link.append(parent_id)
        children.append(edges)

    for seq_start, seq_end in itertools.pairwise(offsets.tolist()):
        node, suffix = len(parent), seq_start
        add_node(node, 0, seq_start, {})
        for end in range(seq_start, seq_end):
            # Internal node awaiting a suffix link. Leaves need no link, so leaf 0 is the sentinel.
            unlinked = 0
            while suffix <= end:
                edges, symbol = children[node], text[suffix + depth[node]]
                child = edges.setdefault(symbol, suffix)
                if child == suffix:
                    parent[suffix] = link[unlinked] = node
                    unlinked = 0
                elif suffix + depth[child] <= end:
                    node = child
                    continue
                elif (expected := text[start[child] + end - suffix]) == text[end]:
                    link[unlinked] = node
                    break
                else:
                    split_node = len(parent)
                    add_node(
                        node, end - suffix, suffix, {expected: child, text[end]: suffix}
                    )
                    edges[symbol] = parent[child] = parent[suffix] = link[unlinked] = (
                        split_node
                    )
                    unlinked = split_node
                node, suffix = link[node], suffix + 1
    return parent, depth, start


def _euler_tour(
    parents: np.ndarray, edge_symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return entry and exit times across all trees, visiting children in ``edge_symbols`` order."""
    size = len(parents)
    nodes = np.arange(size)
    roots = nodes[parents == nodes]
    children = nodes[parents != nodes]
    children = children[np.argsort(parents[children] << 32 | edge_symbols[children])]
    sibling_offsets = run_offsets(parents[children])
    first_child = children[sibling_offsets[:-1]]
    last_child = children[sibling_offsets[1:] - 1]

    # Step n enters node n, and step size + n exits it. Exiting a root is a tree's last step.
    successors = np.tile(size + nodes, 2)
    successors[parents[first_child]] = first_child
    successors[size + children[:-1]] = children[1:]
    successors[size + last_child] = size + parents[last_child]
    steps_left = np.ones(2 * size, np.int32)
    steps_left[size + roots] = 0
    while (successors[roots] != size + roots).any():
        steps_left += steps_left.take(successors)
        successors = successors.take(successors)

    end_times = np.zeros(2 * size, np.int64)
    end_times[size + roots] = lengths_to_offsets(steps_left[roots] + 1)[1:] - 1
    times = end_times[successors] - steps_left
    return times[:size], times[size:]


class _RangeMinimumQuery:
    """Range minimum queries using sparse tables for a range's ends and the full blocks between."""

    def __init__(self, values: np.ndarray):
        blocks = np.minimum.reduceat(values, np.arange(0, len(values), _BLOCK_SIZE))
        self._fine, self._coarse = self._table(values, _BLOCK_SIZE), self._table(
            blocks, len(blocks)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        minima = self._from_both_ends(self._fine, starts, ends)
        long_idx = np.flatnonzero(ends - starts > 2 * _BLOCK_SIZE)
        blocks = (starts[long_idx] + _BLOCK_SIZE - 1) // _BLOCK_SIZE, ends[
            long_idx
        ] // _BLOCK_SIZE
        minima[long_idx] = np.minimum(
            minima[long_idx], self._from_both_ends(self._coarse, *blocks)
        )
        return minima

    @staticmethod
    def _table(values: np.ndarray, max_length: int) -> np.ndarray:
        """Build a sparse table: row k holds the minimum of the 2 ** k values from each position."""
        table = np.tile(values, (max_length.bit_length(), 1))
        for level, (prev_row, row) in enumerate(itertools.pairwise(table)):
            np.minimum(
                prev_row[: -(2**level)], prev_row[2**level :], out=row[: -(2**level)]
            )
        return table

    @staticmethod
    def _from_both_ends(
        table: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        levels = np.minimum(np.frexp(ends - starts)[1], len(table)) - 1
        return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
