"""Batched suffix trees for constant-time longest common prefix (LCP) queries.

Texts are passed as one array of integer symbols, with each text terminated by `END`.
"""

import itertools
import sys

import numpy as np

END = -1


class SparseTable:
    """Range minimum queries over `values`, using precomputed minima of power-of-two ranges."""

    def __init__(self, values: np.ndarray) -> None:
        self._minima = np.empty((len(values).bit_length(), len(values)), np.int32)
        self._minima[0] = values
        for level, (prev_row, row) in enumerate(itertools.pairwise(self._minima)):
            half = 1 << level
            np.minimum(prev_row[:-half], prev_row[half:], out=row[:-half])
            row[-half:] = prev_row[-half:]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range in two lookups. Ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._minima[levels, starts], self._minima[levels, ends - (1 << levels)]
        )

    def next_smaller(self) -> np.ndarray:
        """Return the index of each value's next smaller element, or the array length if none.

        Values must be distinct.
        """
        values = self._minima[0]
        next_idx = np.arange(1, len(values) + 1)
        ascents = np.flatnonzero(values[:-1] < values[1:])
        targets = values[ascents]
        cursors = next_idx[ascents]
        for level in reversed(range(len(self._minima))):
            cursors += (
                self._minima[level].take(cursors, mode="clip") > targets
            ) << level
        next_idx[ascents] = np.minimum(cursors, len(values))
        return next_idx


class SuffixTrees:
    """One suffix tree per text, flattened into an Euler tour.

    Attributes:
        ranks: The lexicographic rank of each suffix. A text's ranks cover the same index range
            as its symbols, and the suffix containing only `END` sorts first.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        parents, depths, labels = _ukkonen(symbols)
        tour = _euler_tour(parents, labels)
        leaf_steps = np.flatnonzero(tour < len(symbols))
        self.ranks = np.empty(len(symbols), np.int64)
        self.ranks[tour[leaf_steps]] = np.arange(len(symbols))
        # Queries start and end at leaves, so store one minimum per pair of consecutive leaves.
        self._walks = SparseTable(np.minimum.reduceat(depths[tour], leaf_steps))

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of distinct suffix positions in the same text.

        This is the depth of their leaves' lowest common ancestor, which is the shallowest node
        between them in the Euler tour.
        """
        left, right = self.ranks[left], self.ranks[right]
        return self._walks.between(np.minimum(left, right), np.maximum(left, right))


def _ukkonen(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Ukkonen's algorithm and return each node's parent, string depth and sibling sort label.

    Leaf `i` is the suffix starting at `i`. The node after the leaves is a super-root: the parent of
    itself and of every text's root. Edge labels are not stored; `heads` holds the start of a suffix
    that passes through each node.
    """
    text, super_root = symbols.tolist(), len(symbols)
    heads, parents, depths = (
        [*range(super_root), 0],
        [super_root] * (super_root + 1),
        [*[sys.maxsize] * super_root, 0],
    )
    ends = (np.flatnonzero(symbols == END) + 1).tolist()
    for start, end in itertools.pairwise([0, *ends]):
        root = node = len(depths)
        heads.append(start)
        parents.append(super_root)
        depths.append(0)
        children, suffix_links = {root: {}}, {root: root}
        # Suffixes from `suffix` onward have no leaf yet. The active `node` is on the longest's path.
        suffix = start
        for pos in range(start, end):
            symbol, unlinked_node = text[pos], None
            while suffix <= pos:
                match_len = pos - suffix
                edges = children[node]
                edge_key = text[suffix + depths[node]]
                child = edges.get(edge_key)
                if child is None:
                    edges[edge_key] = suffix
                    parents[suffix] = suffix_links[unlinked_node] = node
                    unlinked_node = None
                elif depths[child] <= match_len:
                    node = child
                    continue
                elif (expected := text[heads[child] + match_len]) == symbol:
                    suffix_links[unlinked_node] = node
                    break
                else:
                    split_node = edges[edge_key] = suffix_links[unlinked_node] = len(
                        depths
                    )
                    parents[child] = parents[suffix] = unlinked_node = split_node
                    children[split_node] = {expected: child, symbol: suffix}
                    heads.append(suffix)
                    parents.append(node)
                    depths.append(match_len)
                suffix += 1
                node = suffix_links[node]

    heads, parents, depths = (
        np.fromiter(items, np.int64) for items in (heads, parents, depths)
    )
    return (
        parents,
        depths,
        np.where(parents == super_root, heads, symbols[heads + depths[parents]] - END),
    )


def _euler_tour(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the node reached at each step of an Euler tour, visiting children in `labels` order.

    Step `i` descends to node `i`, and step `count + i` ascends from it. The steps form a linked
    list, which is ranked by pointer doubling.
    """
    count = len(parents)
    nodes = np.arange(count)
    root = np.flatnonzero(parents == nodes)[0]
    siblings = np.argsort(parents * (labels.max() + 1) + labels)
    siblings = siblings[siblings != root]
    parent_ids = parents[siblings]
    is_first = np.diff(parent_ids, prepend=-1) != 0

    successors = np.tile(count + nodes, 2)
    successors[parent_ids[is_first]] = siblings[is_first]
    is_last = np.roll(is_first, -1)
    successors[count + siblings] = np.where(
        is_last, count + parent_ids, np.roll(siblings, -1)
    )
    remaining = np.ones(2 * count, np.int32)
    remaining[count + root] = 0
    for _ in range((2 * count).bit_length()):
        remaining += remaining.take(successors)
        successors = successors.take(successors)

    tour = np.empty(2 * count, np.int64)
    tour[2 * count - 1 - remaining] = np.concatenate([nodes, parents])
    return tour
