"""Vectorized byte-pair merging for large batches of words, using an index of pair positions.

A typical BPE encoder scans one word at a time for its lowest-ranked pair. Here all words share one
linked list, and the index maps the rank of each mergeable pair to all its positions. Merges are
applied in ascending rank order, each to all its positions in one vectorized step, and only the
position lists of newly created pairs are updated. Entries invalidated by a merge are deleted
lazily, when their rank is processed.
"""

import heapq
from collections.abc import Sequence

import numpy as np

from belfry.llm.arrays import counts_to_offsets

_NO_TOKEN = -1


class Merges:
    """BPE merge rules as `(left, right, merged)` token ids, ranked in order from 0.

    Applying a merge at all positions at once is only correct if it never creates a lower-ranked
    pair. BPE training guarantees this; rules that violate it raise `ValueError`.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        left_ids, right_ids, merged_ids = self.rules.T
        ranks = np.arange(len(merged_ids))
        last_merge_rank = np.full(self.rules.max(initial=0) + 1, -1)
        np.maximum.at(last_merge_rank, merged_ids, ranks)
        if np.any(
            np.maximum(last_merge_rank[left_ids], last_merge_rank[right_ids]) >= ranks
        ):
            raise ValueError("a merge uses a token that a later merge makes")
        keys, self._ranks = np.unique(left_ids << 32 | right_ids, return_index=True)
        if len(keys) < len(ranks):
            raise ValueError("a pair is listed in two merges")
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def find(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        keys = left_ids << 32 | right_ids
        indices = self._keys.searchsorted(keys)
        has_rule = self._keys[indices] == keys
        return has_rule, self._ranks[indices[has_rule]]


def merge_words(
    ids: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Merge words of single-byte `ids` until no rule applies; return the new ids and offsets."""
    # Sentinels around every word remove the need for boundary checks.
    sentinel_positions = offsets + np.arange(len(offsets))
    tokens = np.insert(ids.astype(np.int64), offsets, _NO_TOKEN)
    next_pos = np.arange(1, len(tokens) + 1)
    prev_pos = np.arange(-1, len(tokens) - 1)
    has_rule, ranks = merges.find(tokens[:-1], tokens[1:])
    index = _PairIndex(np.flatnonzero(has_rule), ranks)

    while index:
        rank, positions = index.pop_lowest()
        left, right, merged = merges.rules[rank].tolist()
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
        right_positions = next_pos[positions]
        successors = next_pos[right_positions]
        tokens[positions], tokens[right_positions] = merged, _NO_TOKEN
        next_pos[positions], prev_pos[successors] = successors, positions
        # Adjacent merges share one new pair, which may be indexed twice. This is harmless.
        changed = np.concatenate([prev_pos[positions], positions])
        has_rule, ranks = merges.find(tokens[changed], tokens[next_pos[changed]])
        index.add(changed[has_rule], ranks)

    is_token = tokens != _NO_TOKEN
    return (
        tokens[is_token].astype(np.int32),
        counts_to_offsets(is_token)[sentinel_positions],
    )


class _PairIndex:
    """Positions of mergeable pairs keyed by rank, with a min-heap of the active ranks."""

    def __init__(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        active_ranks, group_starts = np.unique(ranks[order], return_index=True)
        self._active = active_ranks.tolist()
        # Merges never produce single-byte tokens, so these initial arrays are never appended to.
        self._places = dict(
            zip(self._active, np.split(positions[order], group_starts)[1:], strict=True)
        )

    def __bool__(self) -> bool:
        return bool(self._active)

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._active)
        return rank, np.asarray(self._places.pop(rank))

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        for position, rank in zip(positions.tolist(), ranks.tolist(), strict=True):
            if rank in self._places:
                self._places[rank].append(position)
            else:
                self._places[rank] = [position]
                heapq.heappush(self._active, rank)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. pair in each run of equal tokens. `positions` must be sorted."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
