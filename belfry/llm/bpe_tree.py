"""Vectorized byte-level BPE, implemented as a binary tree reduction.

Encodings form a monoid: the empty encoding is the identity, and `join` combines the encodings of
two byte strings into the encoding of their concatenation. A string is encoded by recursively
splitting it down to single bytes and joining the results bottom-up.

Joins rely on this invariant: a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes. (The first merge across a boundary between two
tokens would also occur with only those two present.) So if re-encoding a window around the split
point leaves the window's first and last tokens unchanged, every pair outside it remains valid and
the join is complete. Otherwise the window doubles.

The strings are stored contiguously in `data`. Their encodings are stored in the parallel array
`tokens`, which holds a token's ID at its first byte and `INSIDE` at its remaining bytes.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from belfry.llm.arrays import binary_array, list_array, counts_to_offsets, text_bytes
from belfry.llm.segments import SPLIT_PATTERN

INSIDE = -1

_NO_MERGE_RANK = np.iinfo(np.int32).max
_SPLIT = regex.compile(SPLIT_PATTERN)


class TreeEncoder:
    """BPE encoder that merges the lowest-ranked adjacent pair in `ranks`, leftmost first.

    Attributes:
        vocabulary: Token bytes indexed by ID, with null for unused IDs.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        by_rank = {rank: token for token, rank in ranks.items()}
        self.vocabulary = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self._leaves = np.array(
            [ranks.get(bytes([byte]), INSIDE) for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE_RANK], np.int32)
        # Flag tokens that form half of a lower-ranked token, whose merge would then take priority.
        self._preempts = np.zeros(len(self.vocabulary), bool)
        for part_ids in np.divmod(self._pairs.to_numpy(), 1 << 32):
            self._preempts[part_ids[self._merged[:-1] < part_ids]] = True

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return token IDs per text. A split-pattern match in the vocabulary is a single token."""
        data, offsets = text_bytes(texts)
        boundaries = _find_match_boundaries(texts, offsets)
        tokens = self.encode(data, boundaries)
        vocab_ids = pc.index_in(binary_array(boundaries, data), self.vocabulary)
        vocab_ids = vocab_ids.fill_null(INSIDE).to_numpy()
        is_token = vocab_ids != INSIDE
        tokens[np.repeat(is_token, np.diff(boundaries))] = INSIDE
        tokens[boundaries[:-1][is_token]] = vocab_ids[is_token]
        token_starts = np.flatnonzero(tokens != INSIDE)
        return list_array(np.searchsorted(token_starts, offsets), tokens[token_starts])

    def encode(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Encode the strings delimited by `boundaries` into a `tokens` array.

        Each step splits only the longer strings, so the joins in a batch are of similar size.
        """
        lengths = np.diff(boundaries)
        to_split = np.flatnonzero(2 * lengths > lengths.max(initial=2))
        if not len(to_split):
            return self._leaves[data]
        midpoints = boundaries[to_split] + lengths[to_split] // 2
        halves = self.encode(data, np.insert(boundaries, to_split + 1, midpoints))
        return self.join(
            data, halves, boundaries[to_split], midpoints, boundaries[to_split + 1]
        )

    def join(
        self,
        data: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        splits: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return `tokens` with the non-empty encodings on either side of each split joined."""
        is_boundary = np.append(tokens != INSIDE, True)
        token_starts = np.flatnonzero(is_boundary)
        token_idx = np.cumsum(is_boundary) - 1
        first, split, stop = token_idx[starts], token_idx[splits], token_idx[ends]
        low, high, joined = split - 1, split + 1, tokens.copy()
        while len(split):
            start = token_starts[low]
            last = token_starts[high - 1]
            end = token_starts[high]
            reencoded, offsets = self._encode_windows(data, start, end)
            left_stable = (low == first) | (reencoded[offsets] == tokens[start])
            right_stable = (high == stop) | (
                reencoded[offsets + last - start] == tokens[last]
            )

            copy_len = (end - start) * (left_stable & right_stable)
            joined[_expand_ranges(start, copy_len)] = reencoded[
                _expand_ranges(offsets, copy_len)
            ]
            low = np.where(left_stable, low, np.maximum(2 * low - split, first))
            high = np.where(right_stable, high, np.minimum(2 * high - split, stop))
            unstable = np.flatnonzero(copy_len == 0)
            first, low, split, high, stop = (
                x[unstable] for x in (first, low, split, high, stop)
            )
        return joined

    def _encode_windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct window independently; return `tokens` and each window's offset."""
        windows_and_gaps = binary_array(np.column_stack([starts, ends]).ravel(), data)
        windows = windows_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
        content, offsets = text_bytes(windows.dictionary)
        lengths = np.diff(offsets)
        width = int(lengths.max()) + 1
        rows = np.full((len(lengths), width), INSIDE, np.int32)
        rows[np.arange(width) < lengths[:, None]] = self._leaves[content]
        return (
            self._merge_by_rank(rows),
            windows.indices.to_numpy().astype(np.int64) * width,
        )

    def _merge_by_rank(self, rows: np.ndarray) -> np.ndarray:
        """Apply all merges in each row, lowest rank first. Every row must end with `INSIDE`."""
        tokens = rows.ravel()
        prev_pos = np.arange(-1, len(tokens) - 1)
        next_pos = np.arange(1, len(tokens) + 1)
        merges = np.full(len(tokens), _NO_MERGE_RANK, np.int32)
        changed = np.flatnonzero((tokens[:-1] != INSIDE) & (tokens[1:] != INSIDE))
        active = np.arange(len(rows))
        while len(active):
            pairs = tokens[changed].astype(np.int64) << 32 | tokens[next_pos[changed]]
            merges[changed] = self._merged[self._pairs.get_indexer(pairs)]
            ranks = merges.reshape(rows.shape)[active]
            lowest = ranks[np.arange(len(active)), ranks.argmin(axis=1)]
            active, ranks, lowest = (
                x[lowest != _NO_MERGE_RANK] for x in (active, ranks, lowest)
            )
            row, column = np.divmod(
                np.flatnonzero(ranks == lowest[:, None]), rows.shape[1]
            )
            left = active[row] * rows.shape[1] + column
            left = left[(np.diff(row, prepend=-1) > 0) | ~self._preempts[merges[left]]]
            left = _drop_overlapping_pairs(left, prev_pos)

            right = next_pos[left]
            tokens[left], tokens[right], merges[right] = (
                merges[left],
                INSIDE,
                _NO_MERGE_RANK,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([prev_pos[left[left > 0]], left])
        return tokens


def _drop_overlapping_pairs(pairs: np.ndarray, prev_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, starting with the first."""
    indices = np.arange(len(pairs))
    run_starts = np.maximum.accumulate(indices * (prev_pos[pairs] != np.roll(pairs, 1)))
    return pairs[(indices - run_starts) & 1 == 0]


def _find_match_boundaries(texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets delimiting split-pattern matches. A plain word is a single match."""
    is_word = pc.and_not(
        pc.utf8_is_alpha(pc.ascii_ltrim(texts, " ")), pc.starts_with(texts, "  ")
    )
    non_words = np.flatnonzero(pc.invert(is_word))
    matches = list(
        map(_SPLIT.findall, texts.take(non_words).to_numpy(zero_copy_only=False))
    )
    matches = pa.array(matches, pa.list_(pa.large_string()))
    starts, (_, splits) = matches.offsets.to_numpy(), text_bytes(matches.flatten())
    mask = np.zeros(offsets[-1] + 1, bool)
    mask[offsets] = True
    mask[
        splits[:-1]
        + np.repeat(offsets[non_words] - splits[starts[:-1]], np.diff(starts))
    ] = True
    return np.flatnonzero(mask)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
