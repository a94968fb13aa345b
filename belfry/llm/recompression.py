"""Recompression: locally consistent parsing of word sequences into progressively longer symbols.

Each level first replaces every run of a repeated symbol with a new symbol, then partitions the
alphabet into left and right symbols and replaces every left-right pair. A new symbol's `name` is a
hash of what it replaces, and one bit of that hash determines its side. All tasks therefore compute
the same hash for the same symbol, without shuffling a shared dictionary.

Whether a symbol forms also depends on a few words of context. Its *extent* covers its own words
plus that context. Every occurrence of an extent produces the same symbol at the same offset.
"""

import math
from typing import NamedTuple

import numpy as np

from belfry.llm.arrays import combine_hashes


class Symbols(NamedTuple):
    """Symbol hashes (`name`) with their word spans and extents, as half-open ranges."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    extent_start: np.ndarray
    extent_end: np.ndarray

    def pick(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def find_long_symbols(words: np.ndarray, shortest: int, widest: int) -> Symbols:
    """Find the first symbols to span at least `shortest` words, with extents of at most `widest`.

    `words` holds word hashes and may concatenate several texts, because a symbol whose extent lies
    within one text is independent of the others. Extents can exceed the bounds of `words`.
    """
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    if shortest <= 1 or not len(words):
        return symbols
    long_symbols = []
    # Run two extra levels for symbols that grow more slowly than average.
    for level in range(level_for_length(shortest) + 2):
        for compress in (_compress_runs, _compress_pairs):
            was_long = symbols.end - symbols.start >= shortest
            symbols, first_idx, last_idx = compress(symbols, words, level)
            is_long = symbols.end - symbols.start >= shortest
            extent_fits = symbols.extent_end - symbols.extent_start <= widest
            is_new = ~was_long[first_idx] & ~was_long[last_idx]
            long_symbols.append(
                symbols.pick(np.flatnonzero(is_long & extent_fits & is_new))
            )
    return Symbols(*map(np.concatenate, zip(*long_symbols, strict=True)))


def recompress(
    words: np.ndarray, offsets: np.ndarray, levels: int
) -> tuple[np.ndarray, ...]:
    """Return the hash and starting word index of each symbol left after `levels` levels.

    The segments of `words` delimited by `offsets` are compressed independently. Identical segments
    produce identical symbols, and different segments produce matching symbols inside any long
    passage they share.
    """
    continues_segment = np.ones(len(words), bool)
    continues_segment[offsets[:-1]] = False
    hashes, starts = words, np.arange(len(words))
    for level in range(levels if len(words) else 0):
        first_idx, last_idx = _group_bounds(
            (hashes[1:] == hashes[:-1]) & continues_segment[starts[1:]]
        )
        hashes = _run_names(hashes, first_idx, last_idx)
        starts = starts[first_idx]
        is_left = _is_left(hashes, level)
        first_idx, last_idx = _group_bounds(
            is_left[:-1] & ~is_left[1:] & continues_segment[starts[1:]]
        )
        hashes = _pair_names(hashes, first_idx, last_idx)
        starts = starts[first_idx]
    return hashes, starts


def sequence_halves(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute two hashes that identify each sequence of `counts` symbols beginning at `starts`.

    Uses prefix doubling. The hashes cover a prefix and a suffix whose length is the largest power
    of two that fits in the sequence.
    """
    halves = np.empty((2, len(starts)), np.uint64)
    width = 1
    while True:
        indices = np.flatnonzero((counts >= width) & (counts < 2 * width))
        halves[0, indices] = combine_hashes(
            hashes[starts[indices]], counts[indices].astype(np.uint64)
        )
        halves[1, indices] = hashes[starts[indices] + counts[indices] - width]
        if counts.max(initial=0) < 2 * width:
            return halves
        hashes = combine_hashes(hashes[:-width], hashes[width:])
        width = 2 * width


def level_for_length(length: float) -> int:
    """Return the level at which symbols span about `length` words, given 4/3 growth per level."""
    return round(math.log(length, 4 / 3))


def _compress_runs(
    symbols: Symbols, words: np.ndarray, level: int
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Merge runs of equal symbols. One word of context nearly always distinguishes a neighbour."""
    first_word = words[symbols.start]
    last_word = words[symbols.end - 1]
    widened = _widen_extents(
        symbols._replace(
            extent_start=np.minimum(symbols.extent_start, symbols.start - 1),
            extent_end=np.maximum(symbols.extent_end, symbols.end + 1),
        ),
        previous=np.append(True, last_word[1:] == last_word[:-1]),
        following=np.append(first_word[1:] == first_word[:-1], True),
    )
    merged, first_idx, last_idx = _merge(widened, symbols.name[1:] == symbols.name[:-1])
    return (
        merged._replace(name=_run_names(symbols.name, first_idx, last_idx)),
        first_idx,
        last_idx,
    )


def _compress_pairs(
    symbols: Symbols, words: np.ndarray, level: int
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Merge pairs. Left symbols depend on the next symbol, and right symbols on the previous."""
    is_left = _is_left(symbols.name, level)
    widened = _widen_extents(symbols, previous=~is_left, following=is_left)
    merged, first_idx, last_idx = _merge(widened, is_left[:-1] & ~is_left[1:])
    return (
        merged._replace(name=_pair_names(symbols.name, first_idx, last_idx)),
        first_idx,
        last_idx,
    )


def _is_left(hashes: np.ndarray, level: int) -> np.ndarray:
    return (hashes >> level % 64) & 1 == 1


def _run_names(
    hashes: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    merged = hashes[first_idx]
    runs = np.flatnonzero(last_idx > first_idx)
    merged[runs] = combine_hashes(
        merged[runs], (last_idx - first_idx)[runs].astype(np.uint64)
    )
    return merged


def _pair_names(
    hashes: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    merged = hashes[first_idx]
    pairs = np.flatnonzero(last_idx > first_idx)
    merged[pairs] = combine_hashes(merged[pairs], hashes[last_idx[pairs]])
    return merged


def _group_bounds(merge_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group of symbols to merge."""
    boundaries = np.flatnonzero(np.concatenate([[True], ~merge_with_next, [True]]))
    return boundaries[:-1], boundaries[1:] - 1


def _widen_extents(
    symbols: Symbols, previous: np.ndarray, following: np.ndarray
) -> Symbols:
    """Widen each symbol's extent to cover the extents of the neighbours it is compared with."""
    start = symbols.extent_start.copy()
    end = symbols.extent_end.copy()
    for current, neighbour, mask in (
        (slice(1, None), slice(None, -1), previous[1:]),
        (slice(None, -1), slice(1, None), following[:-1]),
    ):
        start[current] += (
            np.minimum(symbols.extent_start[neighbour] - start[current], 0) * mask
        )
        end[current] += (
            np.maximum(symbols.extent_end[neighbour] - end[current], 0) * mask
        )
    return symbols._replace(extent_start=start, extent_end=end)


def _merge(
    symbols: Symbols, merge_with_next: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Return merged groups, each with its first member's hash, and their first and last indices."""
    first_idx, last_idx = _group_bounds(merge_with_next)
    merged = Symbols(
        symbols.name[first_idx],
        symbols.start[first_idx],
        symbols.end[last_idx],
        np.minimum.reduceat(symbols.extent_start, first_idx),
        np.maximum.reduceat(symbols.extent_end, first_idx),
    )
    return merged, first_idx, last_idx
