"""BagMinHash (Ertl, 2018): signatures for unbiased estimation of weighted Jaccard similarity.

Weights are discretized into unit levels, which is lossless for counts: a shingle that occurs `w`
times covers levels 1 to `w`. Each (shingle, level) pair has a unit-rate Poisson process whose
points are assigned to random slots, and each slot keeps its earliest point. Two bags match in a
slot if and only if the earliest point of their union comes from a level that both cover.

There are two optimizations. First, levels are grouped into tiers (1, 2, 3-4, 5-8 and so on). Each
tier runs one process at the combined rate, and its points are assigned to levels by random
bisection. Second, points are generated in time order, so a process stops early once its time
exceeds that of every slot in its bag.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from belfry.llm import arrays

# Each slot packs a time into its high bits and a tag identifying the point into these low bits.
_TAG_MASK = np.uint64((1 << 24) - 1)
_EMPTY = np.iinfo(np.uint64).max


class Bags(NamedTuple):
    """Distinct `shingles` and their `weights` for a batch of texts, grouped by `offsets`."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def levels(self) -> pa.ListArray:
        """Expand each bag into a set of the same size, with one hash per (shingle, level) pair.

        The intersection of two such sets has the same size as the intersection of their bags.
        """
        level_offsets = arrays.counts_to_offsets(self.weights)
        shingle_idx = arrays.owners(level_offsets)
        level = (np.arange(len(shingle_idx)) - level_offsets[shingle_idx]).astype(
            np.uint64
        )
        hashes = arrays.combine_hashes(self.shingles[shingle_idx], level).view(np.int64)
        return arrays.list_array(level_offsets[self.offsets], hashes)


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Build each text's multiset of `width`-word shingles. Shorter texts yield one shingle."""
    words, offsets = arrays.hash_words(texts)
    padding = np.maximum(width - np.diff(offsets), 0)
    windows = arrays.hash_windows(
        np.insert(words, np.repeat(offsets[1:], padding), 0), width
    )
    offsets = offsets + arrays.counts_to_offsets(padding)
    sorted_hashes = np.concatenate(
        [
            np.sort(windows[start : end - width + 1])
            for start, end in itertools.pairwise(offsets)
        ]
    )
    offsets = arrays.counts_to_offsets(np.diff(offsets) - width + 1)
    is_run_start = np.concatenate(
        [[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]]
    )
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start)
    return Bags(
        sorted_hashes[starts[:-1]], np.diff(starts), np.searchsorted(starts, offsets)
    )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return one signature row per bag, holding the tag of the earliest point in each slot."""
    seed, bag, rate, covered = _init_point_processes(bags)
    minima = np.full((len(bags.offsets) - 1, num_slots), _EMPTY)
    time, num_drawn = np.zeros(len(seed)), 0
    while len(seed):
        # All bags draw points with the same doubling batch sizes, so their times match exactly.
        draw_idx = np.arange(num_drawn, max(2 * num_drawn, 1), dtype=np.uint64)
        num_drawn += len(draw_idx)
        time_bits = arrays.mix64(seed + arrays.GOLDEN_RATIO_64 * draw_idx[:, None])
        placement_bits = arrays.mix64(time_bits)
        times = (
            time
            - np.cumsum(np.log(((time_bits >> 24) + 0.5) * 2.0**-40), axis=0) / rate
        )
        points = times.view(np.uint64) & ~_TAG_MASK | time_bits & _TAG_MASK
        partial = np.flatnonzero(covered < rate)
        level = placement_bits[:, partial].view(np.int64) & (rate[partial] - 1)
        points[:, partial] = np.where(
            level < covered[partial], points[:, partial], _EMPTY
        )
        slot = ((placement_bits >> 32) * num_slots >> 32).view(np.int64)
        np.minimum.at(minima.ravel(), (bag * num_slots + slot).ravel(), points.ravel())

        active = np.flatnonzero(
            times[-1].view(np.uint64) & ~_TAG_MASK <= minima.max(axis=1)[bag]
        )
        seed, bag, rate, covered, time = (
            x[active] for x in (seed, bag, rate, covered, times[-1])
        )
    return minima & _TAG_MASK


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal-sized LSH bands and hash each band."""
    keys = arrays.mix64(np.arange(num_bands, dtype=np.uint64))
    for slots in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = arrays.combine_hashes(keys, slots)
    return keys


def compute_parity_sketches(hash_sets: pa.ListArray, num_words: int) -> pa.ListArray:
    """Build a bitmap of 64 * `num_words` bits per set, in which each hash flips one bit.

    Shared items flip the same bits, so the Hamming distance of two sketches is a lower bound on the
    size of the sets' symmetric difference (the bitmap filter of Sandes, Teodoro and Melo, 2020).
    """
    offsets = arrays.counts_to_offsets(hash_sets.value_lengths().to_numpy())
    hashes = hash_sets.flatten().to_numpy()
    sketches = np.zeros(len(hash_sets) * num_words, np.int64)
    word_idx = arrays.owners(offsets) * num_words + (hashes >> 6) % num_words
    np.bitwise_xor.at(sketches, word_idx, 1 << (hashes & 63))
    return arrays.list_array(np.arange(len(hash_sets) + 1) * num_words, sketches)


def _init_point_processes(bags: Bags) -> tuple[np.ndarray, ...]:
    """Return each process's seed, bag index, rate (level count) and number of covered levels."""
    shingles = bags.shingles
    weights = bags.weights
    bag = arrays.owners(bags.offsets)
    tiers, base = [], 0
    while len(shingles):
        rate = max(base, 1)
        covered = np.minimum(weights - base, rate)
        tiers.append(
            (
                arrays.combine_hashes(shingles, base),
                bag,
                np.full(len(bag), rate),
                covered,
            )
        )
        base += rate
        remaining = np.flatnonzero(weights > base)
        shingles = shingles[remaining]
        weights = weights[remaining]
        bag = bag[remaining]
    return tuple(map(np.concatenate, zip(*tiers, strict=True)))
