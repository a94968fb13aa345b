"""Vectorized word splitting and hashing for batches of texts, using flat NumPy arrays.

An `offsets` array has one more entry than there are texts: the items of text `i` are in the
half-open range from `offsets[i]` to `offsets[i + 1]`.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64


class Spans(NamedTuple):
    """Index ranges into a flat array, grouped by text via `offsets`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and 64-bit `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-group item counts to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array(offsets: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list of items per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def span_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array with one list of (`start`, `end`) structs per group."""
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    return list_array(offsets, pa.StructArray.from_arrays(bounds, ["start", "end"]))


def find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values in `mask`, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array) -> tuple[np.ndarray, Spans]:
    """Split texts on ASCII whitespace and return their bytes and word spans."""
    data, offsets = text_bytes(texts)
    return data, find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the word offsets of each text."""
    data, words = split_words(texts)
    return hash_spans(data, words.starts, words.ends), words.offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs. The values in `first` must already be hashes."""
    return mix64((first + GOLDEN_RATIO_64) * GOLDEN_RATIO_64 + second)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in `data`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    head = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset] & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` hashes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
