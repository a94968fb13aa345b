"""Batch tokenization that encodes each distinct segment once and caches the result.

Byte-level BPE tokenizers split text on `SPLIT_PATTERN` before merging bytes. Two positions always
start a new match, regardless of context: the last whitespace character before non-whitespace, and
a non-letter after a letter. Splitting at these boundaries gives segments, roughly words, that can
be encoded independently. Most of them are cache hits.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from belfry.llm.arrays import binary_array, list_array, text_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_LENGTH = 48
# UTF-8 leading bytes of the control characters and of all Unicode whitespace.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class SegmentEncoder:
    """A caching encoder that calls `encode_fn` to get the int32 token ids of uncached segments.

    Caches up to about `cache_size` short segments, with their token ids packed as bytes.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.ListArray], cache_size: int
    ) -> None:
        self._encode_new = encode_fn
        self._cache_size = cache_size
        self._known = self._packed = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of token ids for each text."""
        data, offsets = text_bytes(texts)
        bounds = _find_safe_boundaries(data, offsets)
        n_cached = len(self._known)
        # Cached segments go first so they keep their dictionary indices and new ones are appended.
        segments = pa.concat_arrays(
            [self._known, binary_array(bounds, data)]
        ).dictionary_encode()
        new_ids = self._encode_new(
            segments.dictionary[n_cached:].cast(pa.large_string())
        )
        new_ids = binary_array(
            4 * new_ids.offsets.to_numpy().astype(np.int64), new_ids.values.to_numpy()
        )
        packed = pa.concat_arrays([self._packed, new_ids])
        self._remember(segments.dictionary, packed)
        ids, id_offsets = text_bytes(packed.take(segments.indices[n_cached:]))
        return list_array(
            id_offsets[np.searchsorted(bounds, offsets)] // 4, ids.view(np.int32)
        )

    def _remember(self, segments: pa.Array, packed: pa.Array) -> None:
        """Cache short segments. On overflow keep the older half, as frequent ones appear early."""
        if len(segments) > self._cache_size:
            segments = segments[: self._cache_size // 2]
            packed = packed[: self._cache_size // 2]
        is_cacheable = pc.less_equal(pc.binary_length(segments), _MAX_CACHED_LENGTH)
        self._known, self._packed = segments.filter(is_cacheable), packed.filter(
            is_cacheable
        )


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and the match starts that can be determined from ASCII bytes alone."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    is_boundary[spaces[~_MAY_START_SPACE[data[spaces + 1]]]] = True
    is_boundary[offsets - 1] = (
        False  # The lookahead from a text's last byte reads the next text.
    )
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
