"""Bit-plane and byte-plane compression for blocks of token ids.

A plane holds the same bit or byte of every id in a block. Small ids are the most common, so the
high-order planes are nearly constant and compress much better separately than interleaved with the
low-order ones. Planes above the highest set bit of the block's largest id are not stored.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

# Supported plane widths, in bits per id.
PLANE_BITS = (1, 8)


def to_planes(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Compress each plane into a checksummed Zstandard frame, least significant plane first."""
    compress = zstandard.ZstdCompressor(level, write_checksum=True).compress
    shifts = range(0, int(ids.max(initial=0)).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [
        compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        for plane in planes
    ]


def from_planes(frames: Sequence[bytes], plane_bits: int, count: int) -> np.ndarray:
    """Decompress a block's frames into `count` little-endian unsigned 32-bit ids."""
    ids = np.zeros(count, "<u4")
    for plane_idx, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        values = np.unpackbits(plane, count=count) if plane_bits == 1 else plane
        ids |= values.astype("<u4") << plane_idx * plane_bits
    return ids
