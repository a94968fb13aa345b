"""Byte-level BPE encoding and decoding of documents, both implemented as tree reductions.

Encoding recursively joins the encodings of each half (see `bpe_tree`), and decoding concatenates
token bytes pairwise. Documents are processed independently, so no shuffle is needed.
"""

import base64
from collections.abc import Callable, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from belfry.llm.arrays import counts_to_offsets, text_bytes
from belfry.llm.bpe_tree import TreeEncoder
from belfry.llm.segments import SegmentEncoder
from belfry.llm.texts import pack_row, unpack_row, sanitize_text
from belfry.llm.workers import map_values

_SEGMENT_CACHE_SIZE = 200_000
# Vectorization only pays off when a slice contains many thousands of uncached segments.
_SLICE_SIZE = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the driver. Each line holds a base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not give every byte a rank")
    return ranks


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add an `ids` column with the token IDs of each full text, without special tokens.

    Null or empty text yields an empty array. All rows are kept, including duplicates, with no
    shuffle. Empty input yields empty output. Other columns pass through unless named `ids`.
    """
    return docs.withColumn(
        "ids", _apply_codec(_Codec.encode, docs, sanitize_text(), ranks, "array<int>")
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's `ids` into a binary `decoded` column.

    A null array decodes to empty bytes. An array with a null or unknown ID decodes to null. Empty
    input yields empty output. Other columns pass through unless named `decoded`.
    """
    ids = coalesce("ids", array().cast("array<int>"))
    return encoded.withColumn(
        "decoded", _apply_codec(_Codec.decode, encoded, ids, ranks, "binary")
    )


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python process per task instead of two."""
    result = _apply_codec(
        _Codec.round_trip,
        docs,
        sanitize_text(),
        ranks,
        "ids array<int>, decoded binary",
    )
    packed = docs.select(pack_row(), result.alias("both")).select("row", "both.*")
    return unpack_row(packed, "ids", "decoded")


class _Codec:
    """Batch BPE encoder and decoder for Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        encoder = TreeEncoder(ranks)
        self._tokens = encoder.vocabulary
        self._segments = SegmentEncoder(encoder.encode_texts, _SEGMENT_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._segments.encode(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        leaves = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        counts = pc.list_value_length(id_lists).to_numpy()
        null_offsets = np.searchsorted(
            np.flatnonzero(leaves.is_null()), counts_to_offsets(counts)
        )
        return pc.if_else(
            np.diff(null_offsets) == 0, _tree_concatenate(leaves, counts), None
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        id_lists = self.encode(texts)
        return pa.StructArray.from_arrays(
            [id_lists, self.decode(id_lists)], ["ids", "decoded"]
        )


def _apply_codec(
    method: Callable[[_Codec, pa.Array], pa.Array],
    df: DataFrame,
    values: Column,
    ranks: Mapping[bytes, int],
    result_type: str,
) -> Column:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(dict(ranks))

    def process_batch(batch: pa.Array) -> pa.Array:
        return method(_get_codec(broadcast_ranks), batch)

    return map_values(df.sparkSession, values, process_batch, result_type, _SLICE_SIZE)


def _tree_concatenate(leaves: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate adjacent nodes level by level, reducing each row's `counts` leaves to one root.

    The leaves are contiguous in one buffer, so joining two nodes just drops their shared offset.
    """
    data, offsets = text_bytes(leaves)
    while counts.max(initial=0) > 1:
        children = counts_to_offsets(counts)
        counts = (counts + 1) // 2
        parents = counts_to_offsets(counts)
        left_idx = np.repeat((children - 2 * parents)[:-1], counts) + 2 * np.arange(
            parents[-1]
        )
        offsets = np.append(offsets[left_idx], offsets[-1])
    roots = pa.py_buffer(offsets[counts_to_offsets(counts)].astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, roots, pa.py_buffer(data)]
    )


@lru_cache(maxsize=1)
def _get_codec(ranks: Broadcast) -> _Codec:
    """Return one codec per worker process, so its segment cache is reused across tasks."""
    return _Codec(ranks.value)
