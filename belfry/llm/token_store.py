"""Store a corpus as one stream of token ids, in compressed planes with a chunk index.

The stream is range-partitioned by `doc_id` into shards, and each shard is split into fixed-size
chunks; only its last chunk may be shorter. A store is a directory of two Parquet tables, so it
works on any file system Spark supports, and task retries cannot leave partial files:

- `chunks`: each chunk's compressed `planes` and the `documents` that overlap it, with offsets
  relative to the start of the shard.
- `index`: each chunk's `start` in the global stream, its sizes and its `doc_id` range. It is
  written last, so its presence marks the store as complete.
"""

import codecs
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from belfry.llm.planes import PLANE_BITS, from_planes, to_planes
from belfry.llm.segments import SegmentEncoder
from belfry.llm.texts import sanitize_text
from belfry.llm.workers import map_rows, ship_library

_DOCUMENT_TYPE = pa.struct(dict.fromkeys(["doc_id", "offset", "n_tokens"], pa.int64()))
_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "n_bytes": pa.int32(),
        "planes": pa.list_(pa.binary()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "n_tokens", "offset"], pa.int64()),
        "ids": pa.binary(),
    }
)
# Chunk rows are large, so read them in small batches and keep row groups small enough to prune.
_CHUNKS_PER_BATCH = 16
_ROW_GROUP_BYTES = 8 << 20
# Larger slices of text have a lower proportion of distinct segments to encode.
_SLICE_SIZE = 4 << 20
_SEGMENT_CACHE_SIZE = 400_000

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_BYTE_ALPHABET = "".join(
    chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)
)


@dataclass(frozen=True)
class ChunkLayout:
    """Chunk settings: token ids per chunk, bits per id in a plane (1 or 8), and zstandard level."""

    chunk_ids: int = 1 << 17
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self) -> None:
        if self.chunk_ids < 1 or self.plane_bits not in PLANE_BITS:
            raise ValueError(
                f"chunk_ids must be positive, and plane_bits one of {PLANE_BITS}"
            )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: ChunkLayout = ChunkLayout(),
) -> None:
    """Tokenize each full text, append `eos_id`, and write the ids in ascending `doc_id` order.

    `tokenizer_file` is a Hugging Face `tokenizers` file on the driver. The tokenizer adds no special
    tokens and encodes any in the input as ordinary text. A null or empty text produces only
    `eos_id`. Null `doc_id`s sort first, and rows with duplicate ids are all kept, ordered by text.
    Empty input gives an empty store. `path` must not already contain a store. Other columns are
    not stored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _ShardBuffer(TaskContext.get().partitionId(), layout)
        for batch in batches:
            encoded = _get_encoder(definition)(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.flatten().to_numpy().astype("<u4"), offsets[1:], eos_id
            )
            buffer.append(
                batch["doc_id"].to_pylist(), (np.diff(offsets) + 1).tolist(), ids
            )
            yield buffer.take_chunks(at_least=layout.chunk_ids)
        yield buffer.take_chunks(at_least=1)

    # Adding a text prefix to the partition key lets a skewed `doc_id` span several shards.
    sorted_df = (
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange("doc_id", substring("text", 1, 64))
        .sortWithinPartitions("doc_id", "text")
    )
    chunks = map_rows(
        sorted_df, encode_partition, from_arrow_schema(_CHUNK_SCHEMA), _SLICE_SIZE
    )
    chunks.write.options(
        **{"parquet.block.size": _ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1}
    ).parquet(f"{path}/chunks", compression="none")
    _build_chunk_index(_read_chunks(spark, path)).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each chunk's `shard`, in-shard `offset`, `start`, `n_ids`, `n_bytes` and doc id range."""
    return spark.read.parquet(f"{path}/index")


def read_tokens(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` in the stream, `n_tokens` and `ids`.

    `ids` is binary: little-endian unsigned 32-bit integers, including the EOS id. If `between` is
    set, only documents with a `doc_id` in that inclusive range are returned, and the index is used
    to prune chunks. Only documents that cross a chunk boundary are shuffled.
    """
    index, chunks = read_index(spark, path), _read_chunks(spark, path)
    documents = col("documents")
    if between:
        index = index.where(
            (index.last_doc_id >= between[0]) & (index.first_doc_id <= between[1])
        )
        chunks = _filter_chunks_by_index(chunks, index)
        documents = F.filter(documents, lambda doc: doc.doc_id.between(*between))
    # Small enough to collect: there is only one shard per write task.
    shards = index.groupBy("shard").agg(F.min(index.start - index["offset"]))
    shard_starts = spark.sparkContext.broadcast(dict(shards.collect()))

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNKS_PER_BATCH):
                rows = batch.slice(start, _CHUNKS_PER_BATCH).to_pylist()
                fragments = (
                    _iter_document_fragments(chunk, shard_starts.value[chunk["shard"]])
                    for chunk in rows
                )
                yield pa.RecordBatch.from_pylist(
                    [*itertools.chain(*fragments)], _FRAGMENT_SCHEMA
                )

    def read_fragments(complete: bool) -> DataFrame:
        start = col("offset")
        end = col("offset") + col("n_ids")
        matching_docs = F.filter(
            documents,
            lambda doc: ((doc.offset >= start) & (doc.offset + doc.n_tokens <= end))
            == complete,
        )
        filtered_df = chunks.withColumn("documents", matching_docs).where(
            size("documents") > 0
        )
        return filtered_df.mapInArrow(
            extract_fragments, from_arrow_schema(_FRAGMENT_SCHEMA)
        )

    ship_library(spark)
    merged_ids = aggregate(
        sort_array(collect_list(struct("offset", "ids"))),
        lit(b""),
        lambda ids, fragment: concat(ids, fragment.ids),
    )
    split_docs = read_fragments(complete=False).groupBy("doc_id", "start", "n_tokens")
    return (
        read_fragments(complete=True).drop("offset").union(split_docs.agg(merged_ids))
    )


class _ShardBuffer:
    """Buffers one shard's token ids until they are flushed as chunks."""

    def __init__(self, number: int, layout: ChunkLayout) -> None:
        self._number, self._layout = number, layout
        self._offset = 0
        self._ids = np.zeros(0, "<u4")
        self._documents: list[tuple[int | None, int, int]] = []

    def append(
        self, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray
    ) -> None:
        offsets = itertools.accumulate(lengths, initial=self._offset + len(self._ids))
        self._documents += zip(doc_ids, offsets, lengths, strict=False)
        self._ids = np.concatenate([self._ids, ids])

    def take_chunks(self, at_least: int) -> pa.RecordBatch:
        """Flush and return chunks while the buffer holds `at_least` or more token ids."""
        chunks = []
        while len(self._ids) >= at_least:
            ids, self._ids = np.split(self._ids, [self._layout.chunk_ids])
            planes = to_planes(ids, self._layout.plane_bits, self._layout.level)
            end = self._offset + len(ids)
            chunks.append(
                {
                    "shard": self._number,
                    "offset": self._offset,
                    "n_ids": len(ids),
                    "plane_bits": self._layout.plane_bits,
                    "n_bytes": sum(map(len, planes)),
                    "planes": planes,
                    "documents": [
                        (doc, pos, n) for doc, pos, n in self._documents if pos < end
                    ],
                }
            )
            self._documents = [
                (doc, pos, n) for doc, pos, n in self._documents if pos + n > end
            ]
            self._offset = end
        return pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _iter_document_fragments(chunk: dict, shard_start: int) -> Iterator[dict]:
    """Decode a chunk and yield its fragment of each document."""
    ids = from_planes(chunk["planes"], chunk["plane_bits"], chunk["n_ids"])
    for document in chunk["documents"]:
        start = document["offset"] - chunk["offset"]
        yield document | {
            "start": shard_start + document["offset"],
            "offset": chunk["offset"],
            "ids": ids[max(start, 0) : start + document["n_tokens"]].tobytes(),
        }


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(f"{path}/chunks")


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    chunk_stats = chunks.select(
        "shard",
        "offset",
        "n_ids",
        "n_bytes",
        array_min("documents.doc_id").alias("first_doc_id"),
        array_max("documents.doc_id").alias("last_doc_id"),
    )
    joined_df = chunk_stats.join(
        shard_sizes.select("shard", shard_start.alias("start")), "shard"
    )
    return joined_df.withColumn("start", col("start") + col("offset"))


def _filter_chunks_by_index(chunks: DataFrame, index: DataFrame) -> DataFrame:
    """Filter chunks to the range spanned by `index`, in a form that allows predicate pushdown."""
    chunk_key = struct("shard", "offset")
    first, last = index.agg(F.min(chunk_key), F.max(chunk_key)).first()
    if first is None:
        return chunks.limit(0)
    shard, offset = col("shard"), col("offset")
    return chunks.where(
        shard.between(first.shard, last.shard)
        & ((shard > first.shard) | (offset >= first.offset))
        & ((shard < last.shard) | (offset <= last.offset))
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: Broadcast) -> Callable[[pa.Array], pa.ListArray]:
    """Build one encoder per worker process, with a segment cache for plain byte-level tokenizers."""
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_segment(segment: str) -> list[int]:
        if not segment.removeprefix(" ").isalpha():
            return encode_text(segment)
        # An alphabetic word is a single match of the split pattern, so skip pre-tokenization.
        word, _ = codecs.charmap_decode(segment.encode(), "strict", _BYTE_ALPHABET)
        return [token.id for token in tokenize_word(word)]

    def encode_batch(
        encode_fn: Callable[[str], list[int]], texts: pa.Array
    ) -> pa.ListArray:
        return pa.array(
            map(encode_fn, texts.to_numpy(zero_copy_only=False)), pa.list_(pa.int32())
        )

    if _splits_by_pattern(tokenizer):
        return SegmentEncoder(
            partial(encode_batch, encode_segment), _SEGMENT_CACHE_SIZE
        ).encode
    return partial(encode_batch, encode_text)


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    """Return whether the byte-level regex split is the only preprocessing before BPE merges."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
