"""Byte-level BPE encoding and decoding from a tokenizer file, using a pair occurrence index.

Each task splits its texts into words and passes the distinct words to `pair_index`, which applies
the merges to all of them at once. Partitions are processed in batches of several megabytes, which
bounds memory while still vectorizing each merge rank over many positions. No shuffle is needed.

Token IDs and decoded texts match those of the `tokenizers` library, without truncation, padding or
the special tokens that a post-processor would add.
"""

import itertools
import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers.pre_tokenizers import ByteLevel

from belfry.llm import arrays
from belfry.llm.pair_index import Merges, merge_words
from belfry.llm.segments import SegmentEncoder
from belfry.llm.texts import pack_row, unpack_row, sanitize_text
from belfry.llm.workers import map_values

_SLICE_SIZE = 1 << 22
_SEGMENT_CACHE_SIZE = 200_000

# Matches segments that are one word in every Unicode version: Latin letters, digits or punctuation.
_PLAIN_WORD = r"^ ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[[:punct:]]+)$"


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules defined by a tokenizer file.

    Attributes:
        spellings: Token bytes, indexed by token ID; None for unused IDs.
        byte_ids: The token ID of each single byte.
        merges: The merge rules, ordered by rank.
        markers: The IDs of the added tokens that are matched wherever they appear in a text.
    """

    spellings: list[bytes | None]
    byte_ids: np.ndarray
    merges: Merges
    markers: dict[bytes, int]


def read_vocabulary(path: str, match_special_tokens: bool = True) -> Vocabulary:
    """Read a `tokenizers` JSON file on the driver, rejecting anything but plain byte-level BPE.

    If `match_special_tokens` is false, special tokens in the input are encoded as ordinary text.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = config["model"]["vocab"]
    added_tokens = config["added_tokens"]
    byte_chars = _bytes_to_unicode()
    byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in ids.items()
    }
    id_to_bytes |= {token["id"]: token["content"].encode() for token in added_tokens}
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    )
    return Vocabulary(
        spellings=[
            id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_ids=np.array([ids[char] for char in byte_chars]),
        merges=Merges(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        ),
        markers={
            id_to_bytes[token["id"]]: token["id"]
            for token in added_tokens
            if match_special_tokens or not token["special"]
        },
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with each text's untruncated token IDs, empty for null or empty text.

    All rows are preserved, including duplicates, and empty input gives empty output. An existing
    `ids` column is replaced; other columns pass through.
    """
    ids = _apply_codec(_Codec.encode, docs, sanitize_text(), vocabulary, "array<int>")
    return docs.withColumn("ids", ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the text of each row's `ids`, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8
    becomes U+FFFD. All rows are preserved. An existing `decoded` column is replaced; other columns
    pass through.
    """
    ids = coalesce("ids", array().cast("array<int>"))
    return encoded.withColumn(
        "decoded", _apply_codec(_Codec.decode, encoded, ids, vocabulary, "string")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python process per task instead of two."""
    result_type = "ids array<int>, decoded string"
    round_trip = _apply_codec(
        _Codec.round_trip, docs, sanitize_text(), vocabulary, result_type
    )
    rows = docs.select(pack_row(), round_trip.alias("both")).select("row", "both.*")
    return unpack_row(rows, "ids", "decoded")


class _Codec:
    """Vectorized BPE encoder and decoder for Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._spellings = pa.array(
            [*vocabulary.spellings, b""], pa.large_binary()
        ).fill_null(b"")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._segments = SegmentEncoder(self._encode_segments, _SEGMENT_CACHE_SIZE)
        longest_first = sorted(vocabulary.markers, key=len, reverse=True)
        self._marker = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts at added tokens, encode the parts, and reassemble the IDs per text."""
        data, offsets = arrays.text_bytes(texts)
        matches = [
            (*match.span(), self._vocabulary.markers[bytes(match[0])])
            for start, end in itertools.pairwise(offsets.tolist())
            for match in self._marker.finditer(data, start, end)
        ]
        starts, ends, added_ids = np.array(matches, np.int64).reshape(-1, 3).T
        boundaries = np.unique(np.concatenate([offsets, starts, ends]))
        parts = self._segments.encode(arrays.binary_array(boundaries, data))
        added_parts = arrays.list_array(
            np.arange(len(matches) + 1), added_ids.astype(np.int32)
        )
        indices = np.arange(len(parts))
        indices[np.searchsorted(boundaries, starts)] = len(parts) + np.arange(
            len(matches)
        )
        parts = pa.concat_arrays([parts, added_parts]).take(indices)
        return arrays.list_array(
            parts.offsets.take(np.searchsorted(boundaries, offsets)), parts.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, byte_offsets = arrays.text_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        id_offsets = arrays.counts_to_offsets(pc.list_value_length(id_lists).to_numpy())
        texts = arrays.binary_array(byte_offsets[id_offsets], data)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        id_lists = self.encode(texts)
        return pa.StructArray.from_arrays(
            [id_lists, self.decode(id_lists)], ["ids", "decoded"]
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = arrays.text_bytes(segments)
        word_offsets = np.union1d(offsets, self._inner_cuts(segments, offsets))
        vocabulary = self._vocabulary
        ids, id_offsets = merge_words(
            vocabulary.byte_ids[data], word_offsets, vocabulary.merges
        )
        return arrays.list_array(
            id_offsets[np.searchsorted(word_offsets, offsets)], ids
        )

    def _inner_cuts(self, segments: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Find word end offsets within segments, relying on `tokenizers` to classify characters."""
        needs_split = pc.invert(pc.match_substring_regex(segments, _PLAIN_WORD))
        starts = offsets[np.flatnonzero(needs_split)].tolist()
        word_ends = []
        for offset, segment in zip(
            starts, segments.filter(needs_split).to_pylist(), strict=True
        ):
            for word, _ in self._splitter.pre_tokenize_str(segment):
                word_ends.append(offset := offset + len(word))
        return np.array(word_ends, np.int64)


def _apply_codec(
    method: Callable[[_Codec, pa.Array], pa.Array],
    rows: DataFrame,
    values: Column,
    vocabulary: Vocabulary,
    result_type: str,
) -> Column:
    broadcast_vocabulary = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def process_batch(batch: pa.Array) -> pa.Array:
        return method(_get_codec(broadcast_vocabulary), batch)

    return map_values(
        rows.sparkSession, values, process_batch, result_type, _SLICE_SIZE
    )


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Broadcast) -> _Codec:
    """Return one codec per worker process, so its segment cache is reused across tasks."""
    return _Codec(vocabulary.value)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its tokenizer file character: itself if printable, else U+0100 onward."""
    substitutes = map(chr, itertools.count(0x100))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type")
        == (config["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )
