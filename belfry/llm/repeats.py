"""Exact substring deduplication across a corpus, using recompression.

A window is a fixed number of consecutive words in one document. It is a duplicate if the same word
sequence starts at any other position. Windows are classified in rounds of corpus-wide counting:

1. Count short symbols, about one per ten words. If a symbol is unique, so is every window that
   contains its extent. The other windows remain candidates, as spans with no unique symbol.
2. Recompress the candidate spans into symbols several windows long. The windows that start in a
   symbol form a block, keyed by a hash of the symbol sequence that covers them. A repeated hash
   confirms all windows in its blocks as duplicates. One of those blocks is carried forward as a
   witness, because part of it may also occur in a block with a different hash. Blocks with a
   unique hash are carried forward too.
3. Repeat at half that level, and then at level 0, where a block is a single window.

Counts are never joined back to all occurrences. Each hash keeps only its first location, so a
passage in a third of all documents is aggregated to one row per task, and then to one witness.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    struct,
    xxhash64,
)

from belfry.llm import arrays
from belfry.llm.recompression import (
    level_for_length,
    find_long_symbols,
    recompress,
    sequence_halves,
)
from belfry.llm.texts import sanitize_text
from belfry.llm.workers import map_rows, map_values

# Rows are keyed by document id and text hash. Rows with the same key get the same result.
_ROW_KEY = ["doc", "version"]
# `windows` packs a window range: the start index in the high 32 bits, the count in the low 32.
_LOCATION_SCHEMA = "doc long, version int, windows long"
_SYMBOL_SCHEMA = f"{_LOCATION_SCHEMA}, name long"
_BLOCK_SCHEMA = f"{_SYMBOL_SCHEMA}, proof int, is_witness boolean"
_RESULT_FIELDS = {
    "n_words": "long",
    "n_removed": "long",
    "kept_text": "string",
    "removed": "array<struct<start: int, end: int>>",
}


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove duplicate passages, adding `n_words`, `n_removed`, `kept_text` and `removed`.

    Every word covered by a duplicate sequence of `window` words is removed from all occurrences,
    including those within one document or in duplicate rows. `kept_text` is the remaining words
    joined by single spaces, and `removed` lists the half-open ranges of removed word indices.
    Words are split on ASCII whitespace and compared exactly. A null text has no words. All rows
    are preserved, texts are never truncated, and empty input gives empty output. Other columns
    pass through unless their names collide with a result column.
    """
    if window < 1:
        raise ValueError("window must be positive")
    reserved_cols = ["doc_id", "text", *_RESULT_FIELDS]
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in reserved_cols
    ]
    # Put the join keys first: joins move them there, and shuffle reuse needs the same column order.
    rows = docs.select(
        coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("doc"),
        F.hash("text").alias("version"),
        "doc_id",
        "text",
        struct(*(struct("*")[name].alias(name) for name in passthrough_cols)).alias(
            "others"
        ),
    )
    text = sanitize_text().alias("text")

    def dedupe_batch(values: pa.Array) -> pa.Array:
        return _remove_repeated_windows(
            values.field("text"), values.field("cleared"), window
        )

    symbols = _map_text_batches(
        rows, [], partial(_extract_symbols, window=window), _SYMBOL_SCHEMA
    )
    unique_df = _lone_windows(
        symbols.withColumn("is_witness", lit(False)), ["name"], "cleared"
    )
    rows = rows.join(unique_df, _ROW_KEY, "left")
    rows = rows.join(_verify_unique_windows(rows, window), _ROW_KEY, "left")

    unique_ranges = flatten(array_compact(array("cleared", "verified"))).alias(
        "cleared"
    )
    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    result = map_values(
        docs.sparkSession, struct(text, unique_ranges), dedupe_batch, result_type
    )
    return rows.withColumn("result", result).select(
        "doc_id", "text", "others.*", "result.*"
    )


def _verify_unique_windows(rows: DataFrame, window: int) -> DataFrame:
    """Collect each row's unique windows that are not already in `cleared` into `verified`."""
    max_level = level_for_length(3 * window)
    verdicts = []

    def build_blocks(level: int) -> DataFrame:
        batch_fn = partial(
            _extract_blocks, verdicts=tuple(verdicts), level=level, window=window
        )
        return _map_text_batches(rows, verdicts or ["cleared"], batch_fn, _BLOCK_SCHEMA)

    for level in (max_level, max_level // 2):
        rows = rows.join(
            _select_first_blocks(build_blocks(level), f"level_{level}"), _ROW_KEY
        )
        verdicts.append(f"level_{level}")
    return _lone_windows(build_blocks(0), ["name", "proof"], "verified")


def _map_text_batches(
    rows: DataFrame,
    range_cols: list[str],
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `batch_fn` to Arrow batches of row keys, sanitized texts and `range_cols`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(batch_fn, batches)

    # Select the same columns as the final join so all rounds can reuse one shuffle of the texts.
    texts = rows.select(*_ROW_KEY, "doc_id", sanitize_text().alias("text"), *range_cols)
    return map_rows(texts, map_partition, schema)


def _select_first_blocks(blocks: DataFrame, column: str) -> DataFrame:
    """Collect, per row, the window range of each hash's first block, negated if the hash repeats.

    The first block is the one with the minimum location, so task retries pick the same witnesses.
    """
    counts_df = blocks.groupBy("name", "proof").agg(
        count("*").alias("places"), F.min(struct(*_ROW_KEY, "windows")).alias("first")
    )
    grouped = counts_df.select("places", "first.*").groupBy(_ROW_KEY)
    return grouped.agg(
        collect_list(expr("if(places = 1, windows, -windows)")).alias(column)
    )


def _lone_windows(places: DataFrame, name: list[str], column: str) -> DataFrame:
    """Collect, per row, the non-witness window ranges whose key (the `name` columns) is unique."""
    counts_df = places.groupBy(name).agg(
        expr("sum(if(is_witness, 2, 1)) as places"),
        *(F.min(col_name).alias(col_name) for col_name in (*_ROW_KEY, "windows")),
    )
    grouped = counts_df.filter("places = 1").groupBy(_ROW_KEY)
    return grouped.agg(collect_list("windows").alias(column))


def _extract_symbols(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return each long symbol with the windows that contain its extent, skipping any with none."""
    words, offsets = arrays.hash_words(batch["text"])
    symbols = find_long_symbols(words, shortest=round(window / 6), widest=window)
    row_idx = arrays.owners(offsets)[symbols.start]
    first = np.maximum(symbols.extent_end - window, offsets[row_idx])
    last = np.minimum(symbols.extent_start, offsets[row_idx + 1] - window)
    windows = (first - offsets[row_idx] << 32) + (last - first + 1)
    return _places(batch, row_idx, windows, name=symbols.name.view(np.int64)).filter(
        first <= last
    )


def _extract_blocks(
    batch: pa.RecordBatch, verdicts: tuple[str, ...], level: int, window: int
) -> pa.RecordBatch:
    """Group the candidate windows from the last `verdicts` column into hashed blocks at `level`."""
    words, offsets = arrays.hash_words(batch["text"])
    is_witness = np.zeros(len(words), bool)
    for column in verdicts:
        starts, ends, is_duplicate = _unpack_ranges(offsets, batch[column])
        is_candidate = arrays.coverage_mask(starts, ends, len(words))
        is_witness |= arrays.coverage_mask(
            starts[is_duplicate], ends[is_duplicate], len(words)
        )
    if not verdicts:
        is_candidate = _uncleared_window_mask(offsets, batch["cleared"], window)

    # Expand each run of windows into a span of words; `word_idx` maps back to the batch's words.
    starts, ends, run_offsets = arrays.find_true_runs(is_candidate, offsets)
    span_offsets = arrays.counts_to_offsets(ends - starts + window - 1)
    span_idx = arrays.owners(span_offsets)
    word_idx = np.arange(span_offsets[-1]) + (starts - span_offsets[:-1])[span_idx]
    symbol_hashes, positions = recompress(words[word_idx], span_offsets, level)

    windows_left = span_offsets[span_idx[positions] + 1] - window + 1 - positions
    block_starts = np.flatnonzero(windows_left > 0)
    counts = np.minimum(np.diff(positions, append=span_offsets[-1]), windows_left)[
        block_starts
    ]
    n_symbols = (
        np.searchsorted(positions, positions[block_starts] + counts + window - 1)
        - block_starts
    )
    head_hash, tail_hash = sequence_halves(symbol_hashes, block_starts, n_symbols)
    head_hash = arrays.combine_hashes(head_hash, counts.astype(np.uint64))

    first = word_idx[positions[block_starts]]
    row_idx = arrays.owners(run_offsets)[span_idx[positions[block_starts]]]
    return _places(
        batch,
        row_idx,
        (first - offsets[row_idx] << 32) + counts,
        name=arrays.combine_hashes(head_hash, tail_hash).view(np.int64),
        proof=arrays.combine_hashes(tail_hash, head_hash).astype(np.int32),
        is_witness=is_witness[first],
    )


def _places(
    batch: pa.RecordBatch, row_idx: np.ndarray, windows: np.ndarray, **names: np.ndarray
) -> pa.RecordBatch:
    keys = {col_name: batch[col_name].take(row_idx) for col_name in _ROW_KEY}
    return pa.record_batch({**keys, "windows": windows, **names})


def _unpack_ranges(offsets: np.ndarray, packed: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Unpack window ranges into batch-wide start and end word indices and an is-negated mask."""
    signed = packed.flatten().to_numpy()
    counts = pc.list_value_length(packed).fill_null(0).to_numpy()
    starts = np.repeat(offsets[:-1], counts) + (np.abs(signed) >> 32)
    return starts, starts + (np.abs(signed) & 0xFFFFFFFF), signed < 0


def _uncleared_window_mask(
    offsets: np.ndarray, unique_ranges: pa.ListArray, window: int
) -> np.ndarray:
    """Return a mask of the words that start a full window outside `unique_ranges`."""
    starts, ends, _ = _unpack_ranges(offsets, unique_ranges)
    in_bounds = np.arange(offsets[-1]) + window <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    return in_bounds & ~arrays.coverage_mask(starts, ends, offsets[-1])


def _remove_repeated_windows(
    texts: pa.Array, unique_ranges: pa.ListArray, window: int
) -> pa.StructArray:
    data, (starts, ends, offsets) = arrays.split_words(texts)
    duplicate_starts = np.flatnonzero(
        _uncleared_window_mask(offsets, unique_ranges, window)
    )
    is_removed = arrays.coverage_mask(
        duplicate_starts, duplicate_starts + window, len(starts)
    )
    kept_idx = np.flatnonzero(~is_removed)
    kept_offsets = np.searchsorted(kept_idx, offsets)

    boundaries = np.append(np.column_stack([starts, ends]), len(data)).astype(np.int32)
    words_and_gaps = pa.Array.from_buffers(
        pa.string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    span_starts, span_ends, span_offsets = arrays.find_true_runs(is_removed, offsets)
    doc_starts = offsets[arrays.owners(span_offsets)]
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            np.diff(offsets - kept_offsets),
            pc.binary_join(
                arrays.list_array(kept_offsets, words_and_gaps.take(2 * kept_idx)), " "
            ),
            arrays.span_lists(
                span_offsets, span_starts - doc_starts, span_ends - doc_starts
            ),
        ],
        list(_RESULT_FIELDS),
    )
