"""Detect periodic runs in text and collapse each to a single period.

Scraped boilerplate and degenerate model output often repeat a phrase many times. A *run* is a
maximal periodic span of words that is at least twice as long as its smallest period.

Every run contains a Lyndon word of its period's length that is the longest Lyndon word starting at
that position, under either the word ordering or its reverse (Bannai et al., "The 'Runs' Theorem").
This gives two candidates per position. Each is extended in constant time, to the right using the
text's suffix tree and to the left using the reversed text's. All runs are therefore found in
near-linear time, however repetitive the text. Documents are independent, so no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from belfry.llm import arrays
from belfry.llm.suffix_trees import END, SparseTable, SuffixTrees
from belfry.llm.texts import pack_row, unpack_row, sanitize_text
from belfry.llm.workers import map_values

_RESULT_SCHEMA = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>,"
    " collapsed_text string"
)
# Sized so that the suffix trees of one slice fit in the CPU cache.
_SLICE_SIZE = 1 << 17


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add each text's `n_words`, its `runs` of at least `min_length` words, and `collapsed_text`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs have a `start`,
    `length` and `period`, are sorted by start and then period, and may overlap. The collapsed text
    drops every word past the first period of any run and joins the rest with single spaces.

    A null or empty text has no words, no runs and an empty collapsed text. Texts of any length are
    processed whole, using about 400 bytes of memory per word. All rows are kept, including
    duplicates, and empty input gives empty output. Other columns pass through unless they share a
    name with an output column.
    """

    def collapse_batch(texts: pa.Array) -> pa.Array:
        return _collapse(texts, min_length)

    result = map_values(
        docs.sparkSession, sanitize_text(), collapse_batch, _RESULT_SCHEMA, _SLICE_SIZE
    )
    result_df = docs.select(pack_row(), result.alias("found")).select("row", "found.*")
    return unpack_row(result_df, "n_words", "runs", "collapsed_text")


def find_runs(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and period of every run in concatenated `END`-terminated texts."""
    forward_trees = SuffixTrees(symbols)
    root_starts, root_ends = _find_lyndon_roots(
        forward_trees.ranks, np.flatnonzero(symbols == END)
    )
    right_extensions = forward_trees.common_length(root_starts, root_ends)
    del forward_trees

    # Rotate so that an `END` precedes each text, making the reversed texts `END`-terminated too.
    reverse_trees = SuffixTrees(np.roll(symbols, 1)[::-1])
    last_idx = len(symbols) - 1
    left_extensions = reverse_trees.common_length(
        last_idx - root_starts, last_idx - root_ends
    )

    periods = root_ends - root_starts
    starts = root_starts - left_extensions
    lengths = left_extensions + periods + right_extensions
    run_idx = np.flatnonzero(lengths >= np.maximum(2 * periods, min_length))
    unique_idx = run_idx[
        np.unique(starts[run_idx] * len(symbols) + periods[run_idx], return_index=True)[
            1
        ]
    ]
    return starts[unique_idx], lengths[unique_idx], periods[unique_idx]


def _find_lyndon_roots(
    ranks: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the longest Lyndon word at each position, under both orderings.

    Each ends where the next smaller suffix starts. Those that reach the end of their text are
    excluded because they cannot be the first root of a run.
    """
    text_end_by_position = np.repeat(text_ends, np.diff(text_ends, prepend=-1))
    ends = np.stack([SparseTable(order).next_smaller() for order in (ranks, -ranks)])
    is_within_text = ends < text_end_by_position
    return np.nonzero(is_within_text)[1], ends[is_within_text]


def _collapse(texts: pa.Array, min_length: int) -> pa.StructArray:
    data, spans = arrays.split_words(texts)
    boundaries = np.append(np.column_stack([spans.starts, spans.ends]), len(data))
    words = arrays.binary_array(boundaries, data).take(2 * np.arange(len(spans.starts)))
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts, lengths, periods = find_runs(
        np.insert(word_ids, spans.offsets[1:], END), min_length
    )

    text_starts = spans.offsets + np.arange(len(spans.offsets))
    run_offsets = np.searchsorted(starts, text_starts)
    text_idx = arrays.owners(run_offsets)
    runs = pa.StructArray.from_arrays(
        [starts - text_starts[text_idx], lengths, periods],
        ["start", "length", "period"],
    )
    keep_mask = ~arrays.coverage_mask(
        starts - text_idx + periods, starts - text_idx + lengths, len(words)
    )
    collapsed_words = arrays.list_array(
        arrays.counts_to_offsets(keep_mask)[spans.offsets],
        words.filter(keep_mask).cast(pa.string()),
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(spans.offsets),
            arrays.list_array(run_offsets, runs),
            pc.binary_join(collapsed_words, " "),
        ],
        ["n_words", "runs", "collapsed_text"],
    )
