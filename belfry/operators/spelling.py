"""Similarity join that finds words one or two edits apart without comparing all pairs.

Each word is split into segments. Two edits affect at most two segments, so a similar word still
contains all the others, each shifted by at most one position. A signature is a word with two
segments masked. Words that share a signature are candidates, verified by Levenshtein distance.
This is the partition filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011), with more
segments kept per signature so that it stays selective on short names.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    left,
    length,
    levenshtein,
    lit,
    right,
    substr,
    xxhash64,
)

from belfry.operators.joins import skew_safe_lookup, repartition_for_fanout, union_all
from belfry.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 5

# If one side of a block has at most this many words, direct comparison is cheaper per word than
# shuffling signatures. Larger blocks use the signature filter; both strategies find every pair.
DIRECT_COMPARISON_WORDS = 64


def find_similar_words(
    left_df: DataFrame,
    right_df: DataFrame,
    direct_comparison_words: int = DIRECT_COMPARISON_WORDS,
) -> DataFrame:
    """Return distinct (`block`, `left_word`, `right_word`) with a Levenshtein `distance` of 1 or 2.

    Both inputs have the columns `block` and `word`; only words in the same block are compared.
    """
    combined_df = union_all(
        [
            left_df.withColumn("is_left", lit(True)),
            right_df.withColumn("is_left", lit(False)),
        ]
    )
    words_df = combined_df.select("block", "word", "is_left").distinct()
    smaller_side_count = least(count_if("is_left"), count_if(~col("is_left")))
    block_sizes_df = words_df.groupBy("block").agg(
        smaller_side_count.alias("smaller_side")
    )
    common_blocks_df = block_sizes_df.filter("smaller_side > 0")
    words_df = materialize(
        skew_safe_lookup(words_df, common_blocks_df, ["block"], "inner"), "words"
    )

    is_small_block = col("smaller_side") <= direct_comparison_words
    left_words_df = words_df.filter("is_left")
    right_words_df = words_df.filter("not is_left")
    direct_pairs_df = _pairs(
        left_words_df.filter(is_small_block),
        right_words_df.filter(is_small_block),
        ["block"],
    )
    signature_pairs_df = _pairs(
        _compute_signatures(
            left_words_df.filter(~is_small_block), _build_masks(shifted=False)
        ),
        _compute_signatures(
            right_words_df.filter(~is_small_block), _build_masks(shifted=True)
        ),
        ["signature", "block"],
    )
    return union_all([direct_pairs_df, signature_pairs_df.distinct()])


def _pairs(left_df: DataFrame, right_df: DataFrame, join_keys: list[str]) -> DataFrame:
    distance = levenshtein("left_word", "right_word", MAX_EDITS)
    # Force a sort-merge join: Spark estimates one signature per word and would broadcast a side.
    return (
        left_df.select(*join_keys, col("word").alias("left_word"))
        .join(
            right_df.select(*join_keys, col("word").alias("right_word")).hint("merge"),
            join_keys,
        )
        .select("block", "left_word", "right_word", distance.alias("distance"))
        .filter("distance > 0")
    )


def _build_masks(shifted: bool) -> list[tuple[int, int, int, int]]:
    """Return every pair of segments to mask, with each segment's length change due to edits."""
    masks = []
    for first, second in combinations(range(SEGMENTS), 2):
        if not shifted:
            length_deltas = [(0, 0)]
        elif second == first + 1:
            # Adjacent segments form one masked range, which also covers two edits in one segment.
            length_deltas = [(0, delta) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
        else:
            length_deltas = list(product((-1, 0, 1), repeat=2))
        masks += [(first, second, *delta) for delta in length_deltas]
    return masks


def _compute_signatures(
    words_df: DataFrame, masks: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Compute a signature per word and mask by hashing the unedited word's unmasked segments."""
    first, second, first_delta, second_delta = (col("mask")[i] for i in range(4))
    unedited_length = length("word") - first_delta - second_delta

    def segment_start(segment: Column) -> Column:
        return floor(unedited_length * segment / SEGMENTS).cast("int")

    prefix = left("word", segment_start(first))
    middle = substr(
        "word",
        segment_start(first + 1) + first_delta + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = right("word", unedited_length - segment_start(second + 1))
    all_masks = expr(f"array({', '.join(f'array{mask}' for mask in masks)})")
    masked_df = repartition_for_fanout(words_df, "word").select(
        "block", "word", explode(all_masks).alias("mask")
    )
    return masked_df.withColumn(
        "signature", xxhash64(unedited_length, first, second, prefix, middle, suffix)
    )
