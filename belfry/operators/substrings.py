"""Count the texts that contain each of many patterns, without a cross join.

A text can match a pattern only if it contains all of the pattern's literal n-grams. Each pattern
uses its rarest n-gram as an anchor, an equi-join finds the texts containing that anchor, and only
those candidates are checked against the full pattern. Neither side has to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    concat,
    count,
    explode,
    least,
    length,
    like,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from belfry.operators.joins import (
    skew_safe_lookup,
    repartition_for_fanout,
    salted_join,
    union_all,
)
from belfry.scratch import materialize, materialize_with_metrics

# Allowed anchor lengths. Longer anchors are more selective; each length in use adds one n-gram
# per character of text.
ANCHOR_WIDTHS = (1, 2, 4, 8, 16)

# Substring extraction is linear in the offset, so texts are first split into chunks of this size.
CHUNK_SIZE = 64


def count_substring_matches(patterns_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Count the matching texts (`matches`) per distinct `pattern`, omitting unmatched patterns.

    Both inputs have one string column; nulls never match. Matching is case-sensitive. In a pattern,
    `%` matches any sequence of characters and `_` any single one; everything else is literal.
    """
    patterns_df = _with_surrogate_id(
        patterns_df.toDF("pattern").dropna().distinct(), "pattern_id"
    )
    distinct_texts_df = (
        texts_df.toDF("text").dropna().groupBy("text").agg(count("*").alias("copies"))
    )
    texts_df = _with_surrogate_id(distinct_texts_df, "text_id")
    has_literal = col("pattern").rlike("[^%_]")
    return union_all(
        [
            _count_by_anchor(patterns_df.filter(has_literal), texts_df),
            _count_by_length(patterns_df.filter(~has_literal), texts_df),
        ]
    )


def _with_surrogate_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a compact surrogate id so that n-gram rows need not carry the full string."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()), "numbered")


def _count_by_anchor(patterns_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    literals_df = patterns_df.withColumn("literal", explode(split("pattern", "[%_]+")))
    valid_widths = F.filter(
        lit(list(ANCHOR_WIDTHS)), lambda width: width <= length("literal")
    )
    literal_widths_df = literals_df.filter("literal != ''").withColumn(
        "width", array_max(valid_widths)
    )
    pattern_ngrams_df, metrics = materialize_with_metrics(
        _explode_ngrams(literal_widths_df, "literal").select(
            "pattern_id", "width", "piece"
        ),
        "pattern-pieces",
        widths=collect_set("width"),
    )
    widths = lit(sorted(metrics["widths"])).cast("array<int>")
    text_ngrams_df = _explode_ngrams(
        repartition_for_fanout(texts_df, "text_id").withColumn(
            "width", explode(widths)
        ),
        "text",
    )
    # Only pattern n-grams can be anchors, so drop the rest before materializing and counting.
    text_ngrams_df = skew_safe_lookup(
        text_ngrams_df,
        pattern_ngrams_df.select("piece").distinct(),
        ["piece"],
        "left_semi",
    )
    text_ngrams_df = materialize(
        text_ngrams_df.select("text_id", "piece"), "text-pieces"
    )

    # An n-gram found in no text has a null count, which sorts first and yields no candidates.
    anchors_df = (
        skew_safe_lookup(
            pattern_ngrams_df, text_ngrams_df.groupBy("piece").count(), ["piece"]
        )
        .groupBy("pattern_id")
        .agg(F.min(struct("count", "piece"))["piece"].alias("piece"))
    )
    anchors_df = materialize(anchors_df, "anchors")
    candidates_df = skew_safe_lookup(
        text_ngrams_df, anchors_df.select("piece").distinct(), ["piece"], "left_semi"
    )
    candidates_df = materialize(candidates_df.distinct(), "anchor-holders")
    return (
        salted_join(anchors_df, candidates_df, ["piece"])
        .join(patterns_df, "pattern_id")
        .join(texts_df, "text_id")
        .filter(_contains(col("text"), col("pattern")))
        .groupBy("pattern")
        .agg(F.sum("copies").alias("matches"))
    )


def _count_by_length(patterns_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Count matches for wildcard-only patterns, which just need at least one character per `_`."""
    min_length_counts_df = (
        texts_df.groupBy(length("text").alias("length"))
        .agg(F.sum("copies").alias("copies"))
        .select(explode(sequence(lit(0), "length")).alias("needed"), "copies")
        .groupBy("needed")
        .agg(F.sum("copies").alias("matches"))
    )
    required_lengths_df = patterns_df.withColumn(
        "needed", length(replace("pattern", lit("%")))
    )
    return required_lengths_df.join(min_length_counts_df, "needed").select(
        "pattern", "matches"
    )


def _explode_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Explode `text_col` into one row per n-gram of length `width`, with its hash as `piece`."""
    overlapping_chunk_regex = (
        f"(?s)(?=(.{{1,{CHUNK_SIZE + max(ANCHOR_WIDTHS) - 1}}})).{{1,{CHUNK_SIZE}}}"
    )
    last_start = least(length("chunk") - col("width") + 1, lit(CHUNK_SIZE))
    return (
        df.withColumn(
            "chunk", explode(regexp_extract_all(text_col, lit(overlapping_chunk_regex)))
        )
        .filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .withColumn("piece", xxhash64(substr("chunk", "start", "width")))
    )


def _contains(text: Column, pattern: Column) -> Column:
    """Return whether `text` contains `pattern`. Only wildcard patterns incur a regex match."""
    escaped_pattern = replace(pattern, lit("\\"), lit("\\\\"))
    like_pattern = concat(lit("%"), escaped_pattern, lit("%"))
    has_wildcard = pattern.contains("%") | pattern.contains("_")
    return when(has_wildcard, like(text, like_pattern)).otherwise(
        text.contains(pattern)
    )
