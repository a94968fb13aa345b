"""Tests for skew-safe join operators against brute-force pairwise comparisons."""

import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from belfry.operators.intervals import count_covering_intervals, interval_join
from belfry.operators.joins import skew_safe_lookup, salted_join
from belfry.operators.spelling import find_similar_words
from belfry.operators.substrings import count_substring_matches
from tests.support import collect_multiset, collect_by_key, make_df


def random_text(rng: random.Random, alphabet: str, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


@pytest.mark.parametrize("rows_per_slice", [4, 26, 1000])
def test_salted_join_matches_unsalted_join(spark, rows_per_slice):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["warm", "warm", "cold", None]
    left_df = make_df(
        spark, "key string, a int", [(rng.choice(keys), n % 40) for n in range(60)]
    )
    right_df = make_df(
        spark, "key string, b int", [(rng.choice(keys), n) for n in range(30)]
    )
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_slice)
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("keys", [1, 30])
def test_salted_join_distributes_output_across_partitions(spark, keys):
    df = spark.range(0, 600, numPartitions=1).withColumn("key", col("id") % keys)
    joined_df = salted_join(
        df, df.withColumnRenamed("id", "other"), ["key"], rows_per_slice=50
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 600 / keys
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_lookup_preserves_rows_with_null_join_keys(spark):
    left_df = make_df(
        spark, "id int, key string", [(1, None), (2, None), (3, "a"), (4, "b")]
    )
    right_df = make_df(spark, "key string, value int", [("a", 7), (None, 8)])
    joined_df = skew_safe_lookup(left_df, right_df, ["key"], row_id="id")
    assert collect_by_key(joined_df, "id", "value") == {1: None, 2: None, 3: 7, 4: None}


def test_lookup_against_aggregate_allows_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(100_000).withColumn(
        "key", expr("if(id % 100 = 0, id, 0)")
    )
    joined_df = skew_safe_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_interval_join_matches_points_to_covering_intervals(spark):
    rng = random.Random(2)
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(8)] + [
        date.max
    ]
    points = [(key, day) for key in "abz" for day in days[::2]]
    intervals = [
        (
            rng.choice(["a", "b", None]),
            n,
            rng.choice([*days, None]),
            rng.choice([*days, None]),
        )
        for n in range(80)
    ]
    expected = Counter(
        (key, day, n)
        for key, day in points
        for interval_key, n, start, end in intervals
        if key == interval_key and start and start <= day <= (end or date.max)
    )
    input_dfs = (
        make_df(spark, "key string, day date", points),
        make_df(spark, "key string, n int, start date, end date", intervals),
    )
    columns = ("key", "day", "start", "end")
    assert (
        collect_multiset(interval_join(*input_dfs, *columns), "key", "day", "n")
        == expected
    )
    interval_counts = Counter((key, day) for key, day, _ in expected)
    assert collect_multiset(count_covering_intervals(*input_dfs, *columns)) == Counter(
        (*point, interval_counts[point]) for point in points
    )


def test_substring_counts_with_wildcards(spark):
    rng = random.Random(3)
    texts = [random_text(rng, "aab\\%😀\n", 30) for _ in range(60)]
    texts += [*texts[:9], "", None, "b" * 300 + "needle at the very end"]
    patterns = [random_text(rng, "aab\\%_😀", 6) for _ in range(150)]
    patterns += [
        "",
        "%",
        "_" * 25,
        "_" * 400,
        None,
        "A",
        "needle at the very end",
        texts[0],
    ]

    def count_matches(pattern: str) -> int:
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )
        regex = re.sub(r"^(\.\*)+", "", regex)
        return sum(
            text is not None and bool(re.search(regex, text, re.DOTALL))
            for text in texts
        )

    expected_counts = {
        pattern: count_matches(pattern) for pattern in set(patterns) - {None}
    }
    counts_df = count_substring_matches(
        make_df(spark, "name string", [(pattern,) for pattern in patterns]),
        make_df(spark, "list string", [(text,) for text in texts]),
    )
    assert collect_by_key(counts_df, "pattern", "matches") == {
        key: n for key, n in expected_counts.items() if n
    }


def test_substring_matching_finds_all_names_in_long_list(spark):
    names = [f"Village number {number:05d} é" for number in range(5_000)]
    counts_df = count_substring_matches(
        make_df(
            spark, "name string", [(name,) for name in [*names, "Village number 99999"]]
        ),
        make_df(spark, "list string", [(",".join(names),)]),
    )
    assert collect_by_key(counts_df, "pattern", "matches") == dict.fromkeys(names, 1)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("direct_comparison_words", [0, 1000])
def test_similar_words_match_brute_force_with_and_without_prefilter(
    spark, direct_comparison_words
):
    rng = random.Random(4)
    alphabet = "abcé😀"

    def apply_random_edits(word: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + random_text(rng, alphabet, 1)
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    left_rows = [(rng.choice("xy"), random_text(rng, alphabet, 14)) for _ in range(200)]
    right_rows = [
        (block, apply_random_edits(word)) for block, word in left_rows * 3
    ] + [("z", "ab")]
    pairs = {
        (left_block, left_word, right_word, edit_distance(left_word, right_word))
        for left_block, left_word in left_rows
        for right_block, right_word in right_rows
        if left_block == right_block
    }
    matches_df = find_similar_words(
        make_df(spark, "block string, word string", [*left_rows, ("x", None)]),
        make_df(spark, "block string, word string", right_rows),
        direct_comparison_words,
    )
    assert collect_multiset(matches_df) == Counter(
        pair for pair in pairs if pair[-1] in (1, 2)
    )
