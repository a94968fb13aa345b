"""Tests for suffix trees and periodic run detection against brute-force references."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from belfry.llm.periodic_runs import collapse_runs, find_runs
from belfry.llm.queries import run_summary
from belfry.llm.suffix_trees import END, SparseTable, SuffixTrees
from belfry.llm.texts import WORD
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    make_text,
    sha256,
)
from tests.support import collect_multiset, collect_by_key, collect_rows

TEXTS_STRATEGY = st.lists(
    st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=4
)


def reference_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for every run, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = word_ids[period:] == word_ids[:-period]
        boundaries = np.flatnonzero(np.diff(matches, prepend=False, append=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for run in np.flatnonzero(lengths >= max(min_length, 2 * period)):
            periods.setdefault((int(starts[run]), int(lengths[run])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def reference_run_summary(doc_id: int | None, words: list[str]) -> tuple:
    """Return the expected `run_summary` row for a document."""
    runs = reference_runs(words, 12)
    dropped_positions = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    longest_run = max(runs, key=lambda run: run[1], default=None)
    return (
        doc_id,
        len(runs),
        *(
            (*longest_run, 1000 * longest_run[1] // longest_run[2])
            if runs
            else [None] * 4
        ),
        sha256(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256(
            " ".join(word for n, word in enumerate(words) if n not in dropped_positions)
        ),
    )


def concatenate_texts(texts: list[list[int]]) -> tuple[np.ndarray, list[int]]:
    """Return one array of END-terminated texts and the start offset of each text."""
    offsets = itertools.accumulate((len(text) + 1 for text in texts[:-1]), initial=0)
    return np.array([symbol for text in texts for symbol in (*text, END)]), list(
        offsets
    )


def fibonacci_word(min_length: int) -> str:
    previous, current = "b", "a"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@given(st.permutations(range(17)))
def test_next_smaller_matches_brute_force(values):
    smaller_positions = [
        [n for n in range(pos, 17) if values[n] < values[pos]] for pos in range(17)
    ]
    assert SparseTable(np.array(values)).next_smaller().tolist() == [
        min([*n, 17]) for n in smaller_positions
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_suffix_ranks_and_common_prefix_lengths_match_brute_force(texts):
    symbols, offsets = concatenate_texts(texts)
    trees = SuffixTrees(symbols)
    for text, offset in zip(texts, offsets, strict=True):
        positions = range(len(text) + 1)
        suffix_array = sorted(positions, key=lambda pos, text=text: text[pos:])
        assert (trees.ranks[offset + np.array(suffix_array)] - offset).tolist() == list(
            positions
        )
        pairs = np.array(list(itertools.permutations(positions, 2)), int).reshape(-1, 2)
        expected = [
            len(os.path.commonprefix([text[left:], text[right:]]))
            for left, right in pairs
        ]
        assert trees.common_length(*(offset + pairs.T)).tolist() == expected


def test_finds_each_run_once_in_all_short_binary_texts():
    texts = [
        list(text)
        for size in range(12)
        for text in itertools.product((0, 1), repeat=size)
    ]
    symbols, offsets = concatenate_texts(texts)
    expected = [
        (offset + start, length, period)
        for text, offset in zip(texts, offsets, strict=True)
        for start, length, period in reference_runs(text, 2)
    ]
    assert list(zip(*find_runs(symbols, 2), strict=True)) == expected


def test_long_repetition_is_detected_as_single_run():
    symbols, _ = concatenate_texts([[0] * 100_000 + [1, 2] * 100_000])
    runs = list(zip(*find_runs(symbols, 12), strict=True))
    assert runs == [(0, 100_000, 1), (100_000, 200_000, 2)]


def test_run_summary_matches_brute_force(spark):
    rng = random.Random(5)
    repeated_phrases = [
        " ".join(
            make_text(rng.random(), rng.randint(1, 9)).split() * rng.randint(1, 13)
        )
        for _ in range(300)
    ]
    texts = ["\n".join(repeated_phrases[n : n + 3]) for n in range(0, 300, 3)]
    texts += [" ".join(fibonacci_word(600)), f"{texts[0]} {texts[0]}\t{texts[0]}"]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = Counter(
        reference_run_summary(n, re.findall(WORD, text or "")) for n, text in rows
    )
    assert collect_multiset(run_summary(make_documents_df(spark, rows))) == expected


def test_collapse_requires_min_length_and_two_periods_and_keeps_first_period(spark):
    phrase = "a b c d e f g "
    texts = [
        "go " * 11,
        "so " + "go " * 12 + "on",
        phrase * 2,
        (phrase * 2)[:-2],
        "Go go " * 6,
    ]
    collapsed_df = collapse_runs(make_documents_df(spark, enumerate(texts)))
    assert collect_by_key(collapsed_df, "doc_id", "runs.period", "collapsed_text") == {
        0: ([], texts[0].strip()),
        1: ([1], "so go on"),
        2: ([7], phrase.strip()),
        3: ([], texts[3].strip()),
        4: ([2], "Go go"),
    }


def test_preserves_other_columns_without_shuffling(spark):
    docs = make_documents_df(spark, [(1, None)]).withColumns(
        {"runs": lit(7), "found": lit(7)}
    )
    collapsed_df = collapse_runs(docs)
    assert_colliding_columns_preserved(collapsed_df)
    assert collect_rows(collapsed_df, "found", "n_words", "runs", "collapsed_text") == [
        (7, 0, [], "")
    ]
    assert "Exchange" not in get_physical_plan(collapsed_df)
    assert collect_rows(collapse_runs(make_documents_df(spark, []))) == []
