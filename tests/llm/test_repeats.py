"""Recompression hashes equal word sequences equally, and repeat removal matches brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from belfry.llm import repeats
from belfry.llm.arrays import mix64, hash_words
from belfry.llm.recompression import find_long_symbols, recompress, sequence_halves
from belfry.llm.repeats import remove_repeats
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    make_text,
    words,
)
from tests.support import collect_multiset, collect_rows

SHORT_TEXT_STRATEGY = st.lists(st.integers(1, 4), max_size=12)


def reference_repeats(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized_docs
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = Counter()
    for (doc_id, _), tokens, doc_ngrams in zip(
        rows, tokenized_docs, ngrams, strict=True
    ):
        repeat_starts = (i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1)
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        kept_text = b" ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        results[doc_id, len(tokens), len(removed_positions), kept_text.decode()] += 1
    return results


@settings(deadline=None, max_examples=300)
@given(
    SHORT_TEXT_STRATEGY,
    st.lists(st.integers(1, 4), min_size=20, max_size=60),
    SHORT_TEXT_STRATEGY,
)
def test_interior_symbols_are_independent_of_context(prefix, passage, suffix):
    def get_interior_symbols(text: list[int], start: int) -> set[tuple]:
        symbols = find_long_symbols(
            mix64(np.array(text, np.uint64)), shortest=3, widest=35
        )
        return {
            (symbol_hash, *(position - start for position in positions))
            for symbol_hash, *positions in zip(*symbols, strict=True)
            if positions[2] >= start and positions[3] <= start + len(passage)
        }

    assert get_interior_symbols(
        prefix + passage + suffix, len(prefix)
    ) == get_interior_symbols(passage, 0)


def test_identical_texts_get_identical_symbols_regardless_of_adjacent_texts():
    texts = [make_text(1, 500), "a a a", "a a", make_text(2, 90), make_text(1, 500)]
    hashes, offsets = hash_words(pa.array(texts))
    symbols, starts = recompress(hashes, offsets, levels=12)
    assert set(offsets[:-1]) <= set(starts)
    first, *_, last = np.split(symbols, np.searchsorted(starts, offsets[1:-1]))
    assert first.tolist() == last.tolist()
    assert len(first) < 40


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), min_size=1, max_size=20))
def test_fingerprints_match_iff_sequences_are_equal(symbols):
    starts, ends = np.triu_indices(len(symbols))
    halves = sequence_halves(
        mix64(np.array(symbols, np.uint64)), starts, ends - starts + 1
    )
    fingerprints = list(zip(*halves.tolist(), strict=True))
    sequences = [
        tuple(symbols[start : end + 1]) for start, end in zip(starts, ends, strict=True)
    ]
    assert (
        len(set(fingerprints))
        == len(set(sequences))
        == len(set(zip(fingerprints, sequences, strict=True)))
    )


def test_high_level_symbols_prune_duplicates_without_missing_excerpts(
    spark, monkeypatch
):
    passage = words(1, 1500)
    copies = [
        f"{make_text(100 + n, n % 5)} {' '.join(passage)} {make_text(200 + n, 9)}"
        for n in range(60)
    ]
    excerpts = [
        " ".join(passage[start : start + 34 + start % 3])
        for start in range(0, 1400, 100)
    ]
    rows = list(enumerate(copies + excerpts))
    original_fn = repeats._lone_windows
    captured_dfs = []

    def spy(positions_df, *args):
        captured_dfs.append(positions_df)
        return original_fn(positions_df, *args)

    monkeypatch.setattr(repeats, "_lone_windows", spy)
    result_df = remove_repeats(make_documents_df(spark, rows))
    actual = collect_multiset(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    assert actual == reference_repeats(rows, 35)
    assert captured_dfs[-1].count() < len(copies) * len(passage) / 10


@pytest.mark.parametrize("window", [35, 12, 1])
def test_remove_repeats_matches_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=200)),
        "ha " * window,
        "ho " * (window + 1),
        "x y " * 60,
    ]
    for seed in range(40):
        shared_text = make_text(seed, window + seed % 4 - 1)
        for separator in (" ", "\n"):
            prefix, suffix = (
                make_text(rng.randrange(10**6), rng.choice([0, 3, 50])) for _ in "ab"
            )
            texts.append(f"{prefix} {shared_text.replace(' ', separator)}\t{suffix}")
    texts.append(f"{make_text(77, 40)} between {make_text(77, 40)}")
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeats(make_documents_df(spark, rows), window)
    actual = collect_multiset(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    assert actual == reference_repeats(rows, window)


def test_rounds_reuse_a_single_text_shuffle(spark, tmp_path):
    make_documents_df(spark, [(1, make_text(1, 50))]).select(
        "doc_id", "text"
    ).write.parquet(f"{tmp_path}/docs")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = remove_repeats(session.read.parquet(f"{tmp_path}/docs"))
    # Expect one scan for the first round and one for the shuffle.
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    )


def test_reports_removed_ranges_and_handles_empty_input(spark):
    result_df = remove_repeats(
        make_documents_df(spark, [(1, "a b c x a b c"), (2, "y a b c")]), window=3
    )
    assert collect_rows(result_df.orderBy("doc_id"), "kept_text", "removed") == [
        ("x", [{"start": 0, "end": 3}, {"start": 4, "end": 7}]),
        ("y", [{"start": 1, "end": 4}]),
    ]
    assert_colliding_columns_preserved(result_df)
    assert collect_rows(remove_repeats(make_documents_df(spark, []))) == []
    assert collect_rows(
        remove_repeats(make_documents_df(spark, [(1, None)])), "kept_text"
    ) == [("",)]
