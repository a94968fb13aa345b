"""Tests that pair-indexed BPE encoding and decoding match the `tokenizers` library."""

import itertools
import random
import sys
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from belfry.llm import indexed_bpe
from belfry.llm.indexed_bpe import decode, encode, encode_and_decode, read_vocabulary
from belfry.llm.pair_index import Merges, merge_words
from belfry.llm.queries import TOKENIZER_FILE, tokenizer_round_trip
from belfry.llm.segments import vocabulary_path
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    sha256,
)
from tests.support import collect_multiset, collect_by_key, make_df, collect_rows

PATH = vocabulary_path(TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(PATH)
VOCABULARY = read_vocabulary(PATH)

MERGE_RULES = [
    (0, 0, 3),
    (0, 1, 4),
    (3, 3, 5),
    (4, 4, 6),
    (3, 0, 7),
    (1, 4, 8),
    (2, 6, 9),
    (5, 7, 10),
]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def merged_one_by_one(word: list[int]) -> list[int]:
    """Repeatedly merge the lowest-ranked pair, breaking ties by leftmost position."""
    ranks = {rule[:2]: rank for rank, rule in enumerate(MERGE_RULES)}
    while candidates := [
        (ranks[p], pos) for pos, p in enumerate(itertools.pairwise(word)) if p in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], MERGE_RULES[rank][2], *word[pos + 2 :]]
    return word


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([0, 0, 0, 1, 1, 2]), max_size=25), max_size=6))
def test_indexed_merge_matches_naive_merge(words):
    ids = np.array(list(itertools.chain(*words)), int)
    merged, offsets = merge_words(
        ids, np.cumsum([0, *map(len, words)]), Merges(MERGE_RULES)
    )
    actual = [merged[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == list(map(merged_one_by_one, words))


def test_rejects_unsupported_merge_rules_and_vocabulary_files():
    with pytest.raises(ValueError, match="later merge"):
        Merges(MERGE_RULES[::-1])
    with pytest.raises(ValueError, match="two merges"):
        Merges([(0, 1, 2), (0, 1, 3)])
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(vocabulary_path("word_bpe_49k.json"))


def test_encoding_matches_reference_for_edge_cases_and_unicode(spark, monkeypatch):
    monkeypatch.setattr(indexed_bpe, "_SLICE_SIZE", 1 << 18)
    rng = random.Random(3)
    fragments = [
        *" \n\t\x1c\x85\xa0'sdtÉ×9٣.-=_日",
        "'ll",
        "  ",
        " the",
        "<|endoftext|>",
        "<|",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)]
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts += [
        "'s ".join(map(chr, code_points[n : n + 5000]))
        for n in range(0, len(code_points), 5000)
    ]
    texts += [fragment * 30_001 for fragment in ("=", "—", " ", "ab")]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = collect_rows(
        encode_and_decode(make_documents_df(spark, rows), VOCABULARY),
        "text",
        "ids",
        "decoded",
    )
    assert Counter(text for text, _, _ in actual) == Counter(text for _, text in rows)
    for text, ids, decoded in actual:
        assert (ids, decoded) == (reference_token_ids(text), text or "")


def test_special_token_matching_can_be_disabled(spark):
    docs = make_documents_df(spark, [(1, "<|endoftext|>")])
    assert collect_rows(encode(docs, VOCABULARY), "ids") == [([50256],)]
    plain_text_ids = [*reference_token_ids("<|"), *reference_token_ids("endoftext|>")]
    plain_vocabulary = read_vocabulary(PATH, match_special_tokens=False)
    assert collect_rows(encode(docs, plain_vocabulary), "ids") == [(plain_text_ids,)]


def test_decoding_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(4)
    ids = [*range(94, 256), 447, 50256, 50257, 99_999]
    sequences = [rng.choices(ids, k=rng.randint(0, 8)) for _ in range(500)]
    ids_df = make_df(
        spark,
        "n long, ids array<int>",
        [*enumerate([*sequences, None, [64, None, -1, 65]])],
    )
    expected = [
        *(
            REFERENCE_TOKENIZER.decode(sequence, skip_special_tokens=False)
            for sequence in sequences
        ),
        "",
        "ab",
    ]
    assert collect_by_key(decode(ids_df, VOCABULARY), "n", "decoded") == dict(
        enumerate(expected)
    )


def test_preserves_other_columns_without_shuffling(spark):
    existing_columns = dict.fromkeys(["both", "ids", "decoded"], lit(7))
    result_df = encode_and_decode(
        make_documents_df(spark, [(1, "a")]).withColumns(existing_columns), VOCABULARY
    )
    assert_colliding_columns_preserved(result_df)
    assert collect_rows(result_df, *existing_columns) == [(7, [64], "a")]
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        collect_rows(encode_and_decode(make_documents_df(spark, []), VOCABULARY)) == []
    )


def test_sample_document_digests_match_reference(spark, sample_data):
    expected = Counter()
    for row in pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist():
        ids = reference_token_ids(row["text"])
        decoded = REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        expected[
            row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert (
        collect_multiset(tokenizer_round_trip(spark, str(sample_data / "sf0.01")))
        == expected
    )
