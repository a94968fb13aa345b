"""Tokenization matches the reference libraries, and stored token IDs round-trip exactly."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from belfry.llm import bpe
from belfry.llm.bpe_tree import INSIDE, TreeEncoder
from belfry.llm.planes import PLANE_BITS, from_planes, to_planes
from belfry.llm.segments import SPLIT_PATTERN, SegmentEncoder, vocabulary_path
from belfry.llm.token_store import ChunkLayout, read_index, read_tokens, write_tokens
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    make_text,
)
from tests.support import collect_multiset, make_df, collect_rows

RANKS = bpe.read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
TIKTOKEN = tiktoken.Encoding(
    "own", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
TREE_ENCODER = TreeEncoder(RANKS)
EDGE_CASE_TEXT_STRATEGY = st.text(
    "ast'r 1.\n\t\x1c\u0085\u00a0\u2003\u3000é—日🙂", max_size=30
)


def reference_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    parts = [bytes([byte]) for byte in piece]
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(itertools.pairwise(parts))
        if a + b in ranks
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(ranks[part] for part in parts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=5, max_size=25
    ),
    st.text("ab", max_size=30),
    st.text("ab", max_size=30),
)
def test_joined_encodings_match_encoded_concatenation_for_any_ranks(
    tokens, left, right
):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    encoder = TreeEncoder(ranks)
    data = np.frombuffer((left + right).encode(), np.uint8)
    offsets = np.array([0, len(left), len(data)])
    halves = encoder.encode(data, offsets)
    joined = encoder.join(data, halves, *offsets[:, None]) if left and right else halves
    assert tuple(joined[joined != INSIDE]) == reference_bpe_encode(
        data.tobytes(), ranks
    )
    expected_halves = reference_bpe_encode(left.encode(), ranks) + reference_bpe_encode(
        right.encode(), ranks
    )
    assert tuple(halves[halves != INSIDE]) == expected_halves


def test_encodes_long_runs_and_short_words_in_one_batch():
    runs = [
        " " + "z" * 4001,
        "=" * 3000,
        " " * 999 + "x",
        "0" * 2500,
        "ha" * 1500,
        "日本" * 700,
    ]
    runs.append(" " + "=" * 50_001)
    texts = [
        *runs,
        make_text(1, 9000).replace(" ", ""),
        "",
        "  two",
        *make_text(2, 2000).split(),
    ]
    encoded = TREE_ENCODER.encode_texts(pa.array(texts))
    assert encoded.to_pylist() == [TIKTOKEN.encode_ordinary(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30), min_size=1, max_size=4))
def test_segment_encoding_matches_full_text_encoding(texts):
    encoder = SegmentEncoder(TREE_ENCODER.encode_texts, cache_size=4)
    for _ in range(3):
        encoded = encoder.encode(pa.array(texts))
        assert encoded.to_pylist() == [TIKTOKEN.encode_ordinary(text) for text in texts]


def test_encoding_matches_tiktoken_and_round_trips(spark):
    result_df = bpe.encode_and_decode(
        make_documents_df(spark, make_edge_case_rows()), RANKS
    )
    assert get_physical_plan(result_df).count("in_slices(") == 1
    actual = collect_rows(result_df, "doc_id", "text", "ids", "decoded")
    assert Counter(row[:2] for row in actual) == Counter(make_edge_case_rows())
    for _, text, token_ids, decoded in actual:
        assert token_ids == TIKTOKEN.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
    assert_colliding_columns_preserved(result_df)
    assert (
        collect_rows(bpe.decode(bpe.encode(make_documents_df(spark, []), RANKS), RANKS))
        == []
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The test input is deliberately invalid UTF-8.
    docs_df = spark.sql("select cast(x'61ff62' as string) as text")
    assert collect_rows(bpe.encode(docs_df, RANKS), "ids") == [
        (TIKTOKEN.encode_ordinary("a\ufffdb"),)
    ]


def test_unknown_ids_decode_to_null(spark):
    a_id = RANKS[b"a"]
    id_lists = [[a_id, a_id, a_id], None, [], [a_id, 10**6], [-1], [None, a_id], [a_id]]
    decoded_df = bpe.decode(
        make_df(spark, "ids array<int>", list(zip(id_lists))).coalesce(1), RANKS
    )
    assert [row[0] for row in collect_rows(decoded_df, "decoded")] == [
        b"aaa",
        b"",
        b"",
        *[None] * 3,
        b"a",
    ]


@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3)), st.sampled_from(PLANE_BITS)
)
def test_plane_encoding_round_trips(token_ids, plane_bits):
    frames = to_planes(np.array(token_ids, "<u4"), plane_bits, level=1)
    assert from_planes(frames, plane_bits, len(token_ids)).tolist() == token_ids


def test_corrupt_plane_raises_error():
    (plane,) = to_planes(np.arange(200, dtype="<u4"), 8, level=1)
    # Flip one bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        from_planes([plane[:50] + bytes([plane[50] ^ 1]) + plane[51:]], 8, 200)


@pytest.mark.parametrize(
    ("vocabulary", "layout"),
    [
        ("byte_bpe_50k.json", ChunkLayout(1000, 8)),
        ("word_bpe_49k.json", ChunkLayout(777, 1)),
    ],
)
def test_token_store_contains_all_documents_in_order(
    spark, tmp_path, vocabulary, layout
):
    rows = [
        *((i * 37 % 101, make_text(i, 5 * i)) for i in range(60)),
        *make_edge_case_rows(),
    ]
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    expected, offset = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    store_path = str(tmp_path)
    write_tokens(
        make_documents_df(session, rows),
        store_path,
        vocabulary_path(vocabulary),
        2,
        layout,
    )
    assert collect_multiset(read_tokens(spark, store_path)) == Counter(expected)
    expected_in_range = Counter(row for row in expected if row[0] in range(20, 71))
    assert (
        collect_multiset(read_tokens(spark, store_path, between=(20, 70)))
        == expected_in_range
    )
    assert collect_rows(read_tokens(spark, store_path, between=(-9, -8))) == []

    index_rows = collect_rows(
        read_index(spark, store_path).orderBy("start"), "shard", "start", "n_ids"
    )
    shards, starts, sizes = zip(*index_rows, strict=True)
    assert [*starts, offset] == list(itertools.accumulate(sizes, initial=0))
    assert sum(size != layout.chunk_ids for size in sizes) <= len(set(shards)) == 3


def test_empty_input_creates_empty_store_and_overwrite_fails(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path),
        vocabulary_path("byte_bpe_50k.json"),
        2,
    )
    write_tokens(*write_args)
    assert collect_rows(read_tokens(spark, str(tmp_path))) == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(*write_args)
