"""Tests that weighted Jaccard estimates are unbiased and clusters match an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from belfry.llm import near_duplicates
from belfry.llm.arrays import mix64
from belfry.llm.bag_minhash import (
    Bags,
    compute_parity_sketches,
    build_shingle_bags,
    compute_signatures,
)
from belfry.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    make_text,
    words,
)
from tests.support import collect_multiset, collect_rows

CLASS_COLUMNS = ("doc_id", "class_id", "class_size")


def reference_duplicate_classes(rows: list[tuple]) -> Counter:
    def count_shingles(text: str | None) -> Counter:
        tokens = (text or "").encode().split()
        return Counter(
            tuple(tokens[pos : pos + 5]) for pos in range(max(len(tokens) - 4, 1))
        )

    bags, labels = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    sizes = [bag.total() for bag in bags]
    for left, right in itertools.combinations(sorted(labels, key=sizes.__getitem__), 2):
        if 9 * (bags[left] & bags[right]).total() >= 4 * (sizes[left] + sizes[right]):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    ids_by_label = {
        label: [row[0] for pos, row in enumerate(rows) if labels[pos] == label]
        for label in set(labels)
    }
    return Counter(
        (
            row[0],
            min((i for i in ids_by_label[label] if i is not None), default=None),
            len(ids_by_label[label]),
        )
        for row, label in zip(rows, labels, strict=True)
    )


def make_edge_case_texts() -> list[str]:
    rng, texts = random.Random(3), []
    for variant in range(80):
        edited = words(1, 200)
        for edit in range(rng.randint(1, 6)):
            edited[rng.randrange(200)] = f"edit{variant}.{edit}"
        texts.append(" ".join(edited))
    shared_prefix = [
        f"{make_text(2, 100)} {make_text(100 + n, 5 + n)}" for n in range(50)
    ]
    sliding_windows = [
        " ".join(words(3, 400)[start : start + 100]) for start in range(0, 120, 8)
    ]
    near_threshold = [
        make_text(4, 84),
        make_text(4, 104),
        make_text(5, 83),
        make_text(5, 104),
    ]
    repeated_shingles = ["a b c d e " * count for count in (10, 12, 40)]
    short_texts = ["a b", "a  b\n", "b a", "a b c"]
    return (
        texts
        + shared_prefix
        + sliding_windows
        + near_threshold
        + repeated_shingles
        + short_texts
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [([1, 1, 1], [1, 1, 2]), ([7, 1, 30], [5, 3, 21]), ([1000], [600])],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    shingles = np.tile(mix64(np.arange(len(one), dtype=np.uint64)), 2)
    signatures = compute_signatures(
        Bags(shingles, np.array(one + other), np.arange(3) * len(one)), 20_000
    )
    similarity = sum(map(min, one, other)) / sum(map(max, one, other))
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = [make_text(1, 300), "", "ba " * 500, make_text(2, 7)]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text]), 5), 160)
            == signature
        ).all()


def test_clusters_match_all_pairs_reference(spark):
    rows = [
        *enumerate(make_edge_case_texts() + [make_text(6, 30)] * 90),
        *make_edge_case_rows(),
    ]
    clusters_df = find_duplicate_clusters(make_documents_df(spark, rows))
    assert collect_multiset(clusters_df, *CLASS_COLUMNS) == reference_duplicate_classes(
        rows
    )


def test_sketch_hamming_distance_is_bounded_by_symmetric_difference():
    levels = build_shingle_bags(pa.array(make_edge_case_texts()), 5).levels()
    sketches = np.array(compute_parity_sketches(levels, 4).to_pylist()).view(np.uint64)
    item_sets = [set(items) for items in levels.to_pylist()]
    for left, right in itertools.combinations(range(len(item_sets)), 2):
        hamming_distance = np.bitwise_count(sketches[left] ^ sketches[right]).sum()
        assert hamming_distance <= len(item_sets[left] ^ item_sets[right])


def test_templated_documents_cluster_with_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(5)
    template = words(8, 300)
    rows = []
    for doc_id in range(300):
        # Every tenth document resamples only 6 of 20 fields, so it narrowly matches the previous one.
        for field_pos in range(7, 90 if doc_id % 10 == 9 else 300, 15):
            template[field_pos] = f"answer{rng.randrange(4)}"
        rows.append((doc_id, " ".join(template)))
    original_verify = near_duplicates._verified
    candidate_counts = []

    def verify_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    actual = collect_rows(
        find_duplicate_clusters(make_documents_df(spark, rows)),
        *CLASS_COLUMNS,
        "verified_links",
    )
    assert Counter(row[:3] for row in actual) == reference_duplicate_classes(rows)
    assert all(
        min(size - 1, 1) <= edge_count < size for _, _, size, edge_count in actual
    )
    assert 0 < candidate_counts[-1] < len(rows)


def test_keeps_one_row_per_cluster_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BROADCAST_KEYS", 0)
    rows = [
        (8, make_text(7, 100)),
        (7, make_text(7, 101)),
        (None, make_text(7, 102)),
        *make_edge_case_rows(),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    blank_rows = {row for row in make_edge_case_rows() if not (row[1] or "").strip()}
    expected = {rows[1], *make_edge_case_rows()} - blank_rows | {(-3, None)}
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)
    assert_colliding_columns_preserved(deduplicated_df)
