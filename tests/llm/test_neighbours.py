"""Tests that ANN search meets its recall target without a full scan and returns exact scores."""

import math

import numpy as np
import pytest

from belfry.llm.kmeans_tree import fit_tree
from belfry.llm.neighbours import IndexConfig, build_index, find_neighbours, search
from tests.llm.corpus import with_colliding_columns
from tests.support import make_df, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_best_bins_lists_every_leaf_once():
    sample = np.random.default_rng(0).normal(size=(500, 8))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tree = fit_tree(sample, branching=3, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins(sample[0])) == leaves
    assert len(leaves) >= 50
    assert set(tree.leaves_of(sample)) <= set(leaves)


def test_recall_against_brute_force_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.1, 10, size=(3000, 1))
    matrix[::3] = matrix[0]
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    index = build_index(
        vectors_df, 5, IndexConfig(sample_rows=1500, leaf_size=16, block_rows=250)
    )
    query_ids = range(0, 3000, 10)
    neighbours = collect_rows(
        search(index, vectors_df.filter("vec_id % 10 = 0")).orderBy("query_id", "rank")
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).round(12)
    np.fill_diagonal(similarities, -2)
    ground_truth = {
        (q, row)
        for q in query_ids
        for row in np.argsort(-similarities[q], kind="stable")[:5]
    }
    assert [row[:2] for row in neighbours] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    assert len(ground_truth & {(row[0], row[2]) for row in neighbours}) >= 0.9 * len(
        ground_truth
    )
    assert [row[3] for row in neighbours] == pytest.approx(
        [similarities[q, n] for q, _, n, _ in neighbours]
    )
    assert [row[2] for row in neighbours[:5]] == [3, 6, 9, 12, 15]
    assert index.visits < np.count_nonzero(index.leaf_rows) / 2
    assert index.leaf_rows.sum() == 3000


def test_splits_oversized_leaves_when_table_exceeds_sample_size(spark):
    matrix = np.random.default_rng(2).normal(size=(12_000, 6))
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    index = build_index(vectors_df, 5, IndexConfig(sample_rows=600, leaf_size=16))
    assert index.leaf_rows.sum() == len(matrix)
    assert index.leaf_rows.max() <= 3 * 16
    assert index.visits < np.count_nonzero(index.leaf_rows) / 20

    neighbours = collect_rows(
        search(index, vectors_df.filter("vec_id % 50 = 0")), "query_id", "vec_id"
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ground_truth = {
        (q, row)
        for q in range(0, 12_000, 50)
        for row in np.argsort(-unit_vectors @ unit_vectors[q])[1:6]
    }
    assert len(ground_truth & set(neighbours)) >= 0.9 * len(ground_truth)


def test_skips_invalid_vectors_and_returns_all_neighbours_in_small_index(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = with_colliding_columns(
        make_df(
            spark,
            VECTOR_SCHEMA,
            [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        )
    )
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id not in (1, 2)")
    ).orderBy("rank")
    assert collect_rows(neighbours_df) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, -1.0),
    ]


def test_mixed_dimensions_are_searched_separately_and_rejected_by_build_index(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [1.0] * 3),
        (4, [2.0] * 3),
    ]
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    neighbours_df = find_neighbours(vectors_df, vectors_df.filter("vec_id % 3 = 0"))
    assert sorted(collect_rows(neighbours_df.drop("score"))) == [
        (0, 1, 1),
        (0, 2, 2),
        (3, 1, 4),
    ]
    with pytest.raises(ValueError, match=r"lengths \[2, 3\]"):
        build_index(vectors_df)


def test_empty_index_returns_no_neighbours(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    assert (
        collect_rows(
            search(build_index(empty_df), make_df(spark, VECTOR_SCHEMA, [(1, [1.0])]))
        )
        == []
    )
