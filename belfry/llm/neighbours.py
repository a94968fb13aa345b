"""Approximate nearest neighbour search by cosine similarity, using a calibrated k-means tree.

The top of the tree is fitted on a bounded sample, and every row is assigned to a leaf. Executors
then fit a subtree for each oversized leaf, so tree depth scales with the table. The leaves are
concatenated and split into equal-sized shards, so a large leaf of identical vectors spans many
shards. Each query is routed to the shards of the leaves it probes and scored in bounded blocks.

Input rows have `vec_id` and `embedding`. Rows are dropped if the id is null, or if the vector is
null, zero, or contains a null or non-finite component. Rows are deduplicated by `vec_id`, keeping
the maximum vector. Other columns are ignored, and empty rows or queries give an empty result.
"""

import itertools
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    xxhash64,
)

from belfry.llm.arrays import counts_to_offsets
from belfry.llm.kmeans_tree import KMeansTree, fit_tree
from belfry.llm.workers import map_values
from belfry.operators.joins import skew_safe_lookup, repartition_for_fanout, union_all
from belfry.scratch import materialize

# Well above matrix product rounding error. Candidates this close to the cutoff are scored exactly.
_EPSILON = 1e-9


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building an index.

    Attributes:
        sample_rows: Maximum number of hash-sampled rows used to fit the top tree or a subtree.
        branching: Maximum number of children per node.
        leaf_size: Maximum number of sample rows per leaf.
        recall: Target fraction of true neighbours found by the calibration queries.
        calibration_queries: Number of hash-sampled rows searched exhaustively for calibration.
        block_rows: Approximate number of rows, and of queries, compared in one block.
        tree_bytes: Approximate size limit for the centroids, which every task needs. Past this
            limit, leaves hold more rows instead.
    """

    sample_rows: int = 32_768
    branching: int = 16
    leaf_size: int = 64
    recall: float = 0.97
    calibration_queries: int = 256
    block_rows: int = 2048
    tree_bytes: int = 64 << 20


@dataclass(frozen=True)
class Index:
    """A `tree`, `rows` with their `leaf`, row counts per node, and how many leaves to probe."""

    tree: KMeansTree
    rows: DataFrame
    leaf_rows: np.ndarray
    block_rows: int
    visits: int


def find_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Build and search one index per vector dimension, since cosine needs matching dimensions."""
    valid_df = materialize(_filter_valid_vectors(vectors), "vectors")
    return union_all(
        search(
            _build_index_for_dimension(valid_df, dim, row_count, k, config), queries, k
        )
        for dim, row_count in _count_by_dimension(valid_df).items()
    )


def build_index(
    vectors: DataFrame, k: int = 5, config: IndexConfig = IndexConfig()
) -> Index:
    """Index all valid rows and calibrate the number of leaves to probe for a top-`k` search.

    Raises `ValueError` for vectors of mixed dimensions; use `find_neighbours` for those.
    """
    valid_df = materialize(_filter_valid_vectors(vectors), "vectors")
    dim_counts = _count_by_dimension(valid_df)
    if len(dim_counts) > 1:
        raise ValueError(
            f"one index cannot hold vectors of the lengths {sorted(dim_counts)}"
        )
    return _build_index_for_dimension(valid_df, *dim_counts.popitem(), k, config)


def search(index: Index, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` matches for each valid query as `query_id`, `rank`, `vec_id` and `score`.

    `score` is the exact cosine similarity, with ties broken by the smaller `vec_id`. Rows with the
    query's own id are excluded. A query gets fewer than `k` matches only if the index has no more
    vectors of its dimension.
    """
    return _search(index, queries, k).drop("leaf")


def _count_by_dimension(df: DataFrame) -> dict[int, int]:
    """Count vectors per dimension. Empty input returns the placeholder `{1: 0}`."""
    return dict(df.groupBy(size("embedding")).count().collect()) or {1: 0}


def _build_index_for_dimension(
    df: DataFrame, dim: int, row_count: int, k: int, config: IndexConfig
) -> Index:
    df = df.filter(size("embedding") == dim)
    sample = _sample(df, row_count, config.sample_rows, "tree").toArrow()
    tree = fit_tree(
        _normalize_vectors(sample["embedding"], dim), config.branching, config.leaf_size
    )
    assigned_df, leaf_counts = _assign_leaves(df, tree)
    if subtrees := _fit_subtrees(assigned_df, leaf_counts, dim, config):
        tree = tree.grafted(subtrees)
        assigned_df, leaf_counts = _assign_leaves(df, tree)
    return _calibrate_index(
        Index(tree, assigned_df, leaf_counts, config.block_rows, len(leaf_counts)),
        k,
        config,
    )


def _assign_leaves(df: DataFrame, tree: KMeansTree) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with a `leaf` column added, and the row count for each node."""

    def predict_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaves_of(_normalize_vectors(embeddings, tree.centres.shape[1]))
        )

    leaf = map_values(df.sparkSession, col("embedding"), predict_leaves, "int")
    df = materialize(df.withColumn("leaf", leaf), "vector-index")
    counts = dict(df.groupBy("leaf").count().collect())
    return df, np.array([counts.get(node, 0) for node in range(len(tree.children))])


def _fit_subtrees(
    df: DataFrame, leaf_counts: np.ndarray, dim: int, config: IndexConfig
) -> dict[int, KMeansTree]:
    """Fit a subtree for each leaf over twice the target size, using a sample of its rows."""
    # Leaves end up about half full, and a centroid takes eight bytes per dimension.
    max_full_leaves = config.tree_bytes / (2 * 8 * dim)
    target_size = max(config.leaf_size, leaf_counts.sum() / max_full_leaves)
    sample_sizes = np.minimum(
        leaf_counts * (config.leaf_size / target_size), config.sample_rows
    ).astype(np.int64)
    sample_sizes[leaf_counts <= 2 * target_size] = 0
    if not sample_sizes.any():
        return {}

    def fit_subtree(sample: pa.Table) -> pa.Table:
        tree = fit_tree(
            _normalize_vectors(sample["embedding"], dim),
            config.branching,
            config.leaf_size,
        )
        fanouts = [len(children) for children in tree.children]
        return pa.table(
            {
                "leaf": sample["leaf"][:1],
                "centres": [tree.centres.ravel()],
                "fanouts": [fanouts],
            }
        )

    leaf = col("leaf")
    hash_bucket = pmod(
        xxhash64("vec_id", lit("subtree")), _array_literal(leaf_counts)[leaf]
    )
    samples = repartition_for_fanout(
        df.filter(hash_bucket < _array_literal(sample_sizes)[leaf]), "leaf"
    ).groupBy("leaf")
    subtrees_df = samples.applyInArrow(
        fit_subtree, "leaf int, centres array<double>, fanouts array<long>"
    )
    subtrees = {}
    for root, centroids, fanouts in zip(*subtrees_df.toArrow().columns, strict=True):
        if len(fanouts) > 1:
            child_bounds = itertools.pairwise(
                (counts_to_offsets(fanouts.values.to_numpy()) + 1).tolist()
            )
            children = list(itertools.starmap(range, child_bounds))
            matrix = centroids.values.to_numpy().reshape(-1, dim)
            subtrees[root.as_py()] = KMeansTree(matrix, children)
    return subtrees


def _calibrate_index(exact_index: Index, k: int, config: IndexConfig) -> Index:
    """Set `visits` to the fewest leaf probes that reach the target recall on sampled queries."""
    row_count = int(exact_index.leaf_rows.sum())
    queries = _sample(
        exact_index.rows, row_count, config.calibration_queries, "calibration"
    )
    queries = materialize(queries, "calibration")
    ground_truth_df = (
        _search(exact_index, queries, k).groupBy("query_id").agg(collect_list("leaf"))
    )
    leaves_by_query = dict(ground_truth_df.collect())
    sample = queries.toArrow()
    unit_vectors = _normalize_vectors(
        sample["embedding"], exact_index.tree.centres.shape[1]
    )
    hit_ranks = []
    for query_id, unit_vector in zip(
        sample["vec_id"].to_pylist(), unit_vectors, strict=True
    ):
        true_leaves, probe_order = leaves_by_query.get(
            query_id, []
        ), exact_index.tree.best_bins(unit_vector)
        hits = (
            rank
            for rank, leaf in enumerate(probe_order, 1)
            for true_leaf in true_leaves
            if true_leaf == leaf
        )
        hit_ranks += itertools.islice(hits, len(true_leaves))
    required_ranks = sorted(hit_ranks)[: math.ceil(config.recall * len(hit_ranks))]
    return replace(exact_index, visits=max(required_ranks, default=1))


def _search(index: Index, queries: DataFrame, k: int) -> DataFrame:
    probes_df = materialize(_build_probes(index, queries, k), "probes")
    block_counts_df = probes_df.groupBy("shard").agg(
        ceil(count("*") / index.block_rows).alias("blocks")
    )
    probes_df = skew_safe_lookup(probes_df, block_counts_df, ["shard"]).withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    offsets = _array_literal(counts_to_offsets(index.leaf_rows))
    leaf = col("leaf")
    position = offsets[leaf] + pmod(
        xxhash64("vec_id"), offsets[leaf + 1] - offsets[leaf]
    )
    sharded_df = index.rows.withColumn("shard", floor(position / index.block_rows))
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    sharded_df = sharded_df.join(block_counts_df, "shard").withColumn(
        "block", block_ids
    )
    dim = index.tree.centres.shape[1]

    def search_block(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _nearest_in_block(query_block, row_block, dim, k)

    group_keys = ["shard", "block"]
    query_groups, row_groups = (
        repartition_for_fanout(df.drop("blocks"), *group_keys).groupBy(group_keys)
        for df in (probes_df, sharded_df)
    )
    candidates_df = query_groups.cogroup(row_groups).applyInArrow(
        search_block, "query_id long, vec_id long, score double, leaf int"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    )
    return ranked_df.filter(col("rank") <= k)


def _build_probes(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """Return one row per query and target `shard`, with the `leaves` to probe in that shard."""
    tree = index.tree
    leaf_counts = index.leaf_rows
    min_probes = index.visits
    shard_size = index.block_rows
    offsets = counts_to_offsets(leaf_counts).tolist()
    dim = tree.centres.shape[1]

    def route_query(unit_vector: np.ndarray) -> list[tuple[int, list[int]]]:
        leaves_by_shard: dict[int, list[int]] = {}
        n_candidates = 0
        for n_probed, leaf in enumerate(tree.best_bins(unit_vector)):
            if n_probed >= min_probes and n_candidates > k:
                break
            n_candidates += leaf_counts[leaf]
            for shard in range(
                offsets[leaf] // shard_size, -(-offsets[leaf + 1] // shard_size)
            ):
                leaves_by_shard.setdefault(shard, []).append(leaf)
        return list(leaves_by_shard.items())

    def route_batch(embeddings: pa.Array) -> pa.Array:
        route_type = pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})
        return pa.array(
            map(route_query, _normalize_vectors(embeddings, dim)), pa.list_(route_type)
        )

    routes = "array<struct<shard: long, leaves: array<int>>>"
    routes = map_values(queries.sparkSession, col("embedding"), route_batch, routes)
    valid_df = _filter_valid_vectors(queries).filter(size("embedding") == dim)
    return repartition_for_fanout(valid_df, "embedding", "vec_id").select(
        "*", inline(routes)
    )


def _nearest_in_block(queries: pa.Table, rows: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's `k` nearest rows within the leaves it probes."""
    query_vectors, row_vectors = (
        _rescale_vectors(table["embedding"], dim) for table in (queries, rows)
    )
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_norms, row_norms = (
        np.sqrt(sum(column**2 for column in x.T)) for x in (query_vectors, row_vectors)
    )
    row_leaves = rows["leaf"].to_numpy()
    probed_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    probe_queries = np.repeat(
        np.arange(len(query_vectors)),
        pc.list_value_length(queries["leaves"]).to_numpy(),
    )

    approx_scores = np.full((len(query_vectors), max(len(row_vectors), k)), -np.inf)
    for leaf in np.unique(row_leaves):
        leaf_queries = probe_queries[probed_leaves == leaf]
        leaf_rows = np.flatnonzero(row_leaves == leaf)
        cosines = (
            query_vectors[leaf_queries]
            @ row_vectors[leaf_rows].T
            / np.outer(query_norms[leaf_queries], row_norms[leaf_rows])
        )
        approx_scores[np.ix_(leaf_queries, leaf_rows)] = np.where(
            query_ids[leaf_queries, None] == row_ids[leaf_rows], -np.inf, cosines
        )
    cutoffs = np.maximum(np.partition(approx_scores, -k, axis=1)[:, -k], -1) - _EPSILON
    query_idx, row_idx = np.nonzero(approx_scores >= cutoffs[:, None])

    # Sum in a fixed order so that identical vectors get identical scores in every block.
    dot_products = sum(
        query_vectors[query_idx, axis] * row_vectors[row_idx, axis]
        for axis in range(dim)
    )
    scores = dot_products / (query_norms[query_idx] * row_norms[row_idx])
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": scores[top_k],
            "leaf": row_leaves[row_idx[top_k]],
        }
    )


def _sample(df: DataFrame, row_count: int, wanted: int, seed: str) -> DataFrame:
    """Sample up to `wanted` rows by hash, pre-filtering on the hash to keep the sort small."""
    hash_bucket = pmod(xxhash64("vec_id", lit(seed)), max(row_count, 1))
    return (
        df.filter(hash_bucket < 2 * wanted).orderBy(hash_bucket, "vec_id").limit(wanted)
    )


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal, sending the values to the JVM in one call instead of one each."""
    return split(lit(",".join(map(str, values.tolist()))), ",").cast("array<long>")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_zero = forall("embedding", lambda component: component == 0)
    valid_df = vectors.filter(isnotnull("vec_id") & is_finite & ~is_zero)
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _rescale_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Cast vectors to doubles and scale each by a power of two to keep its squares in range."""
    matrix = pc.list_flatten(embeddings).to_numpy().astype(float).reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = _rescale_vectors(embeddings, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
