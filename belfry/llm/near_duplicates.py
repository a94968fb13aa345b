"""Near-duplicate document clustering with BagMinHash LSH and exact multiset overlap.

Two texts are linked if the weighted Jaccard similarity of their bags of word shingles meets a
threshold, and clusters are the connected components of those links. Identical texts are first
deduplicated into one node. Texts that match in a signature band share an LSH bucket. Buckets are
resolved in two steps, neither of which enumerates all pairs in a bucket or caps its size:

1. Every member is verified against the bucket's most central member. This resolves a group of
   near-duplicates of any size with one comparison per member.
2. If a bucket still spans several clusters, for example because of shared boilerplate, an exact
   prefix filter over the members' rarest shingles finds the remaining links between them. Texts
   that share a rare shingle are prefiltered with small parity sketches, which have no false
   negatives, so that documents generated from one template do not need full bag comparisons.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
)

from belfry.llm.arrays import list_array
from belfry.llm.bag_minhash import (
    compute_band_keys,
    compute_parity_sketches,
    build_shingle_bags,
    compute_signatures,
)
from belfry.llm.texts import pack_row, unpack_row, sanitize_text
from belfry.llm.workers import map_values
from belfry.operators.components import connected_components
from belfry.operators.joins import skew_safe_lookup, salted_join
from belfry.scratch import materialize, materialize_with_metrics

# Broadcast up to this many join keys (about 30 MB) to avoid shuffling the texts they select.
BROADCAST_KEYS = 500_000

_SLICE_SIZE = 1 << 18
_EPSILON = 1e-9
# 1,024-bit sketches distinguish texts of up to about 2,000 words. Longer texts always pass.
_SKETCH_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding parameters.

    Texts with similarity `s` share no bucket with probability `(1 - s ** band_slots) ** bands`: by
    default three in a million at the threshold, and less than one in a trillion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_slots) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum shingle overlap for two bags of these sizes to meet the threshold."""
        return (size + other_size) * (self.threshold / (1 + self.threshold)) - _EPSILON


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` with its cluster's `class_id` (minimum `doc_id`) and `class_size`.

    Words are split on ASCII whitespace and compared exactly. A text shorter than one shingle is
    linked only to texts with the same words, so null and empty texts form one cluster. Duplicate
    rows are each returned and counted. `class_id` is null only if every ID in the cluster is null.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.

    `verified_links` counts the distinct texts that were compared with the row's text and met the
    threshold. These links are enough to connect each cluster, so other pairs within it need no
    verification. The count is 0 if and only if the cluster contains no other text.
    """
    rows, links = _cluster_rows(docs, similarity)
    clusters = rows.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    degrees = (
        links.selectExpr("explode(array(one, other)) as node").groupBy("node").count()
    )
    return skew_safe_lookup(
        skew_safe_lookup(rows, clusters, ["component"]), degrees, ["node"]
    ).selectExpr(
        "doc_id", "class_id", "class_size", "coalesce(count, 0) as verified_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per `find_duplicate_clusters` cluster, choosing the minimum `doc_id`."""
    rows, _ = _cluster_rows(docs, similarity)
    rows = rows.withColumn("key", struct("doc_id", "digest"))
    canonical_key = min_by("key", struct(isnull("doc_id"), "key")).alias("first")
    keys = rows.groupBy("component", "key").count()
    keys = skew_safe_lookup(
        keys, rows.groupBy("component").agg(canonical_key), ["component"]
    )
    duplicate_keys = keys.filter("key != first or count > 1").selectExpr(
        "key", "key = first as stays"
    )

    keyed = docs.select(pack_row(), struct("doc_id", _digest()).alias("key"))
    flagged = keyed.join(_broadcast_if_small(duplicate_keys), "key", "left")
    deduplicated = (
        flagged.filter("stays").groupBy("key").agg(any_value("row").alias("row"))
    )
    return unpack_row(
        flagged.filter("stays is null").select("row").union(deduplicated.select("row"))
    )


def _cluster_rows(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the clustered rows and the verified links between nodes `one` and `other`.

    Each row has its `doc_id`, its text's `digest` and `node`, and its cluster label, `component`.
    """
    signatures = _with_lsh_buckets(docs, similarity)
    texts = signatures.groupBy("digest").agg(
        F.min("node").alias("node"), any_value("signature").alias("signature")
    )
    members = _bucket_members(texts.select("node", "signature.*"))
    bags = _build_bags(
        docs, signatures.join(members.select("node").distinct(), "node"), similarity
    )

    members = members.filter("node != centre.node")
    min_overlap = similarity.least_overlap(col("size"), col("centre.size"))
    centre_pairs = members.filter(
        least("size", "centre.size") >= min_overlap
    ).selectExpr("centre.node as one", "node as other", "centre.company")
    centre_links = materialize(_verified(centre_pairs, bags, similarity), "spokes")
    # Provisionally assign each text to the cluster of the most central text it is linked to.
    best_centre = max_by("one", struct("company", "one"))
    labels = centre_links.groupBy("other").agg(best_centre).toDF("node", "component")

    cross_cluster_pairs = _find_cross_cluster_pairs(
        _with_components(members, labels), bags, similarity
    )
    cross_cluster_links = materialize(
        _verified(cross_cluster_pairs, bags, similarity), "bridges"
    )
    links = cross_cluster_links.union(
        centre_links.selectExpr("least(one, other)", "greatest(one, other)")
    )
    cluster_edges = _relabel(_relabel(links, "one", labels), "other", labels)
    rows = skew_safe_lookup(
        signatures.select("doc_id", "digest"), texts.drop("signature"), ["digest"]
    )
    rows = _relabel(
        _with_components(rows, labels), "component", connected_components(cluster_edges)
    )
    return materialize(rows, "classified"), links.distinct()


def _with_lsh_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each row a unique `node` ID and compute its text's bag `size` and LSH `buckets`."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, similarity.shingle_words)
        minhashes = compute_signatures(bags, similarity.bands * similarity.band_slots)
        band_keys = (
            compute_band_keys(minhashes, similarity.bands).ravel().view(np.int64)
        )
        buckets = list_array(np.arange(len(texts) + 1) * similarity.bands, band_keys)
        sizes = np.add.reduceat(bags.weights, bags.offsets[:-1])
        return pa.StructArray.from_arrays([sizes, buckets], ["size", "buckets"])

    schema = "size long, buckets array<long>"
    signature = map_values(
        docs.sparkSession, sanitize_text(), compute_buckets, schema, _SLICE_SIZE
    )
    signatures = docs.select("doc_id", _digest(), signature.alias("signature"))
    return materialize(
        signatures.withColumn("node", monotonically_increasing_id()), "signatures"
    )


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `size` and the bucket's `centre` for buckets with multiple members.

    The centre is the member with the highest `company`, the total size of its shared buckets. Among
    near-duplicates, that is the text closest to their common original.
    """
    entries = texts.select("node", "size", explode_outer("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    centres = (
        skew_safe_lookup(entries, shared_buckets, ["bucket"], "inner")
        .withColumn("company", F.sum("count").over(Window.partitionBy("node")))
        .groupBy("bucket")
        .agg(F.max(struct("company", "node", "size")).alias("centre"))
    )
    return materialize(
        skew_safe_lookup(entries, centres, ["bucket"], "inner"), "buckets"
    )


def _build_bags(
    docs: DataFrame, wanted: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a `bag` and `sketch` for each `node` in `wanted`, making repeated shingles distinct."""

    def compute_features(texts: pa.Array) -> pa.Array:
        shingles = build_shingle_bags(texts, similarity.shingle_words).levels()
        sketches = compute_parity_sketches(shingles, _SKETCH_WORDS)
        return pa.StructArray.from_arrays([shingles, sketches], ["bag", "sketch"])

    keys = _broadcast_if_small(
        wanted.select(struct("doc_id", "digest").alias("key"), "node")
    )
    texts = docs.select(struct("doc_id", _digest()).alias("key"), "text").join(
        keys, "key"
    )
    schema = "bag array<long>, sketch array<long>"
    features = map_values(
        docs.sparkSession, sanitize_text(), compute_features, schema, _SLICE_SIZE
    )
    bags = texts.dropDuplicates(["node"]).select("node", features.alias("contents"))
    return materialize(bags.select("node", "contents.*"), "bags")


def _verified(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct `pairs` (`one`, `other`) whose exact bag overlap meets the threshold."""
    joined = pairs.distinct()
    for side in ("one", "other"):
        joined = skew_safe_lookup(
            joined, bags.selectExpr(f"node as {side}", f"bag as {side}_bag"), [side]
        )
    overlap = F.size(array_intersect("one_bag", "other_bag"))
    min_overlap = similarity.least_overlap(F.size("one_bag"), F.size("other_bag"))
    return joined.filter(overlap >= min_overlap).select(pairs.columns)


def _find_cross_cluster_pairs(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs (`one`, `other`) covering every cross-cluster link within a bucket.

    Only shingles that occur in several clusters can contribute to such a link. With these sorted
    from rare to common, a pair's overlap is at most the number remaining in either bag (`left`)
    from their first shared shingle onward. So only each bag's prefix needs to be joined, and for
    most bags that prefix is empty.
    """
    cluster_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("members"), F.min("size").alias("size")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        count("*").alias("classes"),
        max_by("component", struct("members", "component")).alias("largest"),
        F.min("size").alias("smallest"),
    )
    nodes = (
        skew_safe_lookup(
            members, bucket_stats.filter("classes > 1"), ["bucket"], "inner"
        )
        .groupBy("node", "component", "size")
        .agg(
            expr("min(smallest) smallest"),
            expr("any(component != largest) is_outsider"),
        )
    )
    nodes = materialize(nodes, "unsettled")

    shingles = nodes.join(bags, "node").select(
        *nodes.columns, explode("bag").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("uses"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    suffix_size = row_number().over(
        Window.partitionBy("node").orderBy(desc("uses"), "shingle")
    )
    min_match_size = greatest("smallest", col("size") * similarity.threshold)
    node_info = struct("node", "component", "size", "left", "sketch").alias("one")
    prefixes = materialize(
        skew_safe_lookup(
            shingles, shingle_stats.filter("crosses"), ["shingle"], "inner"
        )
        .withColumn("left", suffix_size)
        .filter(col("left") >= similarity.least_overlap(col("size"), min_match_size))
        .join(bags.select("node", "sketch").hint("merge"), "node")
        .select("shingle", "is_outsider", node_info),
        "prefixes",
    )
    # In any cross-cluster pair, at least one member is outside the bucket's largest cluster.
    joined = salted_join(
        prefixes.filter("is_outsider"),
        prefixes.selectExpr("shingle", "one as other"),
        ["shingle"],
    )
    min_overlap = similarity.least_overlap(col("one.size"), col("other.size"))
    hamming_distance = sum(
        expr(f"bit_count(one.sketch[{word}] ^ other.sketch[{word}])")
        for word in range(_SKETCH_WORDS)
    )
    candidates = (
        joined.filter("one.component != other.component")
        .filter(least("one.left", "other.left") >= min_overlap)
        .filter(
            (col("one.size") + col("other.size") - hamming_distance) / 2 >= min_overlap
        )
    )
    return candidates.selectExpr(
        "least(one.node, other.node) as one", "greatest(one.node, other.node) as other"
    )


def _with_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return _relabel(rows.withColumn("component", col("node")), "component", labels)


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `component` from `labels`, if it has one."""
    labelled = skew_safe_lookup(
        rows, labels.selectExpr(f"node as {column}", "component as label"), [column]
    )
    return labelled.withColumn(column, coalesce("label", column)).drop("label")


def _digest() -> Column:
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    keys, metrics = materialize_with_metrics(keys, "keys", keys=count("*"))
    return broadcast(keys) if metrics["keys"] <= BROADCAST_KEYS else keys
