"""Cluster records from both systems linked directly or transitively by unambiguous matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit

from belfry.operators.components import connected_components
from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.scratch import materialize


def build_identity_clusters(
    people: DataFrame,
    users: DataFrame,
    blocks: DataFrame,
    candidates: DataFrame,
    extra_pairs: DataFrame,
) -> DataFrame:
    """Assign each person and user a cluster. Same-source records in a cluster may be duplicates.

    Edges come from unambiguous `candidates` and from `extra_pairs`. A block's people and trusted
    users are all connected, so each needs only one edge, to a single hub user in that block.
    """
    person_node = _node_id("pco", "pco_person_id")
    user_node = _node_id("es", "es_user_id")
    trusted_users = candidates.filter(col("match_confidence") != "ambiguous").select(
        "block", user_node
    )
    hubs = trusted_users.groupBy("block").agg(F.min("node").alias("hub"))
    edges = skew_safe_lookup(
        union_all([trusted_users, blocks.select("block", person_node)]),
        hubs,
        ["block"],
        "inner",
    )
    components = connected_components(
        edges.drop("block").union(extra_pairs.select(person_node, user_node))
    )

    records = union_all(
        [
            people.select(
                person_node,
                lit("pco").alias("source"),
                col("pco_person_id").alias("id"),
            ),
            users.select(
                user_node, lit("es").alias("source"), col("es_user_id").alias("id")
            ),
        ]
    )
    clustered_df = records.join(components, "node", "left").selectExpr(
        "source", "id as record_id", "coalesce(component, node) as cluster_id"
    )
    clustered_df = materialize(clustered_df, "clusters")
    cluster_sizes = clustered_df.groupBy("cluster_id").agg(
        count_if(col("source") == "pco").alias("people"),
        count_if(col("source") == "es").alias("users"),
    )
    return skew_safe_lookup(clustered_df, cluster_sizes, ["cluster_id"]).selectExpr(
        *clustered_df.columns,
        "people",
        "users",
        "people > 1 or users > 1 as is_merge_candidate",
    )


def _node_id(source: str, id_column: str) -> Column:
    return concat(lit(f"{source}:"), id_column).alias("node")
