"""Group membership and hierarchy models for the engagement system.

The source has no membership table. Each user's group names are stored in a comma-separated list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    posexplode,
    split,
    substring_index,
)

from belfry.functions.ratios import zero_if_null
from belfry.functions.text import cleaned, trimmed
from belfry.operators.chains import resolve_chains, compute_subtree_sums
from belfry.operators.joins import salted_join, union_all
from belfry.operators.substrings import count_substring_matches
from belfry.scratch import materialize


def mart_group_summary(
    groups: DataFrame, users: DataFrame, locations: DataFrame, whole_items: bool = False
) -> DataFrame:
    """Return each group with the campus of its first site and the number of users who list it.

    Names match by substring unless `whole_items` is set, so `Village A` also counts the members
    of `Village A2`.
    """
    if whole_items:
        member_counts = explode_group_lists(users).groupBy("name").count()
    else:
        member_counts = count_substring_matches(
            groups.select("group_name"), users.select("current_groups")
        )
    campuses = locations.select(
        "es_location_id", col("location_name").alias("primary_campus")
    )
    return (
        groups.withColumn("es_location_id", trimmed(substring_index("sites", ",", 1)))
        .join(campuses, "es_location_id", "left")
        .join(member_counts.toDF("group_name", "member_count"), "group_name", "left")
        .withColumns(zero_if_null("member_count"))
        .select(
            "es_group_id",
            "group_name",
            "group_type",
            "group_tags",
            "leader",
            "leader_in_training",
            "weekday",
            "meeting_time",
            "primary_campus",
            "member_count",
            "visibility",
            "created",
            "last_updated",
        )
    )


def exact_group_membership(groups: DataFrame, users: DataFrame) -> DataFrame:
    """Return user-group pairs where a list item equals the group name, with the item's position."""
    group_names = groups.select("es_group_id", cleaned("group_name").alias("name"))
    memberships = salted_join(
        materialize(explode_group_lists(users), "list-items"), group_names, ["name"]
    )
    return memberships.select("es_user_id", "es_group_id", "list_position")


def roll_up_group_hierarchy(groups: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each group's root, depth, and the number of groups and users in its subtree.

    A group with an unknown parent is a root. Groups in or below a cycle get only a direct user count.
    """
    direct_user_counts = users.groupBy(
        col("group_id").cast("string").alias("node")
    ).agg(count("*").alias("direct_users"))
    parents = groups.select(col("es_group_id").alias("parent"))
    nodes = materialize(
        groups.selectExpr(
            "es_group_id as node", "cast(parent_group as string) as named_parent"
        )
        .join(parents, col("named_parent") == col("parent"), "left")
        .join(direct_user_counts, "node", "left")
        .select("node", "parent", "direct_users")
        .withColumns(zero_if_null("direct_users")),
        "groups",
    )

    edges = nodes.filter(isnotnull("parent")).selectExpr("node", "parent as successor")
    roots = nodes.filter(isnull("parent")).selectExpr(
        "node", "node as end", "0L as hops"
    )
    node_roots = union_all([roots, resolve_chains(edges).ends])
    rooted_nodes = nodes.join(node_roots, "node", "left_semi").selectExpr(
        "node", "parent", "1L as subtree_groups", "direct_users as subtree_users"
    )
    subtree_totals = compute_subtree_sums(
        rooted_nodes, ["subtree_groups", "subtree_users"]
    )
    return (
        nodes.join(node_roots, "node", "left")
        .join(subtree_totals, "node", "left")
        .selectExpr(
            "node as es_group_id",
            "end as root_group_id",
            "hops as depth",
            "direct_users",
            "subtree_groups",
            "subtree_users",
        )
    )


def explode_group_lists(users: DataFrame) -> DataFrame:
    """Explode group lists into one row per user and `name`, with its first `list_position`."""
    return (
        users.select("es_user_id", posexplode(split("current_groups", ",")))
        .groupBy("es_user_id", cleaned("col").alias("name"))
        .agg((F.min("pos") + 1).cast("long").alias("list_position"))
    )
