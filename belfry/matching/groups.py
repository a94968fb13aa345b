"""Match engagement-system groups to the workbook's villages by membership overlap.

Groups and villages have no join key and rarely share a name, but members of both can be resolved to
people in the people system. A group and a village are compared only if they share a person. Group
membership is keyed by group name, so groups with the same name are computed once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from belfry.functions.ratios import zero_if_null
from belfry.functions.text import cleaned
from belfry.models.groups import explode_group_lists
from belfry.operators.joins import skew_safe_lookup, salted_join
from belfry.operators.latest import least_per_key
from belfry.scratch import materialize

TRUSTED_CONFIDENCE_LEVELS = ("exact", "likely")


def get_village_people(roster_entries: DataFrame, roster_links: DataFrame) -> DataFrame:
    """Return distinct village-person pairs from trusted roster links, including retired entries."""
    trusted_links = roster_links.filter(
        col("pco_match_confidence").isin(*TRUSTED_CONFIDENCE_LEVELS)
    )
    linked_entries = roster_entries.join(trusted_links, "person_local_id")
    return linked_entries.select("village_id", "pco_person_id").distinct()


def find_best_matching_villages(
    groups: DataFrame, users: DataFrame, matches: DataFrame, village_people: DataFrame
) -> DataFrame:
    """Return each group with the village sharing the most people, and their Jaccard `overlap`.

    Ties are broken by smaller village, then smaller ID. `group_people` counts the trusted best
    `matches` of the group's users; relative to `group_users`, it shows the comparison's coverage.
    """
    group_names = groups.select("es_group_id", cleaned("group_name").alias("name"))
    group_users = skew_safe_lookup(
        explode_group_lists(users),
        group_names.select("name").distinct(),
        ["name"],
        "left_semi",
    )
    group_users = materialize(group_users.select("name", "es_user_id"), "group-users")
    trusted_matches = matches.filter(
        col("match_confidence").isin(*TRUSTED_CONFIDENCE_LEVELS)
    )
    trusted_matches = materialize(
        trusted_matches.select("es_user_id", "pco_person_id"), "credible-matches"
    )
    group_people = materialize(
        salted_join(group_users, trusted_matches, ["es_user_id"]), "group-people"
    )
    village_people = materialize(village_people, "village-people")

    shared_counts = _count_by_keys(
        salted_join(group_people, village_people, ["pco_person_id"]),
        "name",
        "village_id",
    )
    village_sizes = _count_by_keys(village_people, "village_id").toDF(
        "village_id", "village_people"
    )
    candidates = skew_safe_lookup(
        shared_counts.withColumnRenamed("count", "shared_people"),
        village_sizes,
        ["village_id"],
    )
    sort_order = [desc("shared_people"), "village_people", "village_id"]
    stats_by_name = (
        _count_by_keys(group_users, "name")
        .toDF("name", "group_users")
        .join(
            _count_by_keys(group_people, "name").toDF("name", "group_people"),
            "name",
            "left",
        )
        .join(least_per_key(candidates, ["name"], sort_order), "name", "left")
    )
    return (
        skew_safe_lookup(group_names, stats_by_name, ["name"], row_id="es_group_id")
        .withColumns(zero_if_null("group_users", "group_people", "shared_people"))
        .selectExpr(
            "es_group_id",
            "group_users",
            "group_people",
            "village_id",
            "village_people",
            "shared_people",
            "shared_people / (group_people + village_people - shared_people) as overlap",
        )
    )


def _count_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count()
