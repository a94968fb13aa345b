"""Reports for reviewing identity resolution across the two source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, element_at, lit, lower

from belfry.functions.ratios import zero_if_null
from belfry.models.identity import (
    CONFIDENCE_LEVELS,
    expand_candidate_pairs,
    ordinal_rank,
)
from belfry.operators.joins import skew_safe_lookup


def get_most_common_name(persons: DataFrame) -> tuple[str, str] | None:
    """Return the most common lowercased (first, last) name, or None if no one has both parts."""
    top_row = (
        persons.filter("first_name != '' and last_name != ''")
        .groupBy(lower("first_name").alias("first"), lower("last_name").alias("last"))
        .count()
        .orderBy(desc("count"), "first", "last")
        .first()
    )
    return (top_row["first"], top_row["last"]) if top_row else None


def find_person(
    persons: DataFrame, first_name: str | None, last_name: str | None
) -> DataFrame:
    """Filter the person dimension by first and last name, ignoring case."""
    return persons.filter(
        (lower("first_name") == lower(lit(first_name)))
        & (lower("last_name") == lower(lit(last_name)))
    ).select(
        "pco_person_id",
        "es_user_id",
        "primary_source",
        "first_name",
        "last_name",
        "pco_email",
        "es_email",
        "pco_phone",
        "pco_campus_id",
        "es_match_method",
        "es_match_confidence",
    )


def ambiguous_matches(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ambiguous candidate pairs sorted by name, with the name's frequency in each system."""
    return (
        expand_candidate_pairs(
            blocks, candidates.filter(col("match_confidence") == "ambiguous")
        ).select(
            "pco_person_id",
            "es_user_id",
            "pco_first_name",
            "pco_last_name",
            "es_first_name",
            "es_last_name",
            "pco_count",
            "es_count",
        )
        # Include the IDs in the sort key so a very common name does not skew one partition.
        .orderBy("pco_last_name", "pco_first_name", "pco_person_id", "es_user_id")
    )


def compute_match_coverage(persons: DataFrame) -> DataFrame:
    """Count person dimension rows by source, match method and confidence."""
    return persons.groupBy(
        "primary_source", "es_match_method", "es_match_confidence"
    ).agg(count("*").alias("person_count"))


def compute_roster_link_coverage(
    roster: DataFrame, links: DataFrame, villages: DataFrame
) -> DataFrame:
    """Compute the share of each church's current members with an exact or likely person match.

    The full-name and ambiguous-match counts help explain gaps in coverage.
    """
    confidence = col("pco_match_confidence")
    return (
        roster.filter("is_current")
        .join(links, "person_local_id")
        .join(villages, "village_id", "left")
        .groupBy("church_code")
        .agg(
            count("*").alias("members"),
            count("last_name_norm").alias("with_full_name"),
            count_if(confidence == "ambiguous").alias("ambiguous"),
            count_if(confidence.isin("exact", "likely")).alias("linked"),
        )
        .withColumn("coverage", col("linked") / col("members"))
    )


def find_dropped_and_shared_users(
    blocks: DataFrame, candidates: DataFrame, matches: DataFrame
) -> DataFrame:
    """Find candidate users who are the best match for no person (dropped) or several (shared)."""
    block_sizes = blocks.groupBy("block").agg(count("*").alias("people"))
    best_rank = F.max(ordinal_rank("match_confidence", CONFIDENCE_LEVELS)).cast("int")
    candidate_stats = (
        skew_safe_lookup(candidates, block_sizes, ["block"])
        .groupBy("es_user_id")
        .agg(
            F.sum("people").alias("candidate_people"),
            element_at(lit(list(CONFIDENCE_LEVELS)), best_rank).alias(
                "best_confidence"
            ),
        )
    )
    match_counts = matches.groupBy("es_user_id").agg(count("*").alias("chosen_by"))
    return (
        candidate_stats.join(match_counts, "es_user_id", "left")
        .withColumns(zero_if_null("chosen_by"))
        .filter("chosen_by != 1")
        .selectExpr(
            "es_user_id",
            "if(chosen_by = 0, 'dropped', 'shared') as issue",
            "candidate_people",
            "chosen_by",
            "best_confidence",
        )
    )
