"""Resolve village roster entries to their current ids and link them to the people system.

Names are never updated in place in the workbook. A correction appends a new entry, which the old
entry references through `superseded_by`. Existing log rows keep the old id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    lower,
    size,
    split,
    when,
)

from belfry.functions.ratios import zero_if_null
from belfry.functions.text import SPACE
from belfry.models import layouts
from belfry.models.identity import NAME_KEYS
from belfry.operators.chains import find_cycles, resolve_chains
from belfry.operators.joins import skew_safe_lookup, union_all


def roster_corrections(roster: DataFrame) -> DataFrame:
    """Map each superseded entry to its `current_person_local_id` and `supersede_hops`.

    Entries whose chain hits a cycle or a missing id are omitted, so they keep their own id.
    """
    entry_ids = roster.select(col("person_local_id").alias("end"))
    return (
        resolve_chains(_get_correction_links(roster))
        .ends.join(entry_ids, "end", "left_semi")
        .selectExpr(
            "node as person_local_id",
            "end as current_person_local_id",
            "hops as supersede_hops",
        )
    )


def with_current_ids(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add the `current_person_local_id` and `supersede_hops` of each row's `person_local_id`."""
    current_id = coalesce("current_person_local_id", "person_local_id")
    return df.join(corrections, "person_local_id", "left").withColumns(
        {"current_person_local_id": current_id, **zero_if_null("supersede_hops")}
    )


def resolve_roster_chains(roster: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every roster entry with its current id after applying corrections."""
    return with_current_ids(roster, corrections).select(
        "person_local_id",
        "village_id",
        "current_person_local_id",
        "supersede_hops",
        (col("supersede_hops") == 0).alias("is_current"),
        "display_name",
        "choice_label",
        "name_completeness",
        "first_seen_date",
        "retired_date",
        "superseded_by",
    )


def find_broken_correction_chains(roster: DataFrame) -> DataFrame:
    """Return entries with a dangling or cyclic chain, along with the `reason` and offending id."""
    links = _get_correction_links(roster)
    chains = resolve_chains(links)
    entry_ids = roster.select(col("person_local_id").alias("end"))
    dangling = chains.ends.join(entry_ids, "end", "left_anti").selectExpr(
        "node as person_local_id", "'dangling' as reason", "end as culprit_id"
    )
    cyclic = find_cycles(links.join(chains.endless, "node", "left_semi")).selectExpr(
        "node as person_local_id",
        "if(on_loop, 'in_cycle', 'into_cycle') as reason",
        "loop as culprit_id",
    )
    broken = union_all([dangling, cyclic])
    return roster.select("person_local_id", "village_id").join(
        broken, "person_local_id"
    )


def link_roster_to_people(
    entries: DataFrame, villages: DataFrame, people: DataFrame
) -> DataFrame:
    """Return each resolved entry's name keys and, if it is current, its `member_profiles` match."""
    campuses = villages.select("village_id", "pco_campus_id")
    return member_profiles(entries, campuses, people).selectExpr(
        "person_local_id",
        "first_key as first_name_norm",
        "last_key as last_name_norm",
        "if(is_current, pco_person_id, null) as pco_person_id",
        "if(is_current, pco_match_confidence, 'unmatched') as pco_match_confidence",
    )


def member_profiles(
    entries: DataFrame, villages: DataFrame, people: DataFrame
) -> DataFrame:
    """Join entries to villages and match them to people on full name, preferring the same campus.

    Entries with an unknown village are left unmatched. Before the join, people are aggregated to a
    count and minimum id per name, and per name and campus. Each lookup therefore matches at most
    one row, so common names cause no fan-out.
    """
    name_parts = split("display_name", f"{SPACE}+", 2)
    is_full_name = col("has_full_name") & (size(name_parts) == 2)
    key_exprs = {
        key: when(is_full_name, lower(get(name_parts, i)))
        for i, key in enumerate(NAME_KEYS)
    }
    village_lookup = villages.withColumn("has_village", lit(True))
    keyed_entries = (
        skew_safe_lookup(
            entries, village_lookup, ["village_id"], row_id="person_local_id"
        )
        .withColumn("has_full_name", col("name_completeness") == "full")
        .withColumns(key_exprs)
    )

    name_lookup = people.groupBy(NAME_KEYS).agg(
        count("*").alias("candidates"), F.min("pco_person_id").alias("any_id")
    )
    name_campus_lookup = people.groupBy(*NAME_KEYS, "pco_campus_id").agg(
        count("*").alias("local_candidates"), F.min("pco_person_id").alias("local_id")
    )
    is_linked = isnotnull("has_village") & isnotnull("candidates")
    confidence = (
        when(~is_linked, "unmatched")
        .when(col("local_candidates") == 1, "exact")
        .when(col("candidates") == 1, "likely")
        .otherwise("ambiguous")
    )
    candidates = skew_safe_lookup(
        keyed_entries, name_lookup, NAME_KEYS, row_id="person_local_id"
    )
    return skew_safe_lookup(
        candidates,
        name_campus_lookup,
        [*NAME_KEYS, "pco_campus_id"],
        row_id="person_local_id",
    ).select(
        *keyed_entries.columns,
        when(is_linked, coalesce("local_id", "any_id")).alias("pco_person_id"),
        confidence.alias("pco_match_confidence"),
    )


def dim_village_member(
    entries: DataFrame, windows: DataFrame, links: DataFrame, villages: DataFrame
) -> DataFrame:
    """Join each resolved entry to its membership window, linked person and village."""
    return (
        entries.join(
            windows.drop("village_id", "first_seen_date", "is_retired"),
            "person_local_id",
            "left",
        )
        .join(links, "person_local_id")
        .join(villages, "village_id", "left")
        .withColumns(
            {
                "has_full_name": col("name_completeness") == "full",
                "is_retired": isnotnull("retired_date"),
                **zero_if_null("gatherings_attended"),
            }
        )
        .select(layouts.DIM_VILLAGE_MEMBER)
    )


def _get_correction_links(roster: DataFrame) -> DataFrame:
    superseded = roster.filter(isnotnull("superseded_by"))
    return superseded.selectExpr(
        "person_local_id as node", "superseded_by as successor"
    )
