"""Reports on each person's journey from first visit to leadership.

No source system records journey stages directly. Each `extract_*_evidence` function infers them
from one source and returns `pco_person_id`, `stage`, `reached_on` (null if unknown) and `evidence`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    split,
    struct,
    when,
)

from belfry.functions.dates import days_between, utc_date
from belfry.functions.text import normalize_text
from belfry.models.activity import is_volunteer
from belfry.operators.joins import union_all
from belfry.reports.milestones import (
    baptized_on,
    is_answered,
    is_baptized,
    is_owner,
    owner_since,
)

STAGES = ("first_visit", "village", "baptism", "ownership", "serving", "leadership")


def extract_check_in_evidence(check_ins: DataFrame) -> DataFrame:
    """Extract `first_visit` evidence from all check-ins and `serving` from volunteer check-ins."""
    check_in_date = utc_date("created_at")
    return _explode_evidence(
        check_ins,
        _evidence_struct("first_visit", "check_in", check_in_date),
        when(
            is_volunteer(),
            _evidence_struct("serving", "volunteer_check_in", check_in_date),
        ),
    )


def extract_village_evidence(village_visits: DataFrame) -> DataFrame:
    """Extract `first_visit` and `village` evidence from each gathering attended."""
    visit_date = col("gathering_date")
    return _explode_evidence(
        village_visits,
        _evidence_struct("first_visit", "gathering", visit_date),
        _evidence_struct("village", "gathering", visit_date),
    )


def extract_profile_evidence(people: DataFrame, custom_fields: DataFrame) -> DataFrame:
    """Extract stage evidence from each person's profile and custom fields."""
    return _explode_evidence(
        people.join(custom_fields, "pco_person_id", "left"),
        _evidence_struct("first_visit", "profile_created", utc_date("created_at")),
        when(is_baptized(), _evidence_struct("baptism", "profile", baptized_on())),
        when(is_owner(), _evidence_struct("ownership", "profile", owner_since())),
        when(is_answered("serving"), _evidence_struct("serving", "profile")),
        when(is_answered("staff_role"), _evidence_struct("leadership", "staff_role")),
    )


def extract_user_evidence(user_versions: DataFrame, matches: DataFrame) -> DataFrame:
    """Extract stage evidence from all record versions of unambiguously matched users.

    Each piece of evidence is dated by the earliest version that contains it.
    """
    unambiguous_matches = matches.filter(col("match_confidence") != "ambiguous")
    updated_date = utc_date("lastupdated")
    user_evidence = _explode_evidence(
        user_versions.withColumn("es_user_id", col("id").cast("string")),
        when(
            is_answered("currentgroups"),
            _evidence_struct("village", "group_list", updated_date),
        ),
        when(
            is_answered("currentteams"),
            _evidence_struct("serving", "team_list", updated_date),
        ),
        when(
            col("belief_status") == "Leading",
            _evidence_struct("leadership", "belief_status", updated_date),
        ),
        about="es_user_id",
    )
    earliest_evidence = user_evidence.groupBy("es_user_id", "stage", "evidence").agg(
        F.min("reached_on").alias("reached_on")
    )
    return unambiguous_matches.join(earliest_evidence, "es_user_id").select(
        "pco_person_id", "stage", "reached_on", "evidence"
    )


def extract_leader_evidence(
    people: DataFrame, catalog: DataFrame, villages: DataFrame
) -> DataFrame:
    """Extract `leadership` evidence from leaders listed in any version of a group, team or village.

    Name is the only available join key, so names shared by several people are excluded.
    """
    leaders = union_all(
        [
            catalog.filter(col("feed").isin("groups", "teams")).select(
                "leader",
                utc_date("lastupdated").alias("since"),
                concat(lit("leads_"), "feed").alias("role"),
            ),
            villages.select(
                explode(split("leader_names", ",")).alias("leader"),
                col("village_created_date").alias("since"),
                lit("leads_villages").alias("role"),
            ),
        ]
    )
    unique_names = (
        people.filter("first_key != '' and last_key != ''")
        .groupBy(concat_ws(" ", "first_key", "last_key").alias("name"))
        .agg(count("*").alias("bearers"), F.min("pco_person_id").alias("pco_person_id"))
        .filter("bearers = 1")
    )
    earliest_evidence = leaders.groupBy(
        normalize_text("leader").alias("name"), "role"
    ).agg(F.min("since").alias("since"))
    return earliest_evidence.join(unique_names, "name").selectExpr(
        "pco_person_id",
        "'leadership' as stage",
        "since as reached_on",
        "role as evidence",
    )


def build_person_journey_stages(
    people: DataFrame, evidence_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Build one row per known person and stage reached, using the earliest evidence.

    Having a profile counts as a first visit, so everyone has at least that row.
    `days_from_previous_stage` is measured from the nearest preceding stage that has a date, and is
    negative when the stages were reached out of order.
    """
    earliest = F.min(struct(isnull("reached_on"), "reached_on", "evidence"))
    person_stages = (
        union_all(evidence_dfs)
        .groupBy("pco_person_id", "stage")
        .agg(
            earliest["reached_on"].alias("reached_on"),
            earliest["evidence"].alias("evidence"),
        )
        .join(people, "pco_person_id")
        .withColumn("stage_number", array_position(lit(list(STAGES)), col("stage")))
    )
    stage_window = Window.partitionBy("pco_person_id").orderBy("stage_number")
    dated_stage = when(isnotnull("reached_on"), struct("stage", "reached_on"))
    previous_stage = last(dated_stage, True).over(
        stage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return person_stages.withColumn("previous", previous_stage).select(
        "pco_person_id",
        "pco_campus_id",
        "stage_number",
        "stage",
        "reached_on",
        "evidence",
        col("previous.stage").alias("previous_stage"),
        days_between("previous.reached_on", "reached_on").alias(
            "days_from_previous_stage"
        ),
        isnull(lead("stage").over(stage_window)).alias("is_furthest_stage"),
    )


def build_journey_funnel(journeys: DataFrame) -> DataFrame:
    """Count people reaching and stopping at each stage per campus, with the median days to reach it.

    The median is exact and takes the lower of two middle values. Spark computes it from the
    frequency of each distinct day count.
    """
    median_days = expr(
        "percentile_disc(0.5) within group (order by days_from_previous_stage)"
    )
    return (
        journeys.groupBy("pco_campus_id", "stage_number", "stage")
        .agg(
            count("*").alias("people"),
            count_if("is_furthest_stage").alias("people_staying_here"),
            median_days.cast("long").alias("median_days_to_reach"),
        )
        .orderBy("pco_campus_id", "stage_number")
    )


def _evidence_struct(
    stage: str, evidence: str, reached_on: Column | None = None
) -> Column:
    return struct(
        lit(stage).alias("stage"),
        lit(reached_on).cast("date").alias("reached_on"),
        lit(evidence).alias("evidence"),
    )


def _explode_evidence(
    df: DataFrame, *evidence_structs: Column, about: str = "pco_person_id"
) -> DataFrame:
    """Return one row per non-null evidence struct, with the ID column named by `about`."""
    evidence_arrays = df.select(about, array(*evidence_structs).alias("signs"))
    return evidence_arrays.select(about, inline("signs")).dropna(subset="stage")
