"""Report entry points. Each computes its inputs from the raw tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from belfry.models import gatherings
from belfry.models.villages import with_campus
from belfry.plans.warehouse import PeopleWarehouse, Warehouse
from belfry.reports import estimates, identity, journeys, network, scorecard, villages
from belfry.scratch import resolve_output_folder
from belfry.settings import DEFAULT_SETTINGS, Settings
from belfry.sources.tables import Table


def attendance_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance rates at the network, church and village levels."""
    warehouse = Warehouse(spark, data_dir)
    return villages.compute_attendance_rate_by_level(
        warehouse.roll_call, warehouse.turnout
    )


def weekly_church_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly attendance rate for each church."""
    warehouse = Warehouse(spark, data_dir)
    return villages.compute_weekly_church_rate(
        warehouse.roll_call, warehouse.villages_with_church
    )


def weekly_campus_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance and the number of villages that met, per campus and week."""
    return villages.compute_weekly_campus_trend(
        Warehouse(spark, data_dir).fact_village_gathering
    )


def latest_village_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each village's latest gathering, lowest attendance rate first, for coach follow-up."""
    warehouse = Warehouse(spark, data_dir, settings)
    trend = gatherings.with_trend(warehouse.turnout, settings.as_of)
    return villages.get_latest_village_health(trend, warehouse.villages_with_church)


def drifting_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return members who have missed several consecutive gatherings, for leader follow-up."""
    warehouse = Warehouse(spark, data_dir, settings)
    return villages.find_drifting_members(
        warehouse.member_engagement,
        warehouse.kept_roster,
        warehouse.villages_with_church,
    )


def quiet_villages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return villages whose last reported gathering was at least `quiet_days` before `as_of`."""
    warehouse = Warehouse(spark, data_dir, settings)
    return villages.quiet_villages(
        warehouse.valid_forms, warehouse.villages_with_church, settings
    )


def village_week_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per village and school-year week, including weeks with no gatherings."""
    warehouse = Warehouse(spark, data_dir, settings)
    held_gatherings = gatherings.with_attendee_count(
        *warehouse.together("held_gatherings", "presence")
    )
    return villages.build_village_week_calendar(
        warehouse.kept_villages,
        held_gatherings,
        settings.school_year_start,
        settings.as_of,
    )


def resubmission_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attendees that would be lost by keeping only each gathering's latest form."""
    warehouse = Warehouse(spark, data_dir)
    return villages.compute_resubmission_effect(
        *warehouse.together("form_keys", "logged_people")
    )


def miss_streak_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member return rates by miss streak length, for tuning engagement thresholds."""
    return villages.compute_miss_streak_outcomes(Warehouse(spark, data_dir).roll_call)


def network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide headcount and check-in totals as a single row."""
    warehouse = Warehouse(spark, data_dir)
    return network.network_totals(warehouse.fact_headcounts, warehouse.fact_check_ins)


def check_in_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and volunteer counts for each monthly cohort of newcomers."""
    return network.check_in_cohort_retention(Warehouse(spark, data_dir).fact_check_ins)


def baptisms_by_campus_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baptism counts per campus and year, with the network total."""
    warehouse = Warehouse(spark, data_dir)
    return network.baptisms_by_campus_year(
        warehouse.stage_people, warehouse.person_custom_fields
    )


def find_person(
    spark: SparkSession,
    data_dir: str,
    name: tuple[str, str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find people in either system by (first, last) `name`, defaulting to the most common name."""
    persons = PeopleWarehouse(spark, data_dir, settings).dim_person
    first_name, last_name = (
        name or identity.get_most_common_name(persons) or (None, None)
    )
    return identity.find_person(persons, first_name, last_name)


def ambiguous_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ambiguous name matches that need manual review."""
    warehouse = Warehouse(spark, data_dir, settings)
    return identity.ambiguous_matches(warehouse.match_blocks, warehouse.match_offers)


def match_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return person counts by source system, match method and confidence."""
    return identity.compute_match_coverage(
        PeopleWarehouse(spark, data_dir, settings).dim_person
    )


def roster_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each church's members that can be included in person-level metrics."""
    warehouse = Warehouse(spark, data_dir)
    inputs = warehouse.together("resolve_roster_chains", "roster_links", "dim_village")
    return identity.compute_roster_link_coverage(*inputs)


def dropped_and_shared_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return users who are dropped from the person dimension or matched to multiple people."""
    warehouse = Warehouse(spark, data_dir, settings)
    return identity.find_dropped_and_shared_users(
        warehouse.match_blocks, warehouse.match_offers, warehouse.best_matches
    )


def approx_unique_attendees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write attendee sketches per church and month, then roll them up to estimate distinct counts."""
    sketches = estimates.build_attendee_sketches(
        Warehouse(spark, data_dir).resolve_attendance
    )
    sketch_table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/summaries/attendee_sketches"
    )
    return estimates.estimate_unique_attendees(sketch_table.replace(sketches).read())


def approx_submission_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the form submission lag for each church."""
    return estimates.estimate_submission_lag(Warehouse(spark, data_dir).kept_forms)


def person_journey_stages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each person's stages, from first visit to leadership, and the days between them."""
    warehouse = Warehouse(spark, data_dir, settings)
    people, matches, visits = warehouse.together(
        "person_keys", "best_matches", "linked_presence"
    )
    evidence_dfs = [
        journeys.extract_check_in_evidence(warehouse.fact_check_ins),
        journeys.extract_village_evidence(visits),
        journeys.extract_profile_evidence(
            warehouse.stage_people, warehouse.person_custom_fields
        ),
        journeys.extract_user_evidence(warehouse.raw("es_users"), matches),
        journeys.extract_leader_evidence(
            people, warehouse.raw("es_catalog"), warehouse.dim_village
        ),
    ]
    return journeys.build_person_journey_stages(people, evidence_dfs)


def journey_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the number of people reaching and stopping at each stage, per campus."""
    return journeys.build_journey_funnel(
        person_journey_stages(spark, data_dir, settings)
    )


def church_health_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score churches on attendance, consistency, growth, volunteering and discipleship."""
    warehouse = PeopleWarehouse(spark, data_dir, settings)
    inputs = warehouse.together(
        "dim_village", "turnout", "dim_person", "fact_check_ins"
    )
    churches = with_campus(warehouse.kept_churches, warehouse.stage_campuses)
    return scorecard.build_church_health_scorecard(churches, *inputs, settings.as_of)
