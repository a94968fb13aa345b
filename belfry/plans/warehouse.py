"""The warehouse DAG: the model and inputs for each table."""

from functools import partial
from operator import attrgetter, methodcaller
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from belfry.functions.dates import utc_date
from belfry.models import (
    activity,
    attendance,
    campuses,
    engagement,
    gatherings,
    groups,
    identity,
    people,
    roster,
    villages,
)
from belfry.models.attendance import ATTENDANCE_KEYS, GATHERING_KEYS
from belfry.operators.joins import union_all
from belfry.plans.steps import PublishedStep, Step, Pipeline
from belfry.session import run_concurrently
from belfry.sources.tables import Table
from belfry.staging import engagement_system, people_system, workbook
from belfry.staging.resources import Resource
from belfry.staging.type_problems import (
    get_invalid_rows,
    materialize_parsed_records,
    get_staged_records,
)
from belfry.staging.views import Source
from belfry.staging.workbook import Tab

_SETTINGS = attrgetter("settings")
_AS_OF = attrgetter("settings.as_of")
_WHOLE_ITEMS = attrgetter("settings.whole_list_items")
_KEEP_UNCHOSEN = attrgetter("settings.keep_unchosen_users")


def _source_staging_step(source: Source, without: tuple[str, ...] = ()) -> Step:
    """Create a step for a source's typed staging view, dropping the `without` columns."""
    return Step(methodcaller("drop", *without), methodcaller("stage", source))


def _deduplicated_tab_step(tab: Tab, shared: bool = False) -> Step:
    """Create a step for a workbook tab's typed view, deduplicated by id."""
    return Step(tab.kept, methodcaller("raw", tab.table), shared=shared)


def _core_table_step(
    source: Source, *key: str, without: tuple[str, ...] = (), **storage_options: Any
) -> PublishedStep:
    """Create a step that publishes a single source's current records as a core table."""
    staging_step = _source_staging_step(source, without)
    return PublishedStep(
        staging_step.model, *staging_step.inputs, key=list(key), **storage_options
    )


class Warehouse(Pipeline):
    """Exposes each dimension, fact and mart as a lazy attribute that computes only what it needs.

    Without an `output_dir`, tables are plain DataFrames. With one, each table is written on first
    access and read back by downstream steps, so tables are built in dependency order.
    """

    # Staging views.

    stage_people = _source_staging_step(people_system.PEOPLE)
    stage_contacts = _source_staging_step(people_system.CONTACTS)
    stage_phone_numbers = _source_staging_step(people_system.PHONE_NUMBERS)
    stage_field_data = _source_staging_step(people_system.FIELD_DATA)
    stage_field_definitions = _source_staging_step(people_system.FIELD_DEFINITIONS)
    stage_campuses = _source_staging_step(people_system.CAMPUSES)
    stage_es_users = _source_staging_step(engagement_system.USERS)
    stage_es_locations = _source_staging_step(engagement_system.LOCATIONS)
    stage_churches = _source_staging_step(workbook.CHURCHES)
    stage_villages = _source_staging_step(workbook.VILLAGES)
    stage_roster = _source_staging_step(workbook.ROSTER)
    stage_submissions = _source_staging_step(workbook.SUBMISSIONS)
    stage_attendance_log = _source_staging_step(workbook.ATTENDANCE_LOG)

    kept_churches = _deduplicated_tab_step(workbook.CHURCHES)
    kept_villages = _deduplicated_tab_step(workbook.VILLAGES)
    kept_roster = _deduplicated_tab_step(workbook.ROSTER, shared=True)
    kept_forms = _deduplicated_tab_step(workbook.SUBMISSIONS)

    # Single-source dimensions and facts.

    dim_household = _core_table_step(people_system.HOUSEHOLDS, "pco_household_id")
    dim_plan = _core_table_step(
        people_system.PLANS, "pco_plan_id", without=("plan_notes_count",)
    )
    dim_group = _core_table_step(engagement_system.GROUPS, "es_group_id")
    dim_team = _core_table_step(engagement_system.TEAMS, "es_team_id")
    dim_course = _core_table_step(engagement_system.COURSES, "es_course_id")
    fact_es_events = _core_table_step(engagement_system.EVENTS, "es_event_id")
    fact_headcounts = _core_table_step(people_system.HEADCOUNTS, "pco_headcount_id")
    fact_check_ins = _core_table_step(
        people_system.CHECK_INS,
        "pco_check_in_id",
        without=people_system.PRIVATE_CHECK_IN_COLUMNS,
        dated_by=partial(utc_date, "created_at"),
    )

    # These three small dimensions are stored as one table.
    service_lookup_dimensions = _core_table_step(
        people_system.SERVICE_LOOKUPS, "type", "id"
    )
    dim_check_in_event = _source_staging_step(people_system.CHECK_IN_EVENTS)
    dim_service_type = _source_staging_step(people_system.SERVICE_TYPES)
    dim_service_team = _source_staging_step(
        people_system.SERVICE_TEAMS, without=("default_prepare_notifications",)
    )

    # People and users.

    dim_campus = PublishedStep(
        campuses.dim_campus,
        stage_campuses,
        stage_es_locations,
        key=["pco_campus_id", "es_location_id"],
    )
    person_custom_fields = PublishedStep(
        people.person_custom_fields,
        stage_field_data,
        stage_field_definitions,
        key=["pco_person_id"],
    )
    primary_contacts = Step(people.primary_contacts, stage_contacts)

    person_keys = Step(identity.person_keys, stage_people, shared=True)
    user_keys = Step(identity.user_keys, stage_es_users, shared=True)
    emails = Step(methodcaller("where", "type = 'Email'"), stage_contacts)
    email_keys = Step(identity.email_keys, emails, shared=True)
    shared_emails = Step(identity.shared_emails, email_keys, person_keys, user_keys)
    match_blocks = Step(
        identity.match_blocks, person_keys, shared_emails, dim_campus, shared=True
    )
    match_offers = Step(
        identity.match_offers,
        match_blocks,
        person_keys,
        user_keys,
        _WHOLE_ITEMS,
        shared=True,
    )
    best_matches = Step(identity.best_matches, match_blocks, match_offers)

    bridge_person_identity = PublishedStep(
        identity.bridge_person_identity,
        match_blocks,
        match_offers,
        key=["pco_person_id", "es_user_id"],
    )
    dim_person = PublishedStep(
        people.dim_person,
        stage_people,
        primary_contacts,
        person_custom_fields,
        stage_es_users,
        best_matches,
        match_offers,
        _KEEP_UNCHOSEN,
        key=["pco_person_id", "es_user_id"],
    )

    # Villages and their rosters.

    villages_with_church = Step(
        villages.villages_with_church, kept_villages, kept_churches
    )
    dim_village = PublishedStep(
        villages.dim_village,
        villages_with_church,
        stage_campuses,
        key=["village_id"],
        shared=True,
    )
    roster_corrections = Step(roster.roster_corrections, kept_roster, shared=True)
    resolve_roster_chains = PublishedStep(
        roster.resolve_roster_chains,
        kept_roster,
        roster_corrections,
        key=["person_local_id"],
    )
    roster_links = Step(
        roster.link_roster_to_people,
        resolve_roster_chains,
        dim_village,
        person_keys,
        shared=True,
    )

    # Attendance and membership periods.

    valid_forms = Step(attendance.valid_forms, kept_forms)
    form_keys = Step(attendance.form_keys, valid_forms, shared=True)
    logged_people = Step(
        attendance.logged_people, stage_attendance_log, roster_corrections
    )
    resolve_attendance = PublishedStep(
        attendance.resolve_attendance, form_keys, logged_people, key=ATTENDANCE_KEYS
    )
    logged_visits = Step(
        attendance.logged_visits, form_keys, stage_attendance_log, shared=True
    )
    visits = Step(
        attendance.corrected_visits, logged_visits, roster_corrections, shared=True
    )
    presence = Step(attendance.presence, visits)
    linked_presence = Step(attendance.linked_presence, visits, roster_links)
    membership_windows = PublishedStep(
        attendance.membership_windows,
        resolve_roster_chains,
        presence,
        key=["person_local_id"],
        shared=True,
    )
    dim_village_member = PublishedStep(
        roster.dim_village_member,
        resolve_roster_chains,
        membership_windows,
        roster_links,
        dim_village,
        key=["person_local_id"],
        shared=True,
    )

    # Gatherings, absences and engagement.

    held_gatherings = Step(gatherings.held_gatherings, form_keys, shared=True)
    turnout = Step(
        gatherings.with_turnout, held_gatherings, presence, membership_windows
    )
    roll_call = Step(attendance.roll_call, held_gatherings, membership_windows, visits)
    member_engagement = Step(
        engagement.member_engagement, roll_call, membership_windows, _SETTINGS
    )
    gathering_details = Step(
        gatherings.gathering_details, valid_forms, dim_village, shared=True
    )

    fact_village_submission = PublishedStep(
        gatherings.fact_village_submission,
        kept_forms,
        stage_attendance_log,
        dim_village,
        key=["submission_id"],
    )
    fact_village_gathering = PublishedStep(
        gatherings.fact_village_gathering,
        gathering_details,
        presence,
        membership_windows,
        key=GATHERING_KEYS,
    )
    fact_village_attendance = PublishedStep(
        attendance.fact_village_attendance,
        gathering_details,
        dim_village_member,
        visits,
        resolve_attendance,
        key=ATTENDANCE_KEYS,
        dated_by=partial(col, "gathering_date"),
        # This is by far the largest table, and its joins already partition it evenly.
        rebalance=False,
        # Most of the data is hex keys, which Zstandard compresses by half and Snappy does not.
        compression="zstd",
    )

    # Marts.

    mart_attendance_trends = PublishedStep(
        activity.mart_attendance_trends,
        fact_headcounts,
        fact_check_ins,
        layer="marts",
        key=["week_start"],
    )
    mart_campus_summary = PublishedStep(
        campuses.mart_campus_summary,
        dim_campus,
        dim_group,
        layer="marts",
        key=["pco_campus_id", "es_location_id"],
    )
    mart_group_summary = PublishedStep(
        groups.mart_group_summary,
        dim_group,
        stage_es_users,
        stage_es_locations,
        _WHOLE_ITEMS,
        layer="marts",
        key=["es_group_id"],
    )
    mart_person_engagement = PublishedStep(
        activity.mart_person_engagement,
        dim_person,
        fact_check_ins,
        _AS_OF,
        layer="marts",
        key=["primary_source", "person_id"],
    )
    mart_village_attendance = PublishedStep(
        gatherings.mart_village_attendance,
        fact_village_gathering,
        _AS_OF,
        layer="marts",
        key=GATHERING_KEYS,
    )
    mart_member_engagement = PublishedStep(
        engagement.mart_member_engagement,
        member_engagement,
        dim_village_member,
        layer="marts",
        key=["person_local_id"],
    )

    def stage(self, source: Source) -> DataFrame:
        """Return a source's typed staging rows."""
        return source.stage(self.raw(source.table))

    def build(self, *names: str) -> "Warehouse":
        """Write the named tables (default: all) and their dependencies, leaving others untouched.

        Each table is replaced atomically, so an interrupted build can simply be rerun.
        """
        if self.output_dir is None:
            raise ValueError("a build needs an output_dir")
        unknown_names = sorted(set(names) - set(TABLES))
        if unknown_names:
            raise ValueError(f"no such warehouse tables: {', '.join(unknown_names)}")
        # The tables declared last have the longest dependency chains, so start them first.
        self.together(*(names or reversed(TABLES)))
        return self

    def reuse_stored(self) -> "Warehouse":
        """Reuse the existing tables in `output_dir` instead of rebuilding them."""
        for name, table in get_stored_tables(self.spark, self.output_dir).items():
            self.once(name, table.read)
        return self


class PeopleWarehouse(Warehouse):
    """A warehouse for jobs that need full person records, staged once and reused for matching."""

    also_shared = frozenset({"stage_people", "stage_contacts", "stage_es_users"})


class WideWarehouse(PeopleWarehouse):
    """A warehouse for jobs that also need attendance with its lineage.

    The compact `visits` step is derived from `resolve_attendance` to avoid rescanning the log.
    """

    also_shared = PeopleWarehouse.also_shared | {"kept_forms", "resolve_attendance"}

    visits = Step(attendance.as_visits, Warehouse.resolve_attendance, shared=True)


class ValidatedWarehouse(WideWarehouse):
    """A warehouse that captures raw records with invalid values during parsing, for quarantine."""

    CHECKED = (
        people_system.PEOPLE,
        people_system.CONTACTS,
        people_system.FIELD_DATA,
        people_system.HOUSEHOLDS,
        people_system.CHECK_INS,
        people_system.HEADCOUNTS,
        people_system.PLANS,
    )

    also_shared = frozenset({"stage_es_users", "kept_forms", "resolve_attendance"})

    def stage(self, source: Source) -> DataFrame:
        if source in self.CHECKED:
            return get_staged_records(self._parsed(source))
        return super().stage(source)

    def offenders(self) -> DataFrame:
        """Return the `CHECKED` resources' invalid raw rows, with `problems` and `source_table`."""

        def get_resource_invalid_rows(resource: Resource) -> DataFrame:
            invalid_df = get_invalid_rows(self._parsed(resource))
            return invalid_df.withColumn("source_table", lit(resource.table))

        return union_all(
            run_concurrently(self.spark, get_resource_invalid_rows, self.CHECKED)
        )

    def _parsed(self, resource: Resource) -> DataFrame:
        return self.once(
            resource.key,
            lambda: materialize_parsed_records(self.raw(resource.table), resource),
        )


TABLES = {
    name: step
    for name, step in vars(Warehouse).items()
    if isinstance(step, PublishedStep)
}


def get_stored_tables(spark: SparkSession, output_dir: str) -> dict[str, Table]:
    """Return the warehouse tables that exist in `output_dir`, keyed by name."""
    tables = {name: step.table(spark, output_dir) for name, step in TABLES.items()}
    return {name: table for name, table in tables.items() if table.exists()}


def publish_tables(spark: SparkSession, output_dir: str) -> list[str]:
    """Register each table in `output_dir` as a temp view of the same name, and return the names.

    Views are pinned to the current table version, so a build does not affect a running analysis.
    Call again to pick up newer versions.
    """
    tables = get_stored_tables(spark, output_dir)
    for name, table in tables.items():
        table.read().createOrReplaceTempView(name)
    return list(tables)
