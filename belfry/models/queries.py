"""Entry points that build individual dimensions, facts and marts from the raw tables in `data_dir`.

Functions that persist a table write it under `output_dir` (by default, a new directory in the
shared folder) and return the table read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from belfry.models import groups, memberships, snapshots
from belfry.plans.warehouse import TABLES, PeopleWarehouse, Warehouse, WideWarehouse
from belfry.scratch import resolve_output_folder
from belfry.settings import DEFAULT_SETTINGS, Settings
from belfry.sources.raw import read_raw
from belfry.sources.tables import Table
from belfry.staging import engagement_system, people_system
from belfry.staging.type_problems import stage_and_report


def dim_campus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campuses joined by name to the engagement system's locations."""
    return Warehouse(spark, data_dir).dim_campus


def dim_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return households with their size and primary contact."""
    return Warehouse(spark, data_dir).dim_household


def dim_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service plans with their dates, counts and service type."""
    return Warehouse(spark, data_dir).dim_plan


def service_lookup_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of check-in events, service types and teams, including deleted ones."""
    return Warehouse(spark, data_dir).service_lookup_dimensions


def dim_check_in_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check-in events, including archived ones."""
    return Warehouse(spark, data_dir).dim_check_in_event


def dim_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service types that plans belong to, including deleted ones."""
    return Warehouse(spark, data_dir).dim_service_type


def dim_service_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams scheduled for services, including deleted ones."""
    return Warehouse(spark, data_dir).dim_service_team


def dim_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement system's groups with their leaders, schedule and sites."""
    return Warehouse(spark, data_dir).dim_group


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement system's serving teams."""
    return Warehouse(spark, data_dir).dim_team


def dim_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement system's courses with their modules and enrolments."""
    return Warehouse(spark, data_dir).dim_course


def fact_check_ins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return check-ins without child-safety columns. Type mismatches are persisted and logged."""
    check_ins = stage_and_report(spark, data_dir, people_system.CHECK_INS, output_dir)
    return check_ins.drop(*people_system.PRIVATE_CHECK_IN_COLUMNS)


def fact_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcounts by attendance type and event time."""
    return Warehouse(spark, data_dir).fact_headcounts


def fact_es_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement system's events with their recorded attendance."""
    return Warehouse(spark, data_dir).fact_es_events


def person_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's custom fields, such as baptism and ownership, pivoted to columns."""
    return Warehouse(spark, data_dir).person_custom_fields


def primary_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest primary email, phone and address."""
    return Warehouse(spark, data_dir).primary_contacts


def bridge_person_identity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all candidate person-user pairs matched on email or name, with match confidence."""
    return Warehouse(spark, data_dir, settings).bridge_person_identity


def dim_person(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per person across both systems with contacts, custom fields and best match."""
    return PeopleWarehouse(spark, data_dir, settings).dim_person


def resolve_roster_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each roster entry to its current entry by following name corrections."""
    return Warehouse(spark, data_dir).resolve_roster_chains


def resolve_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per attendee and gathering, deduplicated across forms and superseded ids."""
    return Warehouse(spark, data_dir).resolve_attendance


def membership_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range in which each member is expected to attend their village."""
    return Warehouse(spark, data_dir).membership_windows


def dim_village(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return villages with their church and campus."""
    return Warehouse(spark, data_dir).dim_village


def link_roster_to_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster entry with the person matched on full name and the match confidence."""
    return Warehouse(spark, data_dir).roster_links


def dim_village_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster entry with its corrections, membership window, village and person."""
    return Warehouse(spark, data_dir).dim_village_member


def fact_village_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forms as submitted, to audit resubmissions and counts that differ from the log."""
    return Warehouse(spark, data_dir).fact_village_submission


def fact_village_gathering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each village gathering with its actual and expected attendance."""
    return Warehouse(spark, data_dir).fact_village_gathering


def fact_village_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member and gathering, including absences, which the log omits."""
    return WideWarehouse(spark, data_dir).fact_village_attendance


def exact_group_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-group pairs where the group name exactly matches one in the user's group list."""
    warehouse = Warehouse(spark, data_dir)
    return groups.exact_group_membership(warehouse.dim_group, warehouse.stage_es_users)


def group_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's hierarchy position and its rolled-up groups and users, for coaches."""
    warehouse = Warehouse(spark, data_dir)
    return groups.roll_up_group_hierarchy(warehouse.dim_group, warehouse.stage_es_users)


def mart_attendance_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly headcounts and check-ins."""
    trends = _write_table(
        Warehouse(spark, data_dir), "mart_attendance_trends", output_dir
    )
    return trends.orderBy("week_start")


def mart_campus_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each campus with its group count."""
    return _write_table(Warehouse(spark, data_dir), "mart_campus_summary", output_dir)


def mart_group_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each group with its primary campus and member count."""
    return _write_table(
        Warehouse(spark, data_dir, settings), "mart_group_summary", output_dir
    )


def mart_person_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each person's profile with their check-in frequency and recency."""
    return _write_table(
        PeopleWarehouse(spark, data_dir, settings), "mart_person_engagement", output_dir
    )


def mart_village_attendance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write village health metrics per gathering: attendance change, gap and moving average."""
    return _write_table(
        Warehouse(spark, data_dir, settings), "mart_village_attendance", output_dir
    )


def mart_member_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each member's attendance rates, absence streak and status, to track disengagement."""
    return _write_table(
        Warehouse(spark, data_dir, settings), "mart_member_engagement", output_dir
    )


def snapshot_user_and_group_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each user's belief status and each group's leader."""
    warehouse = Warehouse(spark, data_dir)
    history = snapshots.build_user_and_group_history(
        warehouse.raw("es_users"),
        engagement_system.GROUPS.deliveries(warehouse.raw("es_catalog")),
    )
    path = (
        f"{resolve_output_folder(spark, output_dir)}/snapshots/user_and_group_history"
    )
    return Table(spark, path).replace(history).read()


def person_monthly_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write per-person activity snapshots for the school year, partitioned by month end."""
    warehouse = Warehouse(spark, data_dir, settings)
    snapshot = snapshots.build_person_monthly_snapshot(
        *warehouse.together("person_keys", "fact_check_ins", "linked_presence"),
        snapshots.get_month_ends(settings.school_year_start, settings.as_of),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/snapshots/person_monthly"
    return Table(spark, path, partition_by="month_end").replace(snapshot).read()


def membership_movements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write campus and status change events, and return monthly gains and losses per campus."""
    deliveries = people_system.PEOPLE.deliveries(
        read_raw(spark, data_dir, "pco_people")
    )
    fact_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/snapshots/fact_membership_events",
    )
    events = fact_table.replace(memberships.build_membership_events(deliveries)).read()
    return memberships.aggregate_monthly_movements(events)


def _write_table(warehouse: Warehouse, name: str, output_dir: str | None) -> DataFrame:
    """Write a single table, without its upstream dependencies, and read it back."""
    table = TABLES[name].table(
        warehouse.spark, resolve_output_folder(warehouse.spark, output_dir)
    )
    return table.replace(warehouse.named(name)).read()
