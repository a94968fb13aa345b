"""Explicit schemas for the raw tables. The warehouse never relies on schema inference."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"": StringType(), "bigint": LongType(), "timestamp": TimestampType()}


def _parse_schema(columns: str) -> StructType:
    """Parse comma-separated `name [type]` entries into a schema. The default type is string."""
    column_specs = (column.strip().partition(" ") for column in columns.split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, _, type_name in column_specs]
    )


def _schema_with_load_metadata(columns: str) -> StructType:
    """Build the schema of a loaded table: the source columns plus load metadata columns."""
    return _parse_schema(
        f"raw_id, {columns}, extracted_at timestamp, generation bigint"
    )


# One row per delivery of a people system record; `attributes` and `relationships` are JSON strings.
RESOURCE_ENVELOPE = _schema_with_load_metadata("id, type, attributes, relationships")

RESOURCE_TABLES = {
    "pco_people": RESOURCE_ENVELOPE,
    "pco_activity": RESOURCE_ENVELOPE,
    "pco_lookups": RESOURCE_ENVELOPE,
}

# Flat exports from the engagement system. Column names keep the source system's spelling.
EXPORT_TABLES = {
    "es_users": _schema_with_load_metadata("""
        id bigint, firstname, lastname, username, usertype bigint, phone, city, state_province,
        country, address_line_1, address_line_2, zip_postal_code, site, tags, demographic,
        belief_status, relational_status, marital_status, discipleship_context,
        discipleship_generation, currentgroups, currentteams, group_id bigint, group_leader,
        last_village_activity, last_discipleship_activity, lastupdated timestamp
        """),
    "es_catalog": _schema_with_load_metadata("""
        feed, id bigint, name, sites, visibility bigint, created timestamp, lastupdated timestamp,
        description, leader, weekday, disabled, tags, grouptype, grouptags, leader_in_training,
        meetingtime, parentgroup bigint, leadershipgroups, disableregistrations, typename,
        teamtype, teamtags, parentteam bigint, body, coursetype, moderators,
        numberofmodules bigint, numberoftotalmodules bigint, numberofoptionalmodules bigint,
        numberofenrollments bigint, coursevisibility bigint, startdate, eventdate, starttime,
        address, eventleaders, attendance, attendencecounts, rostersize, rosterpercent
        """),
    "es_locations": _schema_with_load_metadata("""
        id, name, fullname, address, color, hidden, disabled, restricted, parentlocations,
        lastupdated timestamp
        """),
}

# Attendance workbook tabs. Every cell is a string and columns are identified by position.
SHEET_TABLES = {
    "sheet_churches": _parse_schema("""
        church_code, church_name, church_sk, workbook_id, form_id, form_url, church_email,
        church_pastor_email, church_manager_email, school_year_start_date, template_version,
        last_response_at, status, created_at
        """),
    "sheet_villages": _parse_schema("""
        village_id, church_code, village_name, tab_name, leader_names, page_item_id,
        checkbox_item_id, correction_item_id, newnames_item_id, status, created_at, academic_year
        """),
    "sheet_roster": _parse_schema("""
        village_id, person_local_id, display_name, choice_label, completeness, first_seen_at,
        retired_at, superseded_by
        """),
    "sheet_submissions": _parse_schema("""
        submission_id, church_code, village_id, gathering_date, gathering_type, activity_label,
        guest_count, attendee_count, submitted_by, submitted_at, processed_at, status
        """),
    "sheet_attendance_log": _parse_schema(
        "submission_id, village_id, person_local_id, person_name, attended_flag, loaded_at"
    ),
    "sheet_errors": _parse_schema(
        "logged_at, severity, context, church_code, village_id, message, payload"
    ),
}

RAW_TABLES = RESOURCE_TABLES | EXPORT_TABLES | SHEET_TABLES
