"""Resource definitions and column mappings for the people system's record types."""

from belfry.staging.resources import (
    CREATED_AT,
    UPDATED_AT,
    Resource,
    attribute,
    relationship,
)

PEOPLE = Resource(
    "pco_people",
    ("Person",),
    "pco_person_id",
    (
        attribute("first_name"),
        attribute("last_name"),
        attribute("full_name", source="name"),
        attribute("nickname"),
        attribute("given_name"),
        attribute("middle_name"),
        attribute("gender"),
        attribute("membership"),
        attribute("status"),
        attribute("birthdate", "date"),
        attribute("anniversary", "date"),
        attribute("grade", "bigint"),
        attribute("graduation_year", "bigint"),
        attribute("school_type"),
        attribute("is_child", "boolean", source="child"),
        attribute("avatar_url", source="avatar"),
        attribute("directory_status"),
        attribute("passed_background_check", "boolean"),
        relationship("pco_campus_id", "primary_campus"),
        attribute("inactivated_at", "timestamp"),
        CREATED_AT,
        UPDATED_AT,
    ),
)

_CONTACT_FIELDS = (
    relationship("pco_person_id", "person"),
    attribute("is_primary", "boolean", source="primary"),
    attribute("location"),
)
_EMAIL_FIELDS = (
    attribute("email_address", source="address"),
    attribute("is_blocked", "boolean", source="blocked"),
)
_PHONE_FIELDS = (
    attribute("phone_number", source="number"),
    attribute("phone_e164", source="e164"),
    attribute("phone_national", source="national"),
    attribute("phone_international", source="international"),
    attribute("carrier"),
)
_ADDRESS_FIELDS = (
    attribute("street_line_1"),
    attribute("street_line_2"),
    attribute("city"),
    attribute("state"),
    attribute("zip"),
    attribute("country_code"),
    attribute("country_name"),
)

EMAILS = Resource(
    "pco_people",
    ("Email",),
    "pco_email_id",
    (*_CONTACT_FIELDS, *_EMAIL_FIELDS, CREATED_AT, UPDATED_AT),
)

PHONE_NUMBERS = Resource(
    "pco_people",
    ("PhoneNumber",),
    "pco_phone_id",
    (
        *_CONTACT_FIELDS,
        *_PHONE_FIELDS,
        attribute("country_code"),
        CREATED_AT,
        UPDATED_AT,
    ),
)

ADDRESSES = Resource(
    "pco_people",
    ("Address",),
    "pco_address_id",
    (*_CONTACT_FIELDS, *_ADDRESS_FIELDS, CREATED_AT, UPDATED_AT),
)

# Stages all three contact types in a single pass.
CONTACTS = Resource(
    "pco_people",
    ("Email", "PhoneNumber", "Address"),
    "contact_id",
    (
        *_CONTACT_FIELDS,
        *_EMAIL_FIELDS,
        *_PHONE_FIELDS,
        *_ADDRESS_FIELDS,
        CREATED_AT,
        UPDATED_AT,
    ),
)

FIELD_DATA = Resource(
    "pco_people",
    ("FieldDatum",),
    "pco_field_data_id",
    (
        relationship("pco_person_id", "customizable"),
        relationship("pco_field_definition_id", "field_definition"),
        attribute("field_value", source="value"),
        attribute("file_name"),
    ),
)

HOUSEHOLDS = Resource(
    "pco_people",
    ("Household",),
    "pco_household_id",
    (
        attribute("household_name", source="name"),
        attribute("member_count", "bigint"),
        attribute("primary_contact_id"),
        attribute("primary_contact_name"),
        CREATED_AT,
        UPDATED_AT,
    ),
)

CHECK_INS = Resource(
    "pco_activity",
    ("CheckIn",),
    "pco_check_in_id",
    (
        relationship("pco_person_id", "person"),
        relationship("pco_event_id", "event"),
        relationship("pco_event_period_id", "event_period"),
        attribute("first_name"),
        attribute("last_name"),
        attribute("kind"),
        attribute("check_in_number", "bigint", source="number"),
        attribute("is_one_time_guest", "boolean", source="one_time_guest"),
        attribute("security_code"),
        attribute("emergency_contact_name"),
        attribute("emergency_contact_phone", source="emergency_contact_phone_number"),
        attribute("confirmed_at", "timestamp"),
        attribute("checked_out_at", "timestamp"),
        CREATED_AT,
        UPDATED_AT,
    ),
)

# Sensitive child-safety columns that must not be exposed downstream of staging.
PRIVATE_CHECK_IN_COLUMNS = (
    "security_code",
    "emergency_contact_name",
    "emergency_contact_phone",
)

HEADCOUNTS = Resource(
    "pco_activity",
    ("Headcount",),
    "pco_headcount_id",
    (
        relationship("pco_attendance_type_id", "attendance_type"),
        relationship("pco_event_time_id", "event_time"),
        attribute("total", "bigint"),
        CREATED_AT,
        UPDATED_AT,
    ),
)

PLANS = Resource(
    "pco_activity",
    ("Plan",),
    "pco_plan_id",
    (
        relationship("pco_service_type_id", "service_type"),
        attribute("title"),
        attribute("series_title"),
        attribute("dates"),
        attribute("short_dates"),
        attribute("sort_date", "timestamp"),
        attribute("last_time_at", "timestamp"),
        attribute("items_count", "bigint"),
        attribute("plan_people_count", "bigint"),
        attribute("needed_positions_count", "bigint"),
        attribute("plan_notes_count", "bigint"),
        attribute("service_time_count", "bigint"),
        attribute("rehearsal_time_count", "bigint"),
        attribute("total_length", "bigint"),
        attribute("is_multi_day", "boolean", source="multi_day"),
        attribute("is_public", "boolean", source="public"),
        attribute("plan_url"),
        CREATED_AT,
        UPDATED_AT,
    ),
)

CAMPUSES = Resource(
    "pco_lookups",
    ("Campus",),
    "pco_campus_id",
    (
        attribute("campus_name", source="name"),
        attribute("city"),
        attribute("state"),
        attribute("country"),
        attribute("street"),
        attribute("zip"),
        attribute("phone_number"),
        attribute("contact_email", source="contact_email_address"),
        attribute("website"),
        attribute("time_zone"),
        attribute("latitude", "double"),
        attribute("longitude", "double"),
        attribute("church_center_enabled", "boolean"),
        CREATED_AT,
        UPDATED_AT,
    ),
)

FIELD_DEFINITIONS = Resource(
    "pco_lookups",
    ("FieldDefinition",),
    "pco_field_definition_id",
    (
        attribute("field_name", source="name"),
        attribute("slug"),
        attribute("data_type"),
        attribute("sequence", "bigint"),
        attribute("tab_id"),
        attribute("deleted_at"),
    ),
)

_FREQUENCY = attribute("frequency")
_SEQUENCE = attribute("sequence", "bigint")
_LAST_PLAN_FROM = attribute("last_plan_from")
_ARCHIVED_AT = attribute("archived_at", "timestamp")
_LIFECYCLE_FIELDS = (
    _ARCHIVED_AT,
    attribute("deleted_at", "timestamp"),
    CREATED_AT,
    UPDATED_AT,
)
_EVENT_FIELDS = (
    attribute("enable_services_integration", "boolean"),
    attribute("pre_select_enabled", "boolean"),
    attribute("location_times_enabled", "boolean"),
    attribute("integration_key"),
)
_SERVICE_TYPE = relationship("pco_service_type_id", "service_type")
_IS_REHEARSAL_TEAM = attribute("is_rehearsal_team", "boolean", source="rehearsal_team")
_SCHEDULING_FIELDS = (
    attribute("schedule_to"),
    attribute("default_status"),
    attribute("is_secure_team", "boolean", source="secure_team"),
    attribute("assigned_directly", "boolean"),
)

CHECK_IN_EVENTS = Resource(
    "pco_lookups",
    ("Event",),
    "pco_check_in_event_id",
    (
        attribute("event_name", source="name"),
        _FREQUENCY,
        *_EVENT_FIELDS,
        _ARCHIVED_AT,
        CREATED_AT,
        UPDATED_AT,
    ),
)

SERVICE_TYPES = Resource(
    "pco_lookups",
    ("ServiceType",),
    "pco_service_type_id",
    (
        attribute("service_type_name", source="name"),
        _FREQUENCY,
        _SEQUENCE,
        _LAST_PLAN_FROM,
        *_LIFECYCLE_FIELDS,
    ),
)

SERVICE_TEAMS = Resource(
    "pco_lookups",
    ("Team",),
    "pco_service_team_id",
    (
        _SERVICE_TYPE,
        attribute("team_name", source="name"),
        _IS_REHEARSAL_TEAM,
        _SEQUENCE,
        *_SCHEDULING_FIELDS,
        attribute("default_prepare_notifications", "boolean"),
        *_LIFECYCLE_FIELDS,
    ),
)

# Events, service types and teams combined into a single resource.
SERVICE_LOOKUPS = Resource(
    "pco_lookups",
    ("Event", "ServiceType", "Team"),
    "id",
    (
        attribute("name"),
        _FREQUENCY,
        _SEQUENCE,
        *_EVENT_FIELDS,
        _LAST_PLAN_FROM,
        _SERVICE_TYPE,
        _IS_REHEARSAL_TEAM,
        *_SCHEDULING_FIELDS,
        *_LIFECYCLE_FIELDS,
    ),
)

# One resource per record type, keyed by staging view name.
RESOURCES = {
    "people": PEOPLE,
    "emails": EMAILS,
    "phone_numbers": PHONE_NUMBERS,
    "addresses": ADDRESSES,
    "field_data": FIELD_DATA,
    "households": HOUSEHOLDS,
    "check_ins": CHECK_INS,
    "headcounts": HEADCOUNTS,
    "plans": PLANS,
    "campuses": CAMPUSES,
    "field_definitions": FIELD_DEFINITIONS,
    "check_in_events": CHECK_IN_EVENTS,
    "service_types": SERVICE_TYPES,
    "service_teams": SERVICE_TEAMS,
}
