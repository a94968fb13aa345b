"""Person dimension: one row per person, combining attributes from both source systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from belfry.models import layouts
from belfry.operators.joins import union_all

# Maps each custom field's output column to the slug of its field definition.
CUSTOM_FIELD_SLUGS = {
    "is_baptized": "baptized",
    "baptism_date": "baptism_date",
    "baptism_details": "baptism_details",
    "baptism_site": "network_baptism_site",
    "school_year": "school_year",
    "demographic": "demographic",
    "major": "major",
    "employment": "employment",
    "vocation": "vocation",
    "ownership_start_date": "ownership_start_date",
    "ownership_end_date": "ownership_end_date",
    "village_leaders": "village_leaders",
    "huddle_leader": "huddle_leader",
    "serving": "serving",
    "skills_interests": "skills_interests",
    "send_trips": "send_trips",
    "affinity_group": "affinity_group",
    "apest_result_1": "1_apest_result",
    "apest_result_2": "2_apest_result",
    "discipleship_type": "discipleship_type",
    "staff_role": "staff_role",
    "archived_campus": "archived_campus",
}

# Per contact type, maps each output column to its source column in the contacts table.
PRIMARY_CONTACT_COLUMNS = {
    "Email": {"pco_email": "email_address"},
    "PhoneNumber": {"pco_phone": "phone_number", "pco_phone_carrier": "carrier"},
    "Address": {
        "pco_street": "street_line_1",
        "pco_city": "city",
        "pco_state": "state",
        "pco_zip": "zip",
        "pco_country": "country_name",
    },
}


def person_custom_fields(
    values: DataFrame,
    definitions: DataFrame,
    slugs: dict[str, str] = CUSTOM_FIELD_SLUGS,
) -> DataFrame:
    """Pivot custom fields to one row per person, taking the maximum of a multi-valued field."""
    slug_col = col("slug")
    value_col = col("field_value")
    return (
        values.join(definitions, "pco_field_definition_id")
        .groupBy("pco_person_id")
        .agg(
            *(
                F.max(when(slug_col == slug, value_col)).alias(column)
                for column, slug in slugs.items()
            )
        )
    )


def usable_contacts(contacts: DataFrame) -> DataFrame:
    """Filter to primary contacts that belong to a person, excluding blocked emails."""
    return contacts.filter(
        "pco_person_id is not null and is_primary and (type != 'Email' or not is_blocked)"
    )


def primary_contacts(
    contacts: DataFrame, wanted: dict[str, dict[str, str]] = PRIMARY_CONTACT_COLUMNS
) -> DataFrame:
    """Return each person's latest primary email, phone and address in a single aggregation."""
    agg_exprs = []
    for contact_type, columns in wanted.items():
        contact = struct("updated_at", "contact_id", *columns.values())
        latest_contact = F.max(when(col("type") == contact_type, contact))
        agg_exprs += [
            latest_contact[source].alias(target) for target, source in columns.items()
        ]
    return usable_contacts(contacts).groupBy("pco_person_id").agg(*agg_exprs)


def dim_person(
    people: DataFrame,
    contacts: DataFrame,
    custom_fields: DataFrame,
    users: DataFrame,
    matches: DataFrame,
    offers: DataFrame,
    keep_unchosen: bool = False,
    columns: Sequence[str] = layouts.DIM_PERSON,
) -> DataFrame:
    """Build the person dimension: people joined to their best-matching user, plus unmatched users.

    Users who are match candidates (`offers`) but not anyone's best match are included only if
    `keep_unchosen` is set; `find_dropped_and_shared_users` reports them. When selecting a subset
    of `columns`, the inputs may omit the other output columns.
    """
    users = users.withColumnsRenamed(
        {
            "username": "es_email",
            "current_groups": "es_current_groups",
            "current_teams": "es_current_teams",
            "group_leader": "es_group_leader",
        }
    )
    matches = matches.withColumnsRenamed(
        {
            column: f"es_{column}"
            for column in ("match_method", "match_confidence", "campus_match")
        }
    )
    # Join users to matches first, so unmatched people don't skew the join on a null user id.
    matched_users = matches.join(
        users.select("es_user_id", *layouts.USER_PROFILE), "es_user_id"
    )
    enriched_people = (
        people.join(matched_users, "pco_person_id", "left")
        .join(contacts, "pco_person_id", "left")
        .join(custom_fields, "pco_person_id", "left")
        .withColumn("primary_source", lit("pco"))
    )
    excluded_users = matches if keep_unchosen else offers
    unmatched_users = users.join(excluded_users, "es_user_id", "left_anti").select(
        "es_user_id",
        "first_name",
        "last_name",
        concat("first_name", lit(" "), "last_name").alias("full_name"),
        *layouts.USER_PROFILE,
        lit("es_only").alias("primary_source"),
    )
    return union_all([enriched_people, unmatched_users]).select(*columns)
