"""Directory maintenance: consolidate contact details and queue unmatched check-ins for review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from belfry.functions.text import cleaned
from belfry.models.identity import NAME_KEYS, with_name_keys
from belfry.operators.joins import skew_safe_lookup

# Contact type -> (output columns, input columns per source system in descending priority).
CONTACT_SOURCES = {
    "email": (["email"], {"pco": ["pco_email"], "es": ["username"]}),
    "phone": (["phone"], {"pco": ["pco_phone"], "es": ["phone"]}),
    "address": (
        ["city", "state", "zip"],
        {
            "pco": ["pco_city", "pco_state", "pco_zip"],
            "es": ["city", "state_province", "zip_postal_code"],
        },
    ),
}


def merge_contacts_by_priority(persons: DataFrame, users: DataFrame) -> DataFrame:
    """Select each person's email, phone and locality from the highest-priority source with a value.

    Address fields are selected as a unit, so a city is never paired with another system's postal code.
    """
    user_columns = [
        name for _, sources in CONTACT_SOURCES.values() for name in sources["es"]
    ]
    users = users.select("es_user_id", *user_columns)
    joined_df = skew_safe_lookup(persons, users, ["es_user_id"], row_id="pco_person_id")
    best_contacts = {
        f"best_{contact_type}": _coalesce_by_source_priority(contact_type)
        for contact_type in CONTACT_SOURCES
    }
    return (
        joined_df.withColumns(best_contacts)
        .select("pco_person_id", "es_user_id", *(f"{name}.*" for name in best_contacts))
        .withColumn("email", lower("email"))
    )


def unknown_people_queue(check_ins: DataFrame, people: DataFrame) -> DataFrame:
    """Return check-ins with no known person, suggesting one where the name match is unique."""
    known_people = people.select("pco_person_id", lit(True).alias("is_known"))
    joined_df = skew_safe_lookup(
        check_ins, known_people, ["pco_person_id"], row_id="pco_check_in_id"
    )
    unmatched_df = with_name_keys(joined_df.filter(isnull("is_known")))
    candidates_by_name = (
        people.filter("first_key != '' and last_key != ''")
        .groupBy(NAME_KEYS)
        .agg(count("*").alias("namesakes"), F.min("pco_person_id").alias("namesake_id"))
    )
    return skew_safe_lookup(
        unmatched_df, candidates_by_name, NAME_KEYS, row_id="pco_check_in_id"
    ).selectExpr(
        "pco_check_in_id",
        "if(pco_person_id is null, 'no_person', 'unknown_person') as reason",
        "first_name",
        "last_name",
        "created_at",
        "coalesce(namesakes, 0) as candidate_count",
        "if(namesakes = 1, namesake_id, null) as suggested_person_id",
    )


def _coalesce_by_source_priority(contact_type: str) -> Column:
    """Return a struct of contact fields and their source, from the first system with any value."""
    output_columns, sources = CONTACT_SOURCES[contact_type]
    candidates = []
    for source, source_columns in sources.items():
        values = [cleaned(column) for column in source_columns]
        fields = [
            value.alias(name)
            for value, name in zip(values, output_columns, strict=True)
        ]
        candidate = struct(*fields, lit(source).alias(f"{contact_type}_source"))
        candidates.append(when(isnotnull(coalesce(*values)), candidate))
    return coalesce(*candidates)
