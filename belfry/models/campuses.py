"""People-system campuses, mapped to engagement-system sites and groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    count_distinct,
    explode,
    lower,
    split,
    when,
)

from belfry.functions.ratios import zero_if_null
from belfry.functions.text import trimmed

# Maps lowercase campus names to their alternative names in the engagement system.
LOCATION_ALIASES = {"salt lake": "salt lake city"}


def dim_campus(
    campuses: DataFrame,
    locations: DataFrame,
    aliases: dict[str, str] = LOCATION_ALIASES,
) -> DataFrame:
    """Left join campuses to locations by case-insensitive name or alias, with one row per match."""
    location_name = lower("location_name")
    campus_names = [
        location_name,
        *(when(location_name == alias, campus) for campus, alias in aliases.items()),
    ]
    location_lookup = locations.select(
        "es_location_id", explode(array_distinct(array(campus_names))).alias("name_key")
    )
    key_column, *attribute_columns = campuses.columns
    return (
        campuses.withColumn("name_key", lower("campus_name"))
        .join(location_lookup, "name_key", "left")
        .select(key_column, "es_location_id", *attribute_columns)
    )


def mart_campus_summary(campuses: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each campus dimension row with the number of groups that list its location."""
    group_counts = (
        groups.select("es_group_id", explode(split("sites", ",")).alias("site"))
        .groupBy(trimmed("site").alias("es_location_id"))
        .agg(count_distinct("es_group_id").alias("group_count"))
    )
    return (
        campuses.join(group_counts, "es_location_id", "left")
        .withColumns(zero_if_null("group_count"))
        .select(
            "pco_campus_id",
            "es_location_id",
            "campus_name",
            "city",
            "state",
            "phone_number",
            "contact_email",
            "website",
            "time_zone",
            "group_count",
        )
    )
