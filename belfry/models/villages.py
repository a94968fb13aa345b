"""The village dimension. A village is a small group that belongs to a church."""

from pyspark.sql import DataFrame

from belfry.functions.text import normalize_text
from belfry.models import layouts
from belfry.operators.latest import least_per_key


def villages_with_church(villages: DataFrame, churches: DataFrame) -> DataFrame:
    """Left join villages to churches. Church columns are null if the church is unknown."""
    villages = villages.withColumnsRenamed(
        {"status": "village_status", "created_date": "village_created_date"}
    )
    churches = churches.withColumnsRenamed(
        {"status": "church_status", "last_response_at": "church_last_response_at"}
    )
    return villages.join(churches, "church_code", "left")


def dim_village(villages: DataFrame, campuses: DataFrame) -> DataFrame:
    """Build the village dimension by adding campuses to the output of `villages_with_church`."""
    return with_campus(villages, campuses).select(layouts.DIM_VILLAGE)


def with_campus(rows: DataFrame, campuses: DataFrame) -> DataFrame:
    """Add campus columns by matching `church_name` to the campus name.

    The workbook has no campus ids, so the join key is the trimmed, case-insensitive name. If
    several campuses share a name, the one with the lexicographically smallest id is used.
    """
    campus_lookup = campuses.withColumn(
        "name_key", normalize_text("campus_name")
    ).selectExpr(
        "name_key",
        "pco_campus_id",
        "campus_name",
        "city as campus_city",
        "state as campus_state",
    )
    return (
        rows.withColumn("name_key", normalize_text("church_name"))
        .join(
            least_per_key(campus_lookup, ["name_key"], ["pco_campus_id"]),
            "name_key",
            "left",
        )
        .drop("name_key")
    )
