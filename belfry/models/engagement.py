"""Village member engagement metrics: attendance rates, consecutive absences and status."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from belfry.functions.dates import days_between
from belfry.functions.ratios import zero_if_null
from belfry.models import layouts
from belfry.settings import Settings

RECENT_DAYS = 28


def member_engagement(
    roll: DataFrame, windows: DataFrame, settings: Settings
) -> DataFrame:
    """Add attendance rates, `consecutive_misses` and engagement status to each membership window.

    Metrics cover all of a member's `roll_call` rows, so visits to other villages count as attendance.
    """
    is_recent = col("gathering_date") >= settings.as_of - timedelta(days=RECENT_DAYS)
    recent_attended_count = count_if(is_recent & col("attended_flag"))
    member_metrics = roll.groupBy("person_local_id").agg(
        count("*").alias("gatherings_eligible"),
        try_divide(recent_attended_count, count_if(is_recent)).alias(
            "attendance_rate_last_28_days"
        ),
        F.min("gathering_date").alias("first_eligible_gathering_date"),
        F.max("gathering_date").alias("last_eligible_gathering_date"),
        count_if("is_trailing_miss").alias("consecutive_misses"),
    )

    eligible_count = col("gatherings_eligible")
    consecutive_misses = col("consecutive_misses")
    status = (
        when(col("is_retired"), "retired")
        .when(eligible_count == 0, "no_data")
        .when(consecutive_misses >= settings.drifting_misses, "drifting")
        .when(consecutive_misses >= settings.watch_misses, "watch")
        .otherwise("engaged")
    )
    return (
        windows.join(member_metrics, "person_local_id", "left")
        .withColumns(zero_if_null("gatherings_eligible", "consecutive_misses"))
        .withColumns(
            {
                "gatherings_missed": eligible_count - col("gatherings_attended"),
                "attendance_rate": try_divide("gatherings_attended", eligible_count),
                "days_since_last_attended": days_between(
                    "last_attended_date", settings.as_of
                ),
                "engagement_status": status,
            }
        )
    )


def mart_member_engagement(engagement: DataFrame, members: DataFrame) -> DataFrame:
    """Enrich `member_engagement` with each member's name, village and people-system link."""
    attribute_columns = [
        name for name in members.columns if name not in engagement.columns
    ]
    enriched = engagement.join(
        members.select("person_local_id", *attribute_columns), "person_local_id"
    )
    return enriched.select(layouts.MART_MEMBER_ENGAGEMENT)
