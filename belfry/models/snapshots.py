"""Change history and point-in-time snapshots of people and groups."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from belfry.functions.dates import utc_date
from belfry.functions.ratios import zero_if_null
from belfry.models.activity import is_volunteer
from belfry.operators.joins import union_all
from belfry.operators.latest import greatest_per_key
from belfry.operators.sequences import build_scd2_history

ATTENDANCE_DAYS = 30
SERVING_DAYS = 90


def build_user_and_group_history(
    user_deliveries: DataFrame, group_deliveries: DataFrame
) -> DataFrame:
    """Build SCD Type 2 history of user belief status and group leaders from timestamped records."""
    sources = {
        "user": (user_deliveries, "belief_status"),
        "group": (group_deliveries, "leader"),
    }
    deliveries = union_all(
        df.filter(isnotnull("lastupdated")).select(
            lit(entity).alias("entity"),
            "id",
            "lastupdated",
            col(tracked_col).alias("tracked_value"),
            "extracted_at",
            "raw_id",
        )
        for entity, (df, tracked_col) in sources.items()
    )
    keys = ["entity", "id"]
    deduplicated = greatest_per_key(
        deliveries, [*keys, "lastupdated"], ["extracted_at", "raw_id"]
    )
    versions = build_scd2_history(deduplicated, keys, "lastupdated", "tracked_value")
    return versions.withColumn("is_current", isnull("valid_to"))


def get_month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each complete month between `start` and `end`, inclusive."""
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    month_ends = (day for day in days if (day + timedelta(days=1)).day == 1)
    return [day for day in month_ends if day.replace(day=1) >= start]


def build_person_monthly_snapshot(
    people: DataFrame,
    check_ins: DataFrame,
    village_visits: DataFrame,
    month_ends: list[date],
) -> DataFrame:
    """Compute trailing check-in, serving and village visit counts per person and month end.

    Activity is pre-aggregated by person and day, then each day is exploded to the few month ends
    whose lookback windows include it.
    """
    month_end = explode(lit(month_ends).cast("array<date>"))
    daily_check_ins = check_ins.groupBy(
        "pco_person_id", utc_date("created_at").alias("day")
    ).agg(lit(1).alias("checked_in"), count_if(is_volunteer()).alias("served"))
    daily_visits = village_visits.groupBy(
        "pco_person_id", col("gathering_date").alias("day")
    ).agg(count("*").alias("gathered"))
    metric_specs = {
        "check_in_days_30d": ("checked_in", ATTENDANCE_DAYS),
        "serving_90d": ("served", SERVING_DAYS),
        "village_attendance_30d": ("gathered", ATTENDANCE_DAYS),
    }
    age_days = datediff("month_end", "day")
    agg_exprs = [
        F.sum(when(age_days < lookback_days, col(measure))).alias(name)
        for name, (measure, lookback_days) in metric_specs.items()
    ]
    activity = (
        union_all([daily_check_ins, daily_visits])
        .withColumn("month_end", month_end)
        .filter(age_days.between(0, max(ATTENDANCE_DAYS, SERVING_DAYS) - 1))
        .groupBy("pco_person_id", "month_end")
        .agg(*agg_exprs)
    )
    return (
        people.select("pco_person_id", month_end.alias("month_end"), "pco_campus_id")
        .join(activity, ["pco_person_id", "month_end"], "left")
        .withColumns(zero_if_null(*metric_specs))
    )
