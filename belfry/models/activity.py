"""Attendance and engagement metrics derived from check-ins and headcounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    try_sum,
)

from belfry.functions.dates import days_between, utc_date, week_start
from belfry.functions.ratios import zero_if_null
from belfry.models import layouts


def is_regular() -> Column:
    """Return a predicate matching check-ins by regular attendees."""
    return col("kind") == "Regular"


def is_volunteer() -> Column:
    """Return a predicate matching check-ins by volunteers."""
    return col("kind") == "Volunteer"


def mart_attendance_trends(headcounts: DataFrame, check_ins: DataFrame) -> DataFrame:
    """Aggregate positive headcounts and check-ins by week. A missing side has nulls, not zeros."""
    week = week_start(utc_date("created_at")).alias("week_start")
    weekly_headcounts = (
        headcounts.filter("total > 0 and created_at is not null")
        .groupBy(week)
        .agg(
            try_sum("total").alias("total_attendance"),
            avg("total").alias("avg_headcount"),
            count("*").alias("headcount_records"),
        )
    )
    weekly_check_ins = (
        check_ins.filter("created_at is not null")
        .groupBy(week)
        .agg(
            count("*").alias("total_check_ins"),
            count_distinct("pco_person_id").alias("unique_check_in_people"),
            count_if(is_regular()).alias("regular_check_ins"),
            count_if(is_volunteer()).alias("volunteer_check_ins"),
            count_if("is_one_time_guest").alias("one_time_guests"),
        )
    )
    return weekly_headcounts.join(weekly_check_ins, "week_start", "full")


def mart_person_engagement(
    persons: DataFrame, check_ins: DataFrame, as_of: date, carry: Sequence[str] = ()
) -> DataFrame:
    """Enrich the person dimension with check-in frequency and recency metrics.

    Dimension columns listed in `carry` are passed through after the mart's own columns.
    """
    check_in_metrics = (
        check_ins.filter(isnotnull("pco_person_id"))
        .groupBy(col("pco_person_id").alias("checked_in_id"))
        .agg(
            count("*").alias("total_check_ins"),
            count_distinct(utc_date("created_at")).alias("check_in_days"),
            count_if(is_regular()).alias("regular_check_ins"),
            count_if(is_volunteer()).alias("volunteer_check_ins"),
            F.min("created_at").alias("first_check_in_at"),
            F.max("created_at").alias("last_check_in_at"),
        )
    )
    # Join on an ID that is always populated to avoid null-key skew from users with no person record.
    join_condition = expr("person_id = checked_in_id and primary_source = 'pco'")
    count_columns = [
        "total_check_ins",
        "check_in_days",
        "regular_check_ins",
        "volunteer_check_ins",
    ]
    return (
        persons.withColumn("person_id", coalesce("pco_person_id", "es_user_id"))
        .withColumnRenamed("created_at", "pco_created_at")
        .join(check_in_metrics, join_condition, "left")
        .withColumns(zero_if_null(*count_columns))
        .withColumn(
            "days_since_last_check_in",
            days_between(utc_date("last_check_in_at"), as_of),
        )
        .select(*layouts.MART_PERSON_ENGAGEMENT, *carry)
    )
