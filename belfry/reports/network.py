"""Network-wide metrics for check-ins, headcounts and baptisms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    months_between,
    trunc,
    try_sum,
    year,
)

from belfry.functions.dates import utc_date
from belfry.models.activity import is_volunteer
from belfry.operators.joins import union_all
from belfry.reports.milestones import baptized_on, is_baptized


def network_totals(headcounts: DataFrame, check_ins: DataFrame) -> DataFrame:
    """Aggregate all headcounts and check-ins into a single summary row."""
    records = union_all(
        [
            headcounts.selectExpr(
                "pco_headcount_id", "total", "created_at as counted_at"
            ),
            check_ins.select(
                "pco_check_in_id", "pco_person_id", "is_one_time_guest", "created_at"
            ),
        ]
    )
    return records.agg(
        count("pco_headcount_id").alias("total_headcount_records"),
        try_sum("total").alias("total_headcount_sum"),
        avg("total").alias("avg_headcount_per_record"),
        F.min("counted_at").alias("first_headcount_at"),
        F.max("counted_at").alias("last_headcount_at"),
        count("pco_check_in_id").alias("total_check_ins"),
        count_distinct("pco_person_id").alias("unique_people_checked_in"),
        count_if("is_one_time_guest").alias("one_time_guests"),
        F.min("created_at").alias("first_check_in_at"),
        F.max("created_at").alias("last_check_in_at"),
    )


def check_in_cohort_retention(check_ins: DataFrame) -> DataFrame:
    """Compute monthly retention and volunteer counts for cohorts based on first check-in month.

    Check-ins are first aggregated to one row per person and month, which bounds the partition
    size of both windows.
    """
    active_months = (
        check_ins.dropna(subset=["pco_person_id", "created_at"])
        .groupBy("pco_person_id", trunc(utc_date("created_at"), "month").alias("month"))
        .agg(bool_or(is_volunteer()).alias("served"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("pco_person_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("long").alias("months_since")
    )
    # Everyone is active in their first month, so the maximum monthly count is the cohort size.
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_people"),
            count_if("served").alias("serving_people"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_people",
            "serving_people",
        )
        .withColumn("retention", col("active_people") / col("cohort_size"))
    )


def baptisms_by_campus_year(people: DataFrame, custom_fields: DataFrame) -> DataFrame:
    """Count baptized people per campus and year, including each year's network total."""
    return (
        custom_fields.filter(is_baptized())
        .select("pco_person_id", year(baptized_on()).cast("long").alias("baptism_year"))
        .join(people, "pco_person_id")
        .groupBy("pco_campus_id", "baptism_year")
        .agg(count("*").alias("baptisms"))
        .withColumn(
            "network_baptisms",
            F.sum("baptisms").over(Window.partitionBy("baptism_year")),
        )
    )
