"""Form submission and gathering models: counts, rates and trends per village and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    try_divide,
    try_sum,
)

from belfry.functions.aggregates import last_non_null
from belfry.functions.dates import days_between, iso_week, iso_year, week_start
from belfry.functions.ratios import rounded_ratio, zero_if_null
from belfry.functions.text import hash_key
from belfry.models import layouts
from belfry.models.attendance import GATHERING_KEYS, MEMBERSHIP_WINDOW_COLUMNS
from belfry.operators.intervals import count_covering_intervals
from belfry.operators.sequences import with_row_numbers

# Sort columns that put a gathering's forms in submission order.
FORM_ORDER = ["submitted_at", "submission_id"]

MOVING_AVERAGE_GATHERINGS = 4


def fact_village_submission(
    forms: DataFrame, log: DataFrame, villages: DataFrame
) -> DataFrame:
    """Return every submitted form, numbered within its gathering and reconciled against the log."""
    numbered = with_row_numbers(
        forms.select(*GATHERING_KEYS, *FORM_ORDER), GATHERING_KEYS, FORM_ORDER
    ).selectExpr(
        "submission_id",
        "position as submission_seq",
        "group_size as submissions_for_gathering",
        "group_size > 1 as is_resubmission",
    )
    logged_counts = (
        log.filter("attended_flag")
        .groupBy("submission_id")
        .agg(count("*").alias("logged_attendee_count"))
    )
    reported_count = coalesce("reported_attendee_count", lit(0))
    return (
        forms.join(numbered, "submission_id")
        .join(logged_counts, "submission_id", "left")
        .join(villages.drop("church_code"), "village_id", "left")
        .withColumns(zero_if_null("logged_attendee_count"))
        .withColumn(
            "has_count_mismatch", reported_count != col("logged_attendee_count")
        )
        .select(layouts.FACT_VILLAGE_SUBMISSION)
    )


def held_gatherings(forms: DataFrame) -> DataFrame:
    """Return each gathering that has a valid form, with its latest non-null church code."""
    return forms.groupBy(GATHERING_KEYS).agg(
        last_non_null("church_code", FORM_ORDER).alias("church_code")
    )


def reported_gatherings(forms: DataFrame) -> DataFrame:
    """Return `held_gatherings` plus submission metrics and the latest non-null form attributes."""
    return forms.groupBy(GATHERING_KEYS).agg(
        last_non_null("church_code", FORM_ORDER).alias("church_code"),
        last_non_null("gathering_type", FORM_ORDER).alias("gathering_type"),
        last_non_null("activity_label", FORM_ORDER).alias("activity_label"),
        last_non_null("submitted_by", FORM_ORDER).alias("last_submitted_by"),
        count("*").alias("submission_count"),
        try_sum("guest_count").alias("guest_count"),
        F.max("reported_attendee_count").alias("max_reported_attendee_count"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


def gathering_key() -> Column:
    """Build a gathering's surrogate key from its village and date."""
    return hash_key("village_id", col("gathering_date").cast("string"))


def gathering_details(forms: DataFrame, villages: DataFrame) -> DataFrame:
    """Aggregate forms by gathering and add village and week attributes."""
    return with_details(reported_gatherings(forms), villages)


def with_details(
    gatherings: DataFrame, villages: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Add the surrogate key, week and village attributes to `reported_gatherings`.

    `carry` lists additional village columns to include.
    """
    gathering_date = col("gathering_date")
    villages = villages.select("village_id", *layouts.VILLAGE_PROFILE, *carry)
    return gatherings.join(villages, "village_id", "left").withColumns(
        {
            "village_gathering_sk": gathering_key(),
            "gathering_iso_year": iso_year(gathering_date),
            "gathering_iso_week": iso_week(gathering_date),
            "gathering_week_start_date": week_start(gathering_date),
            "is_resubmitted": col("submission_count") > 1,
        }
    )


def with_attendee_count(gatherings: DataFrame, present: DataFrame) -> DataFrame:
    """Add `attendee_count`, defaulting to 0 when the forms list no attendees."""
    attendee_counts = present.groupBy(GATHERING_KEYS).agg(
        count("*").alias("attendee_count")
    )
    return gatherings.join(attendee_counts, GATHERING_KEYS, "left").withColumns(
        zero_if_null("attendee_count")
    )


def with_turnout(
    gatherings: DataFrame, present: DataFrame, windows: DataFrame
) -> DataFrame:
    """Add attendee, eligible and absent counts and the attendance rate, which visitors can push above 1."""
    eligible_counts = count_covering_intervals(
        gatherings, windows, *GATHERING_KEYS, *MEMBERSHIP_WINDOW_COLUMNS
    )
    return (
        with_attendee_count(gatherings, present)
        .join(
            eligible_counts.withColumnRenamed("covering", "eligible_member_count"),
            GATHERING_KEYS,
        )
        .withColumns(
            {
                "absent_count": col("eligible_member_count") - col("attendee_count"),
                "attendance_rate": try_divide(
                    "attendee_count", "eligible_member_count"
                ),
            }
        )
    )


def fact_village_gathering(
    details: DataFrame, present: DataFrame, windows: DataFrame
) -> DataFrame:
    """Build the gathering fact from gathering details and attendance metrics."""
    return with_turnout(details, present, windows).select(
        layouts.FACT_VILLAGE_GATHERING
    )


def with_trend(df: DataFrame, as_of: date) -> DataFrame:
    """Add trends relative to the village's earlier gatherings, and the days since its latest one.

    A village has at most one gathering per date, so window partitions are bounded regardless of
    village size.
    """
    village_window = Window.partitionBy("village_id").orderBy("gathering_date")
    rolling_window = village_window.rowsBetween(1 - MOVING_AVERAGE_GATHERINGS, 0)
    unbounded_window = village_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gathering_date = col("gathering_date")
    attendees = col("attendee_count")
    prev_date = lag(gathering_date).over(village_window)
    prev_attendees = lag(attendees).over(village_window)
    latest_date = F.max(gathering_date).over(unbounded_window)
    return df.withColumns(
        {
            "gathering_number": row_number().over(village_window).cast("long"),
            "previous_gathering_date": prev_date,
            "days_since_previous_gathering": days_between(prev_date, gathering_date),
            "previous_attendee_count": prev_attendees,
            "attendee_count_change": attendees - prev_attendees,
            "attendee_count_4_gathering_avg": rounded_ratio(
                F.sum(attendees).over(rolling_window),
                count(attendees).over(rolling_window),
                decimals=1,
            ),
            "is_latest_gathering": gathering_date == latest_date,
            "days_since_village_last_gathering": days_between(latest_date, as_of),
        }
    )


def mart_village_attendance(
    gatherings: DataFrame, as_of: date, carry: Sequence[str] = ()
) -> DataFrame:
    """Add trend metrics and a reported-headcount mismatch flag to the gathering fact.

    Gathering columns listed in `carry` are appended after the mart's columns.
    """
    has_count_mismatch = col("max_reported_attendee_count") != col("attendee_count")
    return (
        with_trend(gatherings, as_of)
        .withColumn(
            "differs_from_reported_headcount", coalesce(has_count_mismatch, lit(False))
        )
        .select(*layouts.MART_VILLAGE_ATTENDANCE, *carry)
    )
