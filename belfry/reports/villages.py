"""Reports on village attendance. Every rate is a ratio of sums, never a mean of rates.

Sort keys end with an ID so that large numbers of tied rows do not skew one partition.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from belfry.functions.dates import days_between, iso_week, iso_year, week_start
from belfry.functions.ratios import rounded_ratio, zero_if_null
from belfry.models.attendance import ATTENDANCE_KEYS, GATHERING_KEYS
from belfry.models.gatherings import FORM_ORDER
from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.scratch import materialize
from belfry.settings import Settings

ROLLUP_LEVELS = {
    "village": ["church_code", "village_id"],
    "church": ["church_code"],
    "network": [],
}


def compute_attendance_rate_by_level(
    roll_call: DataFrame, turnout: DataFrame
) -> DataFrame:
    """Compute the share of roll-call rows marked present per village, per church and overall."""
    village_keys = ROLLUP_LEVELS["village"]
    turnout = materialize(turnout, "turnout")
    person_counts = (
        roll_call.join(turnout.select(*GATHERING_KEYS, "church_code"), GATHERING_KEYS)
        .groupBy(*village_keys, "person_local_id")
        .agg(count("*").alias("eligible"), count_if("attended_flag").alias("present"))
    )
    gathering_counts = (
        turnout.filter("attendee_count > 0 or eligible_member_count > 0")
        .groupBy(village_keys)
        .agg(count("*").alias("gatherings"))
    )
    partial_counts = materialize(
        union_all([person_counts, gathering_counts]), "roll-sums"
    )
    rollups = union_all(
        partial_counts.groupBy(keys)
        .agg(
            F.sum("gatherings").alias("gatherings"),
            count_distinct("person_local_id").alias("people"),
            F.sum("eligible").alias("eligible"),
            F.sum("present").alias("present"),
        )
        .select(lit(level).alias("level"), "*")
        for level, keys in ROLLUP_LEVELS.items()
    )
    return rollups.withColumns(
        zero_if_null("gatherings", "eligible", "present")
    ).withColumn("attendance_rate", try_divide("present", "eligible"))


def compute_weekly_church_rate(roll_call: DataFrame, villages: DataFrame) -> DataFrame:
    """Compute the share of roll-call rows marked present per church and week."""
    week_col = "gathering_week_start_date"
    return (
        roll_call.groupBy(GATHERING_KEYS)
        .agg(count_if("attended_flag").alias("present"), count("*").alias("eligible"))
        .join(villages, "village_id", "left")
        .groupBy("church_name", week_start("gathering_date").alias(week_col))
        .agg(F.sum("present").alias("present"), F.sum("eligible").alias("eligible"))
        .withColumn("rate", try_divide("present", "eligible"))
        .orderBy("church_name", week_col)
    )


def compute_weekly_campus_trend(gatherings: DataFrame) -> DataFrame:
    """Compute the active village count, attendee count and attendance rate per campus and week."""
    keys = ["campus_name", "gathering_week_start_date"]
    total_attendees = F.sum("attendee_count")
    return (
        gatherings.groupBy(keys)
        .agg(
            count_distinct("village_id").alias("villages_meeting"),
            total_attendees.alias("attendees"),
            try_divide(total_attendees, F.sum("eligible_member_count")).alias(
                "attendance_rate"
            ),
        )
        .orderBy(keys)
    )


def get_latest_village_health(trend: DataFrame, villages: DataFrame) -> DataFrame:
    """Return each village's latest gathering, lowest attendance rate first."""
    return (
        trend.filter("is_latest_gathering")
        .join(villages, "village_id", "left")
        .orderBy("attendance_rate", "village_id")
        .select(
            "village_id",
            "village_name",
            "church_name",
            "gathering_date",
            "attendee_count",
            "eligible_member_count",
            rounded_ratio("attendee_count", "eligible_member_count", decimals=3).alias(
                "rate"
            ),
            "attendee_count_change",
            "days_since_village_last_gathering",
        )
    )


def find_drifting_members(
    engagement: DataFrame, roster: DataFrame, villages: DataFrame
) -> DataFrame:
    """Return members whose status is `drifting`, longest miss streak first."""
    return (
        engagement.filter(col("engagement_status") == "drifting")
        .join(roster.select("person_local_id", "display_name"), "person_local_id")
        .join(villages, "village_id", "left")
        .select(
            "person_local_id",
            "church_name",
            "village_name",
            "display_name",
            "consecutive_misses",
            "days_since_last_attended",
            rounded_ratio(
                "gatherings_attended", "gatherings_eligible", decimals=2
            ).alias("rate"),
        )
        .orderBy(
            desc("consecutive_misses"),
            desc("days_since_last_attended"),
            "person_local_id",
        )
    )


def quiet_villages(
    forms: DataFrame, villages: DataFrame, settings: Settings
) -> DataFrame:
    """Return villages that last met at least `quiet_days` before `as_of`, longest inactive first."""
    days_inactive_col = "days_since_village_last_gathering"
    return (
        forms.groupBy("village_id")
        .agg(
            days_between(F.max("gathering_date"), settings.as_of).alias(
                days_inactive_col
            )
        )
        .filter(col(days_inactive_col) >= settings.quiet_days)
        .join(villages, "village_id", "left")
        .select(
            "village_id",
            "village_name",
            "church_name",
            "leader_names",
            days_inactive_col,
        )
        .orderBy(desc(days_inactive_col), "village_id")
    )


def build_village_week_calendar(
    villages: DataFrame, gatherings: DataFrame, first_monday: date, end_date: date
) -> DataFrame:
    """Build a weekly date spine per village, counting consecutive weeks without a gathering."""
    week_starts = sequence(lit(first_monday), lit(end_date), expr("interval 7 days"))
    weekly_totals = gatherings.groupBy(
        "village_id", week_start("gathering_date").alias("week_start")
    ).agg(count("*").alias("gatherings"), F.sum("attendee_count").alias("attendees"))
    running_window = Window.partitionBy("village_id").orderBy("week_start")
    week_number = col("pos") + 1
    last_active_week = F.max(
        when(col("gatherings") > 0, week_number).otherwise(0)
    ).over(running_window)
    return (
        villages.select(
            "village_id", posexplode(week_starts).alias("pos", "week_start")
        )
        .join(weekly_totals, ["village_id", "week_start"], "left")
        .withColumns(zero_if_null("gatherings", "attendees"))
        .select(
            "village_id",
            "week_start",
            iso_year("week_start").alias("iso_year"),
            iso_week("week_start").alias("iso_week"),
            "gatherings",
            "attendees",
            (week_number - last_active_week).cast("long").alias("silent_weeks"),
        )
    )


def compute_resubmission_effect(
    forms: DataFrame, logged_people: DataFrame
) -> DataFrame:
    """For gatherings with multiple forms, count the attendees lost by keeping only the latest."""
    resubmitted = (
        forms.groupBy(GATHERING_KEYS)
        .agg(
            count("*").alias("submission_count"),
            F.max(struct(*FORM_ORDER))["submission_id"].alias("latest_submission_id"),
        )
        .filter("submission_count > 1")
    )
    resubmitted_forms = skew_safe_lookup(forms, resubmitted, GATHERING_KEYS, "inner")
    attendee_counts = (
        logged_people.join(resubmitted_forms, "submission_id")
        .groupBy(ATTENDANCE_KEYS)
        .agg(
            bool_or(col("submission_id") == col("latest_submission_id")).alias(
                "on_latest"
            )
        )
        .groupBy(GATHERING_KEYS)
        .agg(
            count("*").alias("union_attendees"),
            count_if("on_latest").alias("latest_attendees"),
        )
    )
    return (
        resubmitted.join(attendee_counts, GATHERING_KEYS, "left")
        .withColumns(zero_if_null("union_attendees", "latest_attendees"))
        .withColumn("lost_attendees", col("union_attendees") - col("latest_attendees"))
    )


def compute_miss_streak_outcomes(roll_call: DataFrame) -> DataFrame:
    """Count the streaks reaching each number of consecutive `misses`, and how many later ended.

    Use this to tune the watch and drifting thresholds by finding the streak length after which few
    members return on their own. Ongoing streaks count as not ended. As with engagement status,
    attending any village ends a streak and takes precedence over an absence on the same date.
    """
    latest_first_window = Window.partitionBy("person_local_id").orderBy(
        desc("gathering_date")
    )
    streak_counts = (
        roll_call.groupBy("person_local_id", "gathering_date")
        .agg(F.max("attended_flag").alias("attended_flag"))
        .withColumn("visits_after", count_if("attended_flag").over(latest_first_window))
        .filter("not attended_flag")
        .groupBy("person_local_id", "visits_after")
        .agg(count("*").alias("length"))
        .groupBy("length")
        .agg(
            count("*").alias("runs"), count_if(col("visits_after") > 0).alias("returns")
        )
    )
    return (
        streak_counts.withColumn("misses", explode(sequence(lit(1), "length")))
        .groupBy("misses")
        .agg(F.sum("runs").alias("runs"), F.sum("returns").alias("returns"))
        .withColumn("return_rate", col("returns") / col("runs"))
        .orderBy("misses")
    )
