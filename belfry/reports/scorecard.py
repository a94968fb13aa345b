"""Church health scorecard, with one row of comparable metrics per church."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    try_divide,
    when,
)

from belfry.functions.dates import days_between, utc_date
from belfry.functions.ratios import zero_if_null
from belfry.models.activity import is_volunteer
from belfry.reports.milestones import is_answered, is_baptized, is_owner

PERIOD_WEEKS = 12

# The (low, high) bounds used to normalize each metric to a 0-1 score. These are defaults for a
# network's leaders to tune; fixed ranges keep scores comparable across runs.
METRIC_RANGES = {
    "attendance_rate": (0.3, 0.8),
    "attendance_consistency": (0.5, 1.0),
    "attendance_growth": (-0.25, 0.25),
    "volunteer_ratio": (0.0, 0.3),
    "discipleship_ratio": (0.0, 0.5),
}


def build_church_health_scorecard(
    churches: DataFrame,
    villages: DataFrame,
    turnout: DataFrame,
    persons: DataFrame,
    check_ins: DataFrame,
    as_of: date,
    metric_ranges: dict[str, tuple[float, float]] = METRIC_RANGES,
) -> DataFrame:
    """Score all churches, even those without villages, over the last `PERIOD_WEEKS`, highest first.

    - `attendance_rate`: attendees divided by eligible members.
    - `attendance_consistency`: the share of weeks in which the church's villages met.
    - `attendance_growth`: the relative change in attendees from the previous period.
    - `volunteer_ratio`: the share of the campus's checked-in people who volunteered.
    - `discipleship_ratio`: the share of active people who are baptized, owners or in discipleship.
    - `health_score`: the mean of the non-null metrics, normalized to 0-100 using `metric_ranges`.
    """
    scores = [
        when(
            isnotnull(metric),
            least(greatest((col(metric) - low) / (high - low), lit(0)), lit(1)),
        )
        for metric, (low, high) in metric_ranges.items()
    ]
    non_null_scores = array_compact(array(scores))
    total_score = aggregate(non_null_scores, lit(0.0), lambda acc, score: acc + score)
    return (
        churches.join(
            _aggregate_village_metrics(villages, turnout, as_of), "church_code", "left"
        )
        .withColumns(zero_if_null("villages", "attendees"))
        .join(
            _aggregate_campus_metrics(persons, check_ins, as_of),
            "pco_campus_id",
            "left",
        )
        .select(
            "church_code",
            "church_name",
            "pco_campus_id",
            "villages",
            "attendees",
            "active_people",
            *METRIC_RANGES,
            F.round(100 * try_divide(total_score, size(non_null_scores)), 1).alias(
                "health_score"
            ),
        )
        .orderBy(desc("health_score"), "church_code")
    )


def _aggregate_village_metrics(
    villages: DataFrame, turnout: DataFrame, as_of: date
) -> DataFrame:
    weeks_ago = floor((days_between("gathering_date", as_of) - 1) / 7)
    in_period = col("weeks_ago") < PERIOD_WEEKS
    weekly_totals = (
        turnout.groupBy("village_id", weeks_ago.alias("weeks_ago"))
        .agg(
            F.sum("attendee_count").alias("came"),
            F.sum("eligible_member_count").alias("due"),
        )
        .filter(col("weeks_ago").between(0, 2 * PERIOD_WEEKS - 1))
    )
    return (
        villages.join(weekly_totals, "village_id", "left")
        .groupBy("church_code")
        .agg(
            count_distinct("village_id").alias("villages"),
            count_if(in_period).alias("weeks_met"),
            F.sum(when(in_period, col("came"))).alias("attendees"),
            F.sum(when(in_period, col("due"))).alias("eligible"),
            F.sum(when(~in_period, col("came"))).alias("earlier_attendees"),
        )
        .withColumns(
            {
                "attendance_rate": try_divide("attendees", "eligible"),
                "attendance_consistency": col("weeks_met")
                / (col("villages") * PERIOD_WEEKS),
                "attendance_growth": try_divide("attendees", "earlier_attendees") - 1,
            }
        )
    )


def _aggregate_campus_metrics(
    persons: DataFrame, check_ins: DataFrame, as_of: date
) -> DataFrame:
    recent_attendees = (
        check_ins.filter(
            days_between(utc_date("created_at"), as_of).between(1, 7 * PERIOD_WEEKS)
        )
        .groupBy("pco_person_id")
        .agg((count_if(is_volunteer()) > 0).alias("served"))
    )
    is_active = col("status") == "active"
    has_milestone = (
        is_baptized()
        | is_owner()
        | is_answered("discipleship_type")
        | (
            (col("es_match_confidence") != "ambiguous")
            & is_answered("discipleship_context")
        )
    )
    active_count = count_if(is_active)
    with_milestone_count = count_if(is_active & has_milestone)
    return (
        persons.filter(isnotnull("pco_campus_id"))
        .join(recent_attendees, "pco_person_id", "left")
        .groupBy("pco_campus_id")
        .agg(
            active_count.alias("active_people"),
            try_divide(count_if("served"), count("served")).alias("volunteer_ratio"),
            try_divide(with_milestone_count, active_count).alias("discipleship_ratio"),
        )
    )
