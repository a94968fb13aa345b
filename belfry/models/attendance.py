"""Attendance and absence models, derived from a log that records only attendees.

A *gathering* is identified by village and date. Leaders may submit duplicate or partial forms, so a
person is present if any valid form lists them. A person is absent if a gathering of their village
falls within their *membership window* and no form lists them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from belfry.functions.aggregates import last_non_null
from belfry.functions.ratios import zero_if_null
from belfry.functions.text import hash_key
from belfry.models import layouts
from belfry.models.roster import with_current_ids
from belfry.operators.intervals import interval_join
from belfry.operators.joins import skew_safe_lookup, salted_join, union_all
from belfry.scratch import materialize

GATHERING_KEYS = ["village_id", "gathering_date"]
ATTENDANCE_KEYS = [*GATHERING_KEYS, "person_local_id"]
MEMBER_KEYS = ["person_local_id", "village_id"]
MEMBERSHIP_WINDOW_COLUMNS = ["membership_start_date", "membership_end_date"]


def valid_forms(forms: DataFrame) -> DataFrame:
    """Filter to processed forms with a non-null village and date."""
    return forms.filter(col("status") == "processed").dropna(subset=GATHERING_KEYS)


def form_keys(forms: DataFrame) -> DataFrame:
    """Select the columns of valid forms needed to map a log row to a gathering."""
    return forms.select("submission_id", *GATHERING_KEYS, "church_code", "submitted_at")


def logged_people(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Map attended log rows to current IDs, keeping the original as `submitted_person_local_id`."""
    return with_current_ids(log.filter("attended_flag"), corrections).selectExpr(
        "submission_id",
        "current_person_local_id as person_local_id",
        "person_local_id as submitted_person_local_id",
        "person_name_at_submission",
    )


def logged_visits(forms: DataFrame, log: DataFrame) -> DataFrame:
    """Collect the sorted attendance `dates` from valid forms for each logged ID and village.

    This is the compact representation of attendance: each array has at most one element per
    calendar day, regardless of village size or the number of resubmissions.

    The join scatters a member's rows across tasks, which makes partial aggregation ineffective, so
    rows are repartitioned by member first. Collecting the dates requires a sort, which is much
    faster on a hash than on IDs with a common prefix.
    """
    attended_rows = log.filter("attended_flag").select(
        "submission_id", "person_local_id"
    )
    return (
        attended_rows.join(forms, "submission_id")
        .repartition(*MEMBER_KEYS)
        .withColumn("_hash", xxhash64(*MEMBER_KEYS))
        .sortWithinPartitions("_hash")
        .groupBy("_hash", *MEMBER_KEYS)
        .agg(_collect_visit_dates())
        .drop("_hash")
    )


def corrected_visits(visits: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply ID corrections to `logged_visits`.

    Correcting the aggregated arrays avoids shuffling the log, and only affected IDs are regrouped.
    The output is rebalanced by village so that per-gathering counts benefit from partial aggregation.
    """
    current_id_expr = "current_person_local_id as person_local_id"
    explode_ids_expr = (
        "explode(array(person_local_id, current_person_local_id)) as person_local_id"
    )
    id_mapping = corrections.selectExpr(
        explode_ids_expr, "current_person_local_id"
    ).distinct()
    to_merge = skew_safe_lookup(visits, id_mapping, ["person_local_id"], "inner")
    unchanged = skew_safe_lookup(
        visits, id_mapping, ["person_local_id"], "left_anti"
    ).select(*MEMBER_KEYS, "dates")
    merged = as_visits(
        presence(to_merge.selectExpr(current_id_expr, "village_id", "dates"))
    )
    return unchanged.unionByName(merged).hint("rebalance", col("village_id"))


def presence(visits: DataFrame) -> DataFrame:
    """Explode visits into the same keys as `resolve_attendance`, at a fraction of its cost."""
    return visits.withColumn("gathering_date", explode("dates")).select(ATTENDANCE_KEYS)


def linked_presence(visits: DataFrame, links: DataFrame) -> DataFrame:
    """Return distinct attendance by people-system ID, using only exact or likely links."""
    confident_links = links.filter(col("pco_match_confidence").isin("exact", "likely"))
    return (
        visits.join(confident_links, "person_local_id")
        .select("pco_person_id", "village_id", explode("dates").alias("gathering_date"))
        .distinct()
    )


def resolve_attendance(forms: DataFrame, logged: DataFrame) -> DataFrame:
    """Deduplicate to one row per attendee and gathering, with form lineage and the submitted name.

    A single range shuffle serves both the distinct count and the other aggregates. It splits large
    villages across partitions and colocates each member's rows, which improves compression and
    partial aggregation.
    """
    group_keys = ["village_id", "person_local_id", "gathering_date"]
    order_columns = ["submitted_at", "submission_id", "submitted_person_local_id"]
    first_submission = F.min(struct(*order_columns, "church_code"))
    return (
        skew_safe_lookup(logged, forms, ["submission_id"], "inner")
        .repartitionByRange(*group_keys)
        .groupBy(group_keys)
        .agg(
            first_submission.alias("first"),
            count_distinct("submission_id").alias("source_submission_count"),
            F.min("submitted_at").alias("first_submitted_at"),
            last_non_null("person_name_at_submission", order_columns).alias(
                "person_name_at_submission"
            ),
        )
        .selectExpr(
            "village_id",
            "first.church_code",
            "gathering_date",
            "person_local_id",
            "source_submission_count",
            "first_submitted_at",
            "first.submitted_person_local_id",
            "person_name_at_submission",
            "first.submission_id as first_submission_id",
        )
    )


def membership_windows(entries: DataFrame, present: DataFrame) -> DataFrame:
    """Compute the date range in which each current member counts towards village attendance.

    A roster row is often created after the first visit and retired before the last. The window is
    therefore widened to cover every attendance; otherwise rates would exceed 100%.
    """
    superseded_entries = entries.filter("not is_current").selectExpr(
        "current_person_local_id as person_local_id", "first_seen_date"
    )
    history = (
        union_all(
            [superseded_entries, present.select("person_local_id", "gathering_date")]
        )
        .groupBy("person_local_id")
        .agg(
            F.min("first_seen_date").alias("formerly_seen_date"),
            F.min("gathering_date").alias("first_attended_date"),
            F.max("gathering_date").alias("last_attended_date"),
            count("gathering_date").alias("gatherings_attended"),
        )
    )
    is_retired = isnotnull("retired_date")
    end_date = when(is_retired, greatest("retired_date", "last_attended_date"))
    return (
        entries.filter("is_current")
        .select("person_local_id", "village_id", "retired_date", "first_seen_date")
        .join(history, "person_local_id", "left")
        .withColumn("first_seen_date", least("first_seen_date", "formerly_seen_date"))
        .withColumns(
            {
                **zero_if_null("gatherings_attended"),
                "membership_start_date": least(
                    "first_seen_date", "first_attended_date"
                ),
                "membership_end_date": end_date,
                "is_retired": is_retired,
            }
        )
        .drop("retired_date", "formerly_seen_date")
    )


def find_absences(
    gatherings: DataFrame, windows: DataFrame, visits: DataFrame
) -> DataFrame:
    """Join each gathering to its eligible but absent members, keeping columns from both sides.

    Absences can far outnumber visits. Visit dates are attached to members before the interval join,
    so absences are identified by a filter on its output and are never shuffled.
    """
    members = skew_safe_lookup(windows, visits, MEMBER_KEYS)
    return (
        interval_join(
            gatherings,
            members,
            *GATHERING_KEYS,
            *MEMBERSHIP_WINDOW_COLUMNS,
            bare_spans=windows,
        )
        .filter("dates is null or not array_contains(dates, gathering_date)")
        .drop("dates")
    )


def attendances(
    gatherings: DataFrame, members: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Join each gathering to its attendees and their log details, keeping columns from both sides.

    Attendance is collected into one row of arrays per person and village, with at most one element
    per calendar day. Wide rows are therefore produced only by the final join and are never shuffled.
    """
    log_columns = ["source_submission_count", "person_name_at_submission"]
    attendees = materialize(
        attendance.groupBy(MEMBER_KEYS)
        .agg(collect_list(struct("gathering_date", *log_columns)).alias("listed"))
        .selectExpr(
            *MEMBER_KEYS,
            "listed.gathering_date as dates",
            *(f"listed.{name}" for name in log_columns),
        )
        .join(
            members.drop("village_id", *MEMBERSHIP_WINDOW_COLUMNS),
            "person_local_id",
            "left",
        ),
        "attendees",
    )
    date_position = expr("int(array_position(dates, gathering_date))")
    return (
        salted_join(gatherings, attendees, ["village_id"])
        .filter("array_contains(dates, gathering_date)")
        .withColumns({name: element_at(name, date_position) for name in log_columns})
        .drop("dates")
    )


def roll_call(
    gatherings: DataFrame, windows: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return one row per gathering and eligible member or attendee, with an `attended_flag`.

    `is_trailing_miss` flags absences since the member last attended any village.
    """
    intervals = windows.select(
        *MEMBER_KEYS, *MEMBERSHIP_WINDOW_COLUMNS, "last_attended_date"
    )
    absent_rows = find_absences(
        gatherings.select(GATHERING_KEYS), intervals, visits
    ).selectExpr(
        *ATTENDANCE_KEYS,
        "false as attended_flag",
        "coalesce(gathering_date > last_attended_date, true) as is_trailing_miss",
    )
    attended_rows = presence(visits).selectExpr(
        "*", "true as attended_flag", "false as is_trailing_miss"
    )
    return absent_rows.unionByName(attended_rows)


def fact_village_attendance(
    gatherings: DataFrame, members: DataFrame, visits: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Build the attendance and absence fact with gathering and member attributes and log lineage."""
    output_columns = layouts.FACT_VILLAGE_ATTENDANCE
    gatherings = gatherings.select(
        [name for name in gatherings.columns if name in output_columns]
    )
    members = members.selectExpr(
        *MEMBER_KEYS,
        *MEMBERSHIP_WINDOW_COLUMNS,
        "display_name",
        "choice_label",
        "name_completeness",
        "has_full_name",
        "is_retired as member_is_retired",
        "pco_person_id",
        "pco_match_confidence",
    )
    attended_rows = attendances(gatherings, members, attendance)
    return (
        union_all([attended_rows, find_absences(gatherings, members, visits)])
        .withColumns(
            {
                "village_attendance_sk": hash_key(
                    "village_gathering_sk", "person_local_id"
                ),
                "attended_flag": isnotnull("source_submission_count"),
                "pco_match_confidence": coalesce(
                    "pco_match_confidence", lit("unmatched")
                ),
                **zero_if_null("source_submission_count"),
            }
        )
        .select(output_columns)
    )


def as_visits(present: DataFrame) -> DataFrame:
    """Aggregate attendance rows into a sorted array of distinct dates per person and village."""
    return present.groupBy(MEMBER_KEYS).agg(_collect_visit_dates())


def _collect_visit_dates() -> Column:
    return sort_array(collect_set("gathering_date")).alias("dates")
