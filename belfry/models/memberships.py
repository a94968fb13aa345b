"""Membership status and campus change events, derived from extracted versions of person records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from belfry.functions.dates import utc_date
from belfry.operators.latest import greatest_per_key
from belfry.operators.sequences import build_scd2_history
from belfry.scratch import materialize

PERSON_KEY = "pco_person_id"
STATE_COLUMNS = ["pco_campus_id", "membership"]

# Maps each movement type to its effect on the headcount of a state.
MOVEMENT_SIGNS = {
    "first_seen": 1,
    "status_in": 1,
    "status_out": -1,
    "transfers_in": 1,
    "transfers_out": -1,
}


def build_membership_events(person_records: DataFrame) -> DataFrame:
    """Emit an event for each person's first timestamped version and every campus or status change.

    Each event includes the previous and new state, compared null-safely, and its source record's
    lineage. Records with the same update time are deduplicated, keeping the latest extract.
    """
    versions = greatest_per_key(
        person_records, [PERSON_KEY, "updated_at"], ["extracted_at", "raw_id"]
    )
    versions = materialize(
        versions.select(
            PERSON_KEY,
            col("updated_at").alias("changed_at"),
            struct(*STATE_COLUMNS).alias("state"),
            "raw_id",
            "extracted_at",
        ),
        "person-versions",
    ).dropna(subset="changed_at")
    history = materialize(
        build_scd2_history(versions, [PERSON_KEY], "changed_at", "state"), "spells"
    )
    state_entries = history.selectExpr(
        PERSON_KEY, "valid_from as changed_at", "version = 1 as is_first_seen"
    )
    state_exits = history.selectExpr(
        PERSON_KEY, "valid_to as changed_at", "state as previous"
    )
    return (
        versions.join(state_entries, [PERSON_KEY, "changed_at"])
        .join(state_exits, [PERSON_KEY, "changed_at"], "left")
        .selectExpr(
            PERSON_KEY,
            "changed_at",
            "is_first_seen",
            "previous.pco_campus_id as previous_campus_id",
            "previous.membership as previous_membership",
            "state.*",
            "raw_id",
            "extracted_at",
        )
    )


def aggregate_monthly_movements(events: DataFrame) -> DataFrame:
    """Compute movement counts by type and month-end headcount for each month and state with activity.

    A campus change counts as a transfer, whether or not the status also changes.
    """
    is_first_seen = col("is_first_seen")
    change_type = expr(
        "if(pco_campus_id <=> previous_campus_id, 'status', 'transfers')"
    )
    inflow_type = when(is_first_seen, "first_seen").otherwise(
        concat(change_type, lit("_in"))
    )
    inflow = struct(*STATE_COLUMNS, inflow_type.alias("kind"))
    outflow = struct(
        col("previous_campus_id").alias("pco_campus_id"),
        col("previous_membership").alias("membership"),
        concat(change_type, lit("_out")).alias("kind"),
    )
    movements = when(is_first_seen, array(inflow)).otherwise(array(inflow, outflow))
    month = trunc(utc_date("changed_at"), "month")
    net_change = sum(col(kind) * sign for kind, sign in MOVEMENT_SIGNS.items())
    cumulative_window = Window.partitionBy(STATE_COLUMNS).orderBy("month_start")
    return (
        events.select(month.alias("month_start"), inline(movements))
        .groupBy("month_start", *STATE_COLUMNS)
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in MOVEMENT_SIGNS))
        .withColumn("people_at_month_end", F.sum(net_change).over(cumulative_window))
    )
