"""Streaming attendance jobs over the workbook's form submissions and attendance log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from belfry.functions.ratios import zero_if_null
from belfry.models.attendance import GATHERING_KEYS, valid_forms
from belfry.models.roster import with_current_ids
from belfry.operators.joins import union_all
from belfry.scratch import materialize
from belfry.session import run_concurrently
from belfry.sources.ledgers import Ledger, append_missing
from belfry.sources.skipping import semi_join_stored
from belfry.sources.tables import Table
from belfry.staging.workbook import ATTENDANCE_LOG, SUBMISSIONS
from belfry.streaming.runner import process_available_batches

ATTENDANCE_KEY = ["submission_id", "person_local_id"]
SUBMISSION_COLUMNS = ["submission_id", *GATHERING_KEYS]


def append_new_attendance(raw_log_df: DataFrame, folder: str) -> DataFrame:
    """Append new (submission, person) pairs to the table in `folder` and return the full table.

    Each batch is deduplicated only against files whose Bloom filters match one of its submissions.
    """
    attendance_table = Table(
        raw_log_df.sparkSession, f"{folder}/listings", lookup_by="submission_id"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_missing(attendance_table, batch_df.distinct(), ATTENDANCE_KEY)

    process_available_batches(_stage_attendance(raw_log_df), folder, process_batch)
    return attendance_table.read()


def count_gathering_attendance(
    raw_forms_df: DataFrame,
    raw_log_df: DataFrame,
    corrections_df: DataFrame,
    folder: str,
) -> DataFrame:
    """Update and return the submission and attendee counts per gathering in `folder`.

    A log row may arrive long before or after its form, so both are persisted on arrival, and
    duplicates count once. Each batch then recounts the gatherings of the forms it references on
    either stream, skipping files that contain none of their forms or dates.
    """
    spark = raw_forms_df.sparkSession
    forms_table = Table(spark, f"{folder}/forms", lookup_by="submission_id")
    attendance_table = Table(spark, f"{folder}/listings", lookup_by="submission_id")
    counts_ledger = Ledger(spark, f"{folder}/gathering_presence", GATHERING_KEYS)
    columns_by_table = {
        forms_table: SUBMISSION_COLUMNS,
        attendance_table: ATTENDANCE_KEY,
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df.distinct(), "batch")
        run_concurrently(
            spark,
            lambda table: table.append(
                batch_df.select(columns_by_table[table]).dropna()
            ),
            columns_by_table,
        )
        batch_forms_df = semi_join_stored(
            forms_table.read(), batch_df, ["submission_id"]
        )
        affected_keys_df = materialize(
            batch_forms_df.select(GATHERING_KEYS).distinct(), "gatherings"
        )
        affected_forms_df = semi_join_stored(
            forms_table.read(), affected_keys_df, ["gathering_date", "village_id"]
        )
        affected_forms_df = materialize(affected_forms_df.distinct(), "forms")
        attendance_df = semi_join_stored(
            attendance_table.read(), affected_forms_df, ["submission_id"]
        )
        counts_ledger.add(_recount(affected_forms_df, attendance_df, corrections_df))

    valid_forms_df = valid_forms(SUBMISSIONS.stage(raw_forms_df)).select(
        SUBMISSION_COLUMNS
    )
    process_available_batches(
        union_all([valid_forms_df, _stage_attendance(raw_log_df)]),
        folder,
        process_batch,
    )
    return counts_ledger.read()


def _stage_attendance(raw_log_df: DataFrame) -> DataFrame:
    return (
        ATTENDANCE_LOG.stage(raw_log_df).filter("attended_flag").select(ATTENDANCE_KEY)
    )


def _recount(
    forms_df: DataFrame, attendance_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Count submissions and attendees per gathering. `forms_df` must hold all forms for each."""
    attendee_counts_df = (
        with_current_ids(attendance_df.join(forms_df, "submission_id"), corrections_df)
        .groupBy(GATHERING_KEYS)
        .agg(count_distinct("current_person_local_id").alias("attendee_count"))
    )
    return (
        forms_df.groupBy(GATHERING_KEYS)
        .agg(count("*").alias("submission_count"))
        .join(attendee_counts_df, GATHERING_KEYS, "left")
        .withColumns(zero_if_null("attendee_count"))
    )
