"""Entry points that stream the raw tables in `data_dir` and return the persisted result.

Each job processes the files that arrived since its last run with the same `output_dir`, at most
`files_per_batch` at a time, and then stops. Without an `output_dir` it starts in a new folder.
"""

from pyspark.sql import DataFrame, SparkSession

from belfry.plans.warehouse import Warehouse
from belfry.scratch import resolve_output_folder
from belfry.sources.raw import stream_raw
from belfry.streaming import attendance, check_ins, error_bursts


def stream_check_in_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert into the check-in fact table and return each check-in with its source `raw_id`."""
    activity_df = stream_raw(spark, data_dir, "pco_activity", files_per_batch)
    folder = _get_stream_folder(spark, output_dir, "check_ins")
    return check_ins.upsert_check_ins(activity_df, folder).select(
        "pco_check_in_id",
        "raw_id",
        "pco_person_id",
        "pco_event_id",
        "kind",
        "is_one_time_guest",
        "checked_out_at",
        "created_at",
        "updated_at",
    )


def stream_weekly_check_ins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a running count of check-ins per week and event."""
    activity_df = stream_raw(spark, data_dir, "pco_activity", files_per_batch)
    folder = _get_stream_folder(spark, output_dir, "weekly_check_ins")
    return check_ins.count_weekly_check_ins(activity_df, folder)


def stream_attendance_log_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate the attendance log, storing each (submission, person) pair exactly once."""
    log_df = stream_raw(spark, data_dir, "sheet_attendance_log", files_per_batch)
    folder = _get_stream_folder(spark, output_dir, "attendance_log")
    return attendance.append_new_attendance(log_df, folder)


def stream_gathering_presence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain attendee counts per gathering as forms and log rows arrive independently."""
    return attendance.count_gathering_attendance(
        stream_raw(spark, data_dir, "sheet_submissions", files_per_batch),
        stream_raw(spark, data_dir, "sheet_attendance_log", files_per_batch),
        Warehouse(spark, data_dir).roster_corrections,
        _get_stream_folder(spark, output_dir, "gathering_presence"),
    )


def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group the workbook's warnings and errors into bursts per church and task."""
    errors_df = stream_raw(spark, data_dir, "sheet_errors", files_per_batch)
    return error_bursts.track_error_bursts(
        errors_df, _get_stream_folder(spark, output_dir, "error_bursts")
    )


def _get_stream_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/streams/{job}"
