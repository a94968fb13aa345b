"""Sessionize warnings and errors streamed from the workbook's operational log into bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from belfry.functions.dates import utc_date
from belfry.operators.joins import null_safe_join
from belfry.operators.sequences import sessionize
from belfry.quality.monitoring import filter_warnings_and_errors
from belfry.scratch import materialize, materialize_with_metrics
from belfry.sources.ledgers import Ledger
from belfry.staging.workbook import ERRORS
from belfry.streaming.runner import process_available_batches

# Log entries for the same church and task that are at most this far apart belong to one burst.
BURST_GAP = timedelta(minutes=15)

SOURCE_KEY = ["church_code", "context"]
COUNT_COLUMNS = ["warnings", "errors"]
BURST_KEY = [*SOURCE_KEY, "started_at"]
BURST_COLUMNS = [*BURST_KEY, "ended_at", *COUNT_COLUMNS]


def track_error_bursts(
    raw_errors_df: DataFrame, folder: str, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Update and return the error bursts in `folder`.

    Existing bursts are merged with new log entries, so a late entry can combine two bursts. Each
    batch reads bursts that end near or after its earliest entry, and writes those that change.

    Duplicate entries count, so a replay cannot be detected from its rows. Instead, the table
    records the last batch id atomically with that batch's data.
    """
    bursts_ledger = Ledger(
        raw_errors_df.sparkSession, f"{folder}/error_bursts", BURST_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if bursts_ledger.table.notes().get("last_batch", -1) >= batch_id:
            return
        intervals_df = batch_df.dropna(subset="logged_at").selectExpr(
            *SOURCE_KEY,
            "logged_at as started_at",
            "logged_at as ended_at",
            "bigint(severity = 'warn') as warnings",
            "bigint(severity = 'error') as errors",
        )
        existing_df = intervals_df.limit(0)
        if bursts_ledger.table.exists():
            lookback_date = date_sub(F.min(utc_date("started_at")), gap.days + 1)
            intervals_df, metrics = materialize_with_metrics(
                intervals_df, "lines", reach=lookback_date
            )
            existing_df = _get_active_bursts(
                bursts_ledger.since(col("ended_on") >= metrics["reach"])
            )
        merged_df = materialize(
            sessionize(intervals_df.union(existing_df), SOURCE_KEY, gap, COUNT_COLUMNS),
            "bursts",
        )
        bursts_ledger.add(_changes(existing_df, merged_df), last_batch=batch_id)

    log_df = filter_warnings_and_errors(ERRORS.stage(raw_errors_df)).select(
        *SOURCE_KEY, "logged_at", "severity"
    )
    process_available_batches(log_df, folder, process_batch)
    return _get_active_bursts(bursts_ledger.read())


def _get_active_bursts(bursts_df: DataFrame) -> DataFrame:
    return bursts_df.filter("not is_absorbed").select(BURST_COLUMNS)


def _changes(existing_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return new or updated bursts, plus tombstones for those merged into an earlier burst."""
    upserts_df = null_safe_join(merged_df, existing_df, BURST_COLUMNS, "left_anti")
    tombstones_df = null_safe_join(
        existing_df, merged_df.select(BURST_KEY), BURST_KEY, "left_anti"
    )
    return (
        upserts_df.withColumn("is_absorbed", lit(False))
        .union(tombstones_df.withColumn("is_absorbed", lit(True)))
        .withColumn("ended_on", utc_date("ended_at"))
    )
