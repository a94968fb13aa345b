"""Entry points that load stored tables from the raw data in `data_dir`.

The incremental entry points are backfills: they load history either month by month or in two
batches split at the start of last month, using the same functions that a nightly job calls with one
day's rows. Tables are written under `output_dir`, by default a new folder in the shared folder.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from belfry.functions.dates import utc_timestamp
from belfry.loading.changes import diff_snapshots
from belfry.loading.gatherings import GatheringStore
from belfry.loading.headcounts import merge_headcounts
from belfry.loading.resources import reconcile_sync, refresh_lookups, sync_resources
from belfry.operators.joins import union_all
from belfry.plans.warehouse import Warehouse
from belfry.scratch import resolve_output_folder
from belfry.settings import DEFAULT_SETTINGS, Settings
from belfry.sources.raw import read_raw
from belfry.staging.resources import attribute, with_fields

_SYNCED_PEOPLE_PATH = "synced/pco_people"


def incremental_resource_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sync people records by cursor: older history first, then each of the last two months."""
    target_path = f"{resolve_output_folder(spark, output_dir)}/{_SYNCED_PEOPLE_PATH}"
    raw_df = read_raw(spark, data_dir, "pco_people")
    for _, in_period in _period_filters("extracted_at", settings.last_two_month_starts):
        records = sync_resources(raw_df.filter(in_period), target_path)
    return records.select("type", "id", "raw_id", "updated_at", "extracted_at")


def reconcile_resource_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sync people records, then upsert and return late or undated records the cursors missed."""
    output_dir = resolve_output_folder(spark, output_dir)
    incremental_resource_sync(spark, data_dir, output_dir, settings)
    return reconcile_sync(
        read_raw(spark, data_dir, "pco_people"), f"{output_dir}/{_SYNCED_PEOPLE_PATH}"
    )


def full_refresh_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each lookup table with its latest snapshot and return the resulting records."""
    snapshots = read_raw(spark, data_dir, "pco_lookups")
    tables = refresh_lookups(
        snapshots, f"{resolve_output_folder(spark, output_dir)}/lookups"
    )
    lookups = with_fields(
        union_all([snapshots.limit(0), *tables.values()]), attribute("name")
    )
    return lookups.select("type", "id", "name", "raw_id", "generation")


def lookup_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup records added, changed, removed or restored by each full refresh."""
    return diff_snapshots(read_raw(spark, data_dir, "pco_lookups"))


def incremental_headcount_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the headcounts extracted before last month, then merge in the remaining records."""
    path = f"{resolve_output_folder(spark, output_dir)}/incremental/fact_headcounts"
    raw_df = read_raw(spark, data_dir, "pco_activity")
    for batch, in_period in _period_filters(
        "extracted_at", [settings.last_month_start]
    ):
        fact = merge_headcounts(raw_df.filter(in_period), path, batch)
    return fact


def incremental_gathering_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load gatherings from forms submitted before last month, then apply the remaining forms."""
    warehouse = Warehouse(spark, data_dir, settings)
    forms, corrections = warehouse.together("form_keys", "roster_corrections")
    folder = f"{resolve_output_folder(spark, output_dir)}/incremental"
    store = GatheringStore(spark, folder, warehouse.kept_roster, corrections)
    for batch, in_period in _period_filters(
        "submitted_at", [settings.last_month_start]
    ):
        counts = store.apply(
            forms.filter(in_period), warehouse.stage_attendance_log, batch
        )
    return counts


def _period_filters(
    column: str, boundaries: Sequence[date]
) -> Iterator[tuple[str, Column]]:
    """Yield a label and filter per period, split at UTC `boundaries`. Nulls go in the last one."""
    timestamp = col(column)
    start_filter = lit(True)
    for boundary in boundaries:
        yield f"before {boundary}", start_filter & (timestamp < utc_timestamp(boundary))
        start_filter = timestamp >= utc_timestamp(boundary)
    yield f"from {boundaries[-1]}", start_filter | timestamp.isNull()
