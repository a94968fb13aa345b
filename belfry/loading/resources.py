"""Load the people system's JSON records: raw landing, cursor-based syncs and full refreshes."""

from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    isnull,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    to_json,
    unix_micros,
)

from belfry.functions.dates import utc_date
from belfry.operators.latest import greatest_per_key
from belfry.scratch import materialize
from belfry.session import run_concurrently
from belfry.sources.files import read_json_lines
from belfry.sources.ledgers import Ledger, append_missing
from belfry.sources.schemas import RESOURCE_ENVELOPE
from belfry.sources.tables import Table
from belfry.staging.resources import DEDUP_ORDER_COLUMNS, UPDATED_AT, with_fields


@dataclass(frozen=True)
class SyncRun:
    """Metadata for one extraction run: its generation number and timezone-aware timestamp."""

    generation: int
    extracted_at: datetime


def land_files(
    spark: SparkSession,
    source_path: str,
    store_path: str,
    sync_run: SyncRun | None = None,
) -> DataFrame:
    """Append JSON Lines files to a raw store partitioned by load date, and return the store.

    Payloads are not parsed or merged, and previously landed rows are skipped. Rows must include
    their own load metadata unless `sync_run` is provided.
    """
    raw_df = read_json_lines(spark, source_path, RESOURCE_ENVELOPE)
    if sync_run:
        raw_df = _with_load_metadata(raw_df, sync_run)
    load_date = coalesce(
        utc_date("extracted_at"), raise_error("a line has no extracted_at")
    )
    store = Table(spark, store_path, partition_by="load_date")
    dated_df = raw_df.withColumn("load_date", load_date)
    return append_missing(store, dated_df, ["load_date", "type", "raw_id"]).read()


def summarize_raw_store(raw_df: DataFrame) -> DataFrame:
    """Summarize the raw store by record type and load date."""
    return raw_df.groupBy("type", "load_date").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("record_count"),
        coalesce(F.sum(length("attributes")), lit(0)).alias("attribute_chars"),
        F.max("generation").alias("last_generation"),
    )


def sync_resources(raw_df: DataFrame, target_path: str) -> DataFrame:
    """Upsert records changed since each type's cursor into a `Ledger` and return its current rows.

    A sync reads and writes only its own batch. Each cursor is the high-water mark of `updated_at`
    for its type. Cursors are committed atomically with the rows, so the two stay consistent even
    if a sync is interrupted.
    """
    target = _get_sync_ledger(raw_df.sparkSession, target_path)
    cursors = target.table.notes().get("cursors", {})
    cursor_map = create_map(*(lit(part) for entry in cursors.items() for part in entry))
    cursor = cursor_map.cast("map<string, long>")[col("type")]
    updated_micros = unix_micros("updated_at")
    batch_df = materialize(with_fields(raw_df, UPDATED_AT), "batch")
    changed_df = batch_df.filter(cursor.isNull() | (updated_micros >= cursor))
    new_cursors = dict(
        changed_df.groupBy("type").agg(F.max(updated_micros)).dropna().collect()
    )
    return target.add(changed_df, cursors=cursors | new_cursors).read()


def reconcile_sync(raw_df: DataFrame, target_path: str) -> DataFrame:
    """Upsert the latest record versions that the cursor-based sync missed, and report them.

    A cursor skips records that arrive after a later update of the same type or have no update time,
    so the target is periodically reconciled against all landed data in `raw_df`. A record is
    reported as `missing`, or as `stale` if the target has an older version. Cursors are unchanged.
    """
    target = _get_sync_ledger(raw_df.sparkSession, target_path)
    version = struct(*DEDUP_ORDER_COLUMNS)
    latest_df = greatest_per_key(
        with_fields(raw_df, UPDATED_AT), target.keys, DEDUP_ORDER_COLUMNS
    )
    # Compare only IDs and timestamps to avoid shuffling the payloads of up-to-date records.
    missed_df = materialize(
        latest_df.select(*target.keys, *DEDUP_ORDER_COLUMNS)
        .join(
            target.read().select(*target.keys, version.alias("synced")),
            target.keys,
            "left",
        )
        .filter(isnull("synced") | (version > col("synced"))),
        "passed-over",
    )
    join_keys = [*target.keys, "raw_id"]
    upserts = raw_df.join(missed_df.select(*join_keys, "updated_at"), join_keys)
    target.add(upserts.select(*raw_df.columns, "updated_at"))
    return missed_df.selectExpr(
        "type",
        "id",
        "if(synced is null, 'missing', 'stale') as problem",
        "synced.raw_id as synced_raw_id",
        "raw_id",
        "updated_at",
        "extracted_at",
    )


def refresh_lookups(snapshots: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite each type's table in `folder` with its latest snapshot; return the tables by type.

    This removes records deleted at the source. Types absent from `snapshots` are left unchanged.
    """
    spark = snapshots.sparkSession
    latest_generations = dict(
        snapshots.groupBy("type").agg(F.max("generation")).collect()
    )

    def refresh_table(record_type: str) -> DataFrame:
        snapshot = snapshots.filter(
            (col("type") == record_type)
            & (col("generation") == latest_generations[record_type])
        )
        records = greatest_per_key(snapshot, ["id"], ["extracted_at", "raw_id"])
        table = Table(spark, f"{folder}/lookup_{quote(record_type, safe='')}")
        return table.replace(records).read()

    return dict(
        zip(
            latest_generations,
            run_concurrently(spark, refresh_table, latest_generations),
            strict=True,
        )
    )


def _get_sync_ledger(spark: SparkSession, path: str) -> Ledger:
    return Ledger(spark, path, ["id", "type"], DEDUP_ORDER_COLUMNS)


def _with_load_metadata(df: DataFrame, sync_run: SyncRun) -> DataFrame:
    """Add load metadata from `sync_run`. `raw_id` is a content hash, so it is deterministic."""
    metadata = {
        "extracted_at": lit(sync_run.extracted_at),
        "generation": lit(sync_run.generation),
    }
    enriched_df = df.withColumns(metadata).to(RESOURCE_ENVELOPE)
    return enriched_df.withColumn("raw_id", sha2(to_json(struct("*")), 256))
