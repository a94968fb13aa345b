"""Tests that daily incremental loads write in proportion to batch size and skip irrelevant files."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from belfry import Ledger, Table, Warehouse
from belfry.functions.cells import sheet_time
from belfry.functions.dates import utc_date
from belfry.jobs import JOBS
from belfry.loading.gatherings import GatheringStore
from belfry.loading.headcounts import merge_headcounts
from belfry.loading.resources import sync_resources
from belfry.sources.raw import read_raw, stream_raw
from belfry.sources.skipping import semi_join_stored
from belfry.streaming.error_bursts import track_error_bursts
from tests.support import collect_by_key, make_df, make_sheet_rows, utc, write_tables

INCREMENTAL_DATE = "2026-03-31"

# Arrival timestamp column for each sheet table.
ARRIVAL_TIME_COLUMNS = {
    "sheet_submissions": "submitted_at",
    "sheet_attendance_log": "loaded_at",
    "sheet_errors": "logged_at",
}


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


def split_history_and_increment(
    spark, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    arrival_time = (
        sheet_time(col(ARRIVAL_TIME_COLUMNS[table]))
        if table in ARRIVAL_TIME_COLUMNS
        else "extracted_at"
    )
    df = read_raw(spark, data_dir, table)
    return df.filter(utc_date(arrival_time) < INCREMENTAL_DATE), df.filter(
        utc_date(arrival_time) == INCREMENTAL_DATE
    )


def count_stored_rows(folder: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


@contextmanager
def writing_at_most(rows: int, folder: Path) -> Iterator[None]:
    initial_count = count_stored_rows(folder)
    yield
    assert (
        0 < count_stored_rows(folder) - initial_count <= min(rows, initial_count / 10)
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows its Parquet scans output before filtering."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (scan for scan in scans if "parquet" in scan.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_sync_writes_only_new_batch_without_reading_stored_data(
    spark, data_dir, tmp_path
):
    history_df, increment_df = split_history_and_increment(
        spark, data_dir, "pco_people"
    )
    sync_resources(history_df, str(tmp_path))
    with writing_at_most(increment_df.count(), tmp_path):
        target_df = sync_resources(increment_df, str(tmp_path))
    assert (
        target_df._jdf.queryExecution().executedPlan().toString().count("Exchange hash")
        == 1
    )

    for file in tmp_path.rglob("part-*.parquet"):
        file.write_bytes(b"deliberately corrupted, so that reading it would fail")
    sync_resources(increment_df, str(tmp_path))


def test_headcount_merge_writes_only_new_batch_and_skips_replay(
    spark, data_dir, tmp_path
):
    history_df, increment_df = split_history_and_increment(
        spark, data_dir, "pco_activity"
    )
    merge_headcounts(history_df, str(tmp_path), "history")
    with writing_at_most(increment_df.filter("type = 'Headcount'").count(), tmp_path):
        for _ in range(2):
            merge_headcounts(increment_df, str(tmp_path), INCREMENTAL_DATE)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("stream_check_in_upserts", ["pco_activity"]),
        ("stream_weekly_check_ins", ["pco_activity"]),
        ("stream_attendance_log_dedup", ["sheet_attendance_log"]),
        ("stream_gathering_presence", ["sheet_submissions", "sheet_attendance_log"]),
        ("stream_error_bursts", ["sheet_errors"]),
    ],
)
def test_micro_batch_writes_are_proportional_to_input_size(
    spark, data_dir, tmp_path, job, tables
):
    raw_dir = write_tables(tmp_path / "raw")
    output_dir = tmp_path / "output"
    batches_by_table = {
        table: split_history_and_increment(spark, data_dir, table) for table in tables
    }

    def append_batch_and_run(batch_index: int) -> None:
        for table, batches in batches_by_table.items():
            batches[batch_index].write.mode("append").parquet(
                f"{raw_dir}/{table}.parquet"
            )
        JOBS[job](spark, raw_dir, str(output_dir))

    append_batch_and_run(0)
    with writing_at_most(
        2 * sum(increment_df.count() for _, increment_df in batches_by_table.values()),
        output_dir,
    ):
        append_batch_and_run(1)


def test_gathering_store_writes_only_new_visits_and_changed_counts(
    spark, data_dir, tmp_path
):
    warehouse = Warehouse(spark, data_dir)
    forms_df, *roster_dfs = warehouse.together(
        "form_keys", "kept_roster", "roster_corrections"
    )
    store = GatheringStore(spark, str(tmp_path), *roster_dfs)
    log_df = warehouse.stage_attendance_log
    store.apply(
        forms_df.filter(utc_date("submitted_at") < INCREMENTAL_DATE), log_df, "history"
    )
    increment_df = forms_df.filter(utc_date("submitted_at") == INCREMENTAL_DATE)
    with writing_at_most(
        2 * increment_df.join(log_df, "submission_id", "left").count(), tmp_path
    ):
        store.apply(increment_df, log_df, INCREMENTAL_DATE)


def test_bloom_filters_skip_files_with_overlapping_key_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    source_df = session.range(0, 40_000, numPartitions=20).selectExpr(
        "id", "md5(string(id)) as key"
    )
    stored_df = Table(session, str(tmp_path), lookup_by="key").replace(source_df).read()
    batch_df = session.range(39_990, 40_500).selectExpr("md5(string(id)) as key")
    matched_df = semi_join_stored(stored_df, batch_df, ["key"])
    assert matched_df.count() == 10
    assert count_scanned_rows(matched_df) == 2_000


def test_compacted_ledger_reads_only_current_rows_without_shuffle(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), ["key"])
    for value in range(2):
        ledger.add(make_df(spark, "key int, value int", [(1, value)]))
    current_df = ledger.compact().read()
    assert "Exchange" not in current_df._jdf.queryExecution().executedPlan().toString()
    assert count_scanned_rows(current_df) == 1


def test_late_events_extend_and_merge_bursts_from_earlier_months(spark, tmp_path):
    def ingest_warnings(*days: str) -> dict:
        log_rows = make_sheet_rows(
            "logged_at severity", *((day, "warn") for day in days)
        )
        stream_df = stream_raw(
            spark, write_tables(tmp_path / "raw", sheet_errors=log_rows), "sheet_errors"
        )
        bursts_df = track_error_bursts(
            stream_df, str(tmp_path / "output"), gap=timedelta(days=25)
        )
        return collect_by_key(bursts_df, "started_at", "warnings")

    january_start = utc("2026-01-20T08")
    may_start = utc("2026-05-20T07")
    assert ingest_warnings("2026-01-20", "2026-02-10", "2026-03-01", "2026-03-20") == {
        january_start: 4
    }
    assert ingest_warnings("2026-04-10", "2026-05-20") == {
        january_start: 5,
        may_start: 1,
    }
    assert ingest_warnings("2026-05-01", "2026-01-10") == {utc("2026-01-10T08"): 8}
