"""Tests for load idempotency, failure recovery, and out-of-order data."""

import json
from datetime import date
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from belfry import Ledger, Table, Warehouse
from belfry.loading.exports import load_exports
from belfry.loading.gatherings import GatheringStore
from belfry.loading.headcounts import merge_headcounts
from belfry.loading.history import FORM_HISTORY, ROSTER_HISTORY
from belfry.loading.queries import incremental_gathering_refresh
from belfry.loading.resources import (
    SyncRun,
    land_files,
    reconcile_sync,
    refresh_lookups,
    sync_resources,
)
from belfry.loading.sheets import load_tabs, profile_tabs
from belfry.sources.files import write_csv, write_json_lines
from belfry.sources.folders import Folder
from belfry.sources.raw import read_raw
from belfry.sources.schemas import RESOURCE_ENVELOPE, SHEET_TABLES
from belfry.staging.engagement_system import EXPORTS
from tests.examples import make_single_village_tables
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_df,
    make_resource_row,
    collect_rows,
    utc,
    write_tables,
)

EXPECTED_AFTER_LATE_SUBMISSION = [
    ("V1", date(2026, 9, 1), 3, 3, 2, "unchanged"),
    ("V1", date(2026, 9, 8), 2, 3, 1, "unchanged"),
    ("V1", date(2026, 9, 15), 0, 4, 1, "restated"),
    ("V1", date(2026, 9, 22), 1, 4, 1, "restated"),
    ("V2", date(2026, 9, 9), 1, 0, 1, "new"),
]


def make_versions_df(spark, *records: tuple[str, int, int | None, int]):
    """Build resource versions from (type, id, January update day, `total`) tuples."""
    rows = [
        make_resource_row(
            resource_type,
            record_id,
            updated_at=day and f"2026-01-{day:02d}T00:00:00Z",
            total=total,
        )
        for resource_type, record_id, day, total in records
    ]
    return make_df(spark, RESOURCE_ENVELOPE, rows)


def test_landing_is_idempotent_and_partitioned_by_load_date(spark, tmp_path, messy_dir):
    source_df = read_raw(spark, messy_dir, "pco_activity")
    store_path = str(tmp_path / "store")
    write_json_lines(source_df.filter("generation < 2"), f"{tmp_path}/early")
    write_json_lines(source_df, f"{tmp_path}/all")
    for input_dir in ("early", "all", "all"):
        landed_df = land_files(spark, f"{tmp_path}/{input_dir}", store_path)
    assert collect_multiset(landed_df, *source_df.columns) == collect_multiset(
        source_df
    )
    assert any("/load_date=2026-01-20/" in file for file in landed_df.inputFiles())


def test_records_without_load_metadata_require_sync_run(spark, tmp_path):
    record = {"id": "1", "type": "Campus", "attributes": {"name": "x"}}
    (tmp_path / "lines.json").write_text(json.dumps(record))
    input_path = f"{tmp_path}/lines.json"
    store_path = f"{tmp_path}/store"
    with pytest.raises(Exception, match="no extracted_at"):
        land_files(spark, input_path, store_path)
    for generation in (1, 1, 2):
        landed_df = land_files(
            spark, input_path, store_path, SyncRun(generation, utc("2026-01-01T23:00"))
        )
    load_date = date(2026, 1, 1)
    assert collect_multiset(landed_df, "generation", "load_date") == {
        (1, load_date): 1,
        (2, load_date): 1,
    }
    assert json.loads(landed_df.first()["attributes"]) == {"name": "x"}


def test_sync_loads_only_records_at_or_after_per_type_cursor(spark, tmp_path):
    sync_resources(
        make_versions_df(spark, ("A", 1, 5, 0), ("A", 2, None, 0)), str(tmp_path)
    )
    second_batch_df = make_versions_df(
        spark,
        ("A", 1, 6, 0),
        ("A", 3, 5, 0),
        ("A", 4, 4, 0),
        ("A", 5, None, 0),
        ("B", 6, 1, 0),
    )
    for _ in range(2):
        target_df = sync_resources(second_batch_df, str(tmp_path))
        update_days = {
            key: ts and ts.day
            for key, ts in collect_by_key(target_df, "id", "updated_at").items()
        }
        assert update_days == {"1": 6, "2": None, "3": 5, "6": 1}


def test_reconcile_idempotently_backfills_records_skipped_by_cursor(spark, tmp_path):
    initial_df = make_versions_df(spark, ("A", 1, 9, 0), ("A", 2, 3, 0))
    late_df = make_versions_df(spark, ("A", 1, 8, 0), ("A", 2, 4, 0), ("A", 3, None, 0))
    for batch_df in (initial_df, late_df):
        assert sync_resources(batch_df, str(tmp_path)).count() == 2
    for expected in ({"2": "stale", "3": "missing"}, {}):
        assert (
            collect_by_key(
                reconcile_sync(initial_df.union(late_df), str(tmp_path)),
                "id",
                "problem",
            )
            == expected
        )
    repaired = collect_by_key(
        Ledger.open(spark, str(tmp_path)).read(), "id", "updated_at"
    )
    assert repaired == {"1": utc("2026-01-09"), "2": utc("2026-01-04"), "3": None}


def test_lookup_refresh_drops_missing_records_only_for_refreshed_types(spark, tmp_path):
    first_batch = [
        make_resource_row("Campus", 1),
        make_resource_row("Campus", 2),
        make_resource_row("../Odd Type", 1),
    ]
    before = refresh_lookups(
        make_df(spark, RESOURCE_ENVELOPE, first_batch), str(tmp_path)
    )
    second_batch = [
        make_resource_row("Campus", 3, generation=2),
        make_resource_row("Campus", 2, generation=3),
    ]
    after = refresh_lookups(
        make_df(spark, RESOURCE_ENVELOPE, second_batch), str(tmp_path)
    )
    assert {name: collect_rows(df, "id") for name, df in after.items()} == {
        "Campus": [("2",)]
    }
    stored_dfs = [
        Table(spark, str(folder)).read() for folder in sorted(tmp_path.iterdir())
    ]
    assert [collect_multiset(df) for df in stored_dfs] == [
        collect_multiset(before["../Odd Type"]),
        collect_multiset(after["Campus"]),
    ]


def test_exports_round_trip_and_reload_idempotently(spark, tmp_path, messy_dir):
    for feed, export in EXPORTS.items():
        write = write_csv if feed == "users" else write_json_lines
        write(
            export.deliveries(read_raw(spark, messy_dir, export.table)),
            f"{tmp_path}/in/{feed}",
        )
    for input_dir in ("in", "in", "nothing-new"):
        tables = load_exports(spark, f"{tmp_path}/{input_dir}", f"{tmp_path}/tables")
    for feed, export in EXPORTS.items():
        expected_df = export.stage(read_raw(spark, messy_dir, export.table))
        assert collect_multiset(export.stage(tables[feed])) == collect_multiset(
            expected_df
        )
        assert tables[feed].count() == expected_df.count()


def test_tab_columns_are_read_by_position_regardless_of_header(spark, tmp_path):
    for tab in SHEET_TABLES:
        (tmp_path / tab).mkdir()
    (tmp_path / "sheet_roster/a.csv").write_text(
        'Group,Who\r\nV1,35.0\r\n , \r\n"a\nb"\r\n'
    )
    profile_df = profile_tabs(load_tabs(spark, str(tmp_path))).filter(
        "filled_cells > 0"
    )
    cells = collect_rows(spark.table("sheet_roster"), "village_id", "person_local_id")
    assert cells == [("V1", "35.0"), (" ", " "), ("a\nb", None)]
    assert collect_rows(profile_df) == [
        ("sheet_roster", "village_id", 1, 2, 2, 5),
        ("sheet_roster", "person_local_id", 2, 2, 1, 4),
    ]


def test_headcount_upsert_ignores_stale_updates_and_is_idempotent(spark, tmp_path):
    first_batch = [("Headcount", record_id, 5, 10) for record_id in (1, 2, 3)]
    merge_headcounts(make_versions_df(spark, *first_batch), str(tmp_path), "monday")
    newer = ("Headcount", 1, 6, 11)
    older = ("Headcount", 2, 4, 12)
    late = ("Headcount", 4, 1, 14)
    second_batch_df = make_versions_df(spark, newer, older, first_batch[2], late)
    for _ in range(2):
        fact_df = merge_headcounts(second_batch_df, str(tmp_path), "tuesday")
        assert collect_by_key(fact_df, "pco_headcount_id", "total", "merge_action") == {
            "1": (11, "updated"),
            "2": (10, "unchanged"),
            "3": (10, "unchanged"),
            "4": (14, "inserted"),
        }


def test_late_form_restates_indirectly_affected_gatherings(
    spark, tmp_path, monkeypatch
):
    tables = make_single_village_tables()
    late_submission = {
        "submission_id": "late",
        "village_id": "V2",
        "gathering_date": "2026-09-09",
    }
    tables["sheet_submissions"].append(late_submission | {"status": "processed"})
    tables["sheet_attendance_log"].append(
        late_submission | {"person_local_id": "g", "attended_flag": "1"}
    )
    warehouse = Warehouse(spark, write_tables(tmp_path / "raw", **tables))
    roster_dfs = warehouse.together("kept_roster", "roster_corrections")
    store = GatheringStore(spark, str(tmp_path / "store"), *roster_dfs)

    def apply_batch(batch_id: str):
        forms_df = warehouse.form_keys.filter(
            (col("submission_id") == "late") == (batch_id == "late")
        )
        return store.apply(forms_df, warehouse.stage_attendance_log, batch_id)

    def fail_write(*_, **kwargs) -> None:
        raise InterruptedError

    apply_batch("early")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.counts, "add", fail_write)
        apply_batch("late")
    for _ in range(2):
        assert (
            collect_rows(apply_batch("late").orderBy("village_id", "gathering_date"))
            == EXPECTED_AFTER_LATE_SUBMISSION
        )


def test_incremental_refresh_recovers_from_failure_before_each_write(
    spark, tmp_path, monkeypatch
):
    tables = make_single_village_tables()
    for form in tables["sheet_submissions"]:
        form["submitted_at"] = "2026-02-01"
    late_submission = {
        "submission_id": "late",
        "village_id": "V2",
        "gathering_date": "2026-09-09",
    }
    tables["sheet_submissions"].append(late_submission | {"status": "processed"})
    tables["sheet_attendance_log"].append(
        late_submission | {"person_local_id": "g", "attended_flag": "1"}
    )
    data_dir = write_tables(tmp_path / "raw", **tables)
    output_dir = tmp_path / "output"
    original_create_text = Folder.create_text
    failed_writes = set()

    def fail_each_write_once(folder: Folder, name: str, text: str) -> None:
        is_late_batch = Table(spark, f"{output_dir}/incremental/gatherings").exists()
        columns = frozenset(
            field["name"] for field in json.loads(text)["schema"]["fields"]
        )
        if (is_late_batch, columns) not in failed_writes:
            failed_writes.add((is_late_batch, columns))
            raise InterruptedError
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", fail_each_write_once)
    # Share one warehouse across attempts to avoid restaging the same forms and roster.
    monkeypatch.setattr("belfry.loading.queries.Warehouse", cache(Warehouse))
    for _ in range(6):
        with pytest.raises(InterruptedError):
            incremental_gathering_refresh(spark, data_dir, str(output_dir))
    for _ in range(2):
        counts_df = incremental_gathering_refresh(spark, data_dir, str(output_dir))
        assert sorted(collect_rows(counts_df)) == EXPECTED_AFTER_LATE_SUBMISSION


def test_roster_history_is_retained_after_updates_and_empty_snapshot(spark, tmp_path):
    first_date, second_date, third_date = (date(2026, month, 1) for month in (1, 4, 8))

    def merge_snapshot(snapshot_date: date, *rows: tuple):
        schema = "person_local_id string, village_id string, retired_date date, superseded_by string"
        history_df = ROSTER_HISTORY.merge(
            make_df(spark, schema, list(rows)), snapshot_date, str(tmp_path)
        )
        return sorted(
            collect_rows(
                history_df, "person_local_id", "valid_from", "valid_to", "closed_by"
            )
        )

    merge_snapshot(first_date, ("a", "V1", None, None), ("b", "V1", None, None))
    updated_rows = [("a", "V1", None, None), ("b", "V1", None, "a")]
    assert merge_snapshot(second_date, *updated_rows) == merge_snapshot(
        second_date, *updated_rows
    )
    assert merge_snapshot(third_date) == [
        ("a", first_date, third_date, "removed"),
        ("b", first_date, second_date, "changed"),
        ("b", second_date, third_date, "removed"),
    ]
    with pytest.raises(ValueError, match="2026-08-01"):
        merge_snapshot(second_date, *updated_rows)


def test_form_history_retains_previous_version_after_status_change(spark, tmp_path):
    forms_df = Warehouse(
        spark, write_tables(tmp_path / "raw", **make_single_village_tables())
    ).kept_forms
    path = str(tmp_path / "history")
    FORM_HISTORY.merge(forms_df, date(2026, 9, 23), path)
    processed_df = forms_df.withColumn("status", lit("processed"))
    history_df = FORM_HISTORY.merge(processed_df, date(2026, 9, 24), path)
    assert history_df.count() == 7
    closed_df = history_df.filter("closed_by = 'changed'")
    assert collect_rows(closed_df, "submission_id", "status") == [("s6", "pending")]
