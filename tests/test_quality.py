"""Tests for data quality checks and monitors, each using an injected fault."""

from datetime import date

from belfry.quality import queries
from tests.examples import make_single_village_tables
from tests.support import (
    collect_by_key,
    make_loaded_row,
    make_resource_row,
    collect_rows,
    make_sheet_rows,
    write_tables,
)


def test_campus_check_flags_misspelled_church_unless_closed(spark, tmp_path):
    tables = make_single_village_tables()
    tables["sheet_churches"] += make_sheet_rows(
        "church_code church_name status",
        ("X", "Nroth", " Not_Built"),
        ("Y", "Nroth", "closed"),
    )
    tables["sheet_villages"] += make_sheet_rows(
        "village_id church_code", ("V8", "X"), ("V9", "Y")
    )
    violations_df = queries.check_campus_resolved(
        spark, write_tables(tmp_path, **tables)
    )
    assert collect_rows(violations_df) == [("V8", "X", "Nroth", "not_built")]


def test_broken_correction_chains_report_id_to_repair(spark, tmp_path):
    edges = ["ab", "b?", "cd", "de", "ed", "ff", "gh", "h"]
    roster = make_sheet_rows("person_local_id superseded_by", *map(tuple, edges))
    broken_chains_df = queries.broken_correction_chains(
        spark, write_tables(tmp_path, sheet_roster=roster)
    )
    assert collect_by_key(
        broken_chains_df, "person_local_id", "reason", "culprit_id"
    ) == {
        "a": ("dangling", "?"),
        "b": ("dangling", "?"),
        "c": ("into_cycle", "d"),
        "d": ("in_cycle", "d"),
        "e": ("in_cycle", "d"),
        "f": ("in_cycle", "f"),
    }


def test_load_volume_monitor_flags_outage_and_catch_up_spike(spark, tmp_path):
    rows_per_day = [50, 4, 4, 4, 4, 4, 4, 0, 9, 8, 2]
    check_ins = [
        make_resource_row("CheckIn", record_id, extracted_at=f"2026-01-{day:02d}T23:59")
        for day, row_count in enumerate(rows_per_day, start=1)
        for record_id in range(row_count)
    ]
    daily_volume_df = queries.load_volume_anomalies(
        spark, write_tables(tmp_path, pco_activity=check_ins)
    )
    anomalies = collect_by_key(
        daily_volume_df.dropna(subset="anomaly"), "load_date", "baseline", "anomaly"
    )
    assert anomalies == {date(2026, 1, 8): (4, "drop"), date(2026, 1, 9): (4, "spike")}


def test_stream_is_stale_when_at_least_24_hours_old_at_build_time(spark, tmp_path):
    last_loads = {
        "a": "2026-03-31T13:00:00",
        "b": "2026-03-31T13:00:01",
        "c": "2026-04-01T13:01",
    }
    catalog = [
        make_loaded_row(loaded_at, id=1, feed=feed)
        for feed, loaded_at in last_loads.items()
    ]
    freshness_df = queries.source_counts_and_freshness(
        spark, write_tables(tmp_path, es_catalog=catalog)
    )
    freshness_by_stream = collect_by_key(
        freshness_df, "stream_name", "age_hours", "is_stale"
    )
    assert freshness_by_stream == {"a": (24, True), "b": (23, False), "c": (-1, False)}
