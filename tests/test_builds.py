"""Tests for full and selective builds, run reports, and the CLI."""

from datetime import date

import pytest

from belfry import Table, Warehouse, publish_tables
from belfry.cli import EXIT_TESTS_FAILED, main
from belfry.loading.exports import CSV_FEEDS
from belfry.models.queries import mart_attendance_trends, person_monthly_snapshot
from belfry.plans.queries import run_report, village_attendance_build
from belfry.plans.warehouse import TABLES, get_stored_tables
from belfry.quality.queries import column_test_suite, warehouse_test_suite
from belfry.sources.files import write_csv, write_json_lines
from belfry.sources.raw import read_raw
from belfry.sources.schemas import SHEET_TABLES
from belfry.staging.engagement_system import EXPORTS
from tests.examples import (
    SEPTEMBER_SETTINGS,
    make_attendance_rows,
    make_single_village_tables,
    make_user,
)
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_loaded_row,
    make_resource_row,
    collect_rows,
    write_tables,
)


def test_cli_builds_queryable_warehouse_from_valid_files(spark, tmp_path, capsys):
    raw_dir = write_tables(
        tmp_path / "raw",
        **make_single_village_tables(),
        es_users=[make_user(5, "Flo Elm")],
    )
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "warehouse")
    resources_df = read_raw(spark, raw_dir, "pco_people").union(
        read_raw(spark, raw_dir, "pco_lookups")
    )
    write_json_lines(resources_df, f"{inbox}/resources")
    for table in SHEET_TABLES:
        write_csv(read_raw(spark, raw_dir, table), f"{inbox}/sheets/{table}")
    for feed, export in EXPORTS.items():
        write = write_csv if feed in CSV_FEEDS else write_json_lines
        write(
            export.deliveries(read_raw(spark, raw_dir, export.table)),
            f"{inbox}/exports/{feed}",
        )

    assert (
        main(
            [
                "build",
                "--inbox",
                str(inbox),
                "--output",
                output_dir,
                "--as-of",
                "2026-09-30",
            ]
        )
        == 0
    )
    report_df = run_report(spark, output_dir).read()
    assert collect_multiset(report_df, "passed", "run_status") == {
        (True, "success"): 65
    }
    assert get_stored_tables(spark, output_dir).keys() == TABLES.keys()
    persons_df = get_stored_tables(spark, output_dir)["dim_person"].read()
    assert collect_multiset(persons_df, "primary_source") == {
        ("pco",): 3,
        ("es_only",): 1,
    }

    capsys.readouterr()
    query = "select display_name from mart_member_engagement where days_since_last_attended = 29"
    assert main(["sql", query, "--warehouse", output_dir]) == 0
    assert "DI de la Oak" in capsys.readouterr().out


def test_quality_checks_run_against_stored_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", **make_single_village_tables())
    output_dir = str(tmp_path / "warehouse")
    attendance_df = (
        Warehouse(spark, data_dir, output_dir=output_dir)
        .build()
        .fact_village_attendance
    )
    assert all("/month=2026-09-01/" in file for file in attendance_df.inputFiles())
    TABLES["fact_village_attendance"].table(spark, output_dir).append(
        attendance_df.limit(1)
    )
    failed_df = warehouse_test_suite(spark, data_dir, output_dir).filter("not passed")
    assert collect_by_key(failed_df, "subject", "failures") == {
        "fact_village_attendance": 1,
        "check_attendance_grain": 1,
    }


def test_failed_checks_set_error_status_without_blocking_build(spark, tmp_path, capsys):
    tables = make_single_village_tables()
    tables["sheet_attendance_log"] += make_attendance_rows({"s1": "zz"})
    output_dir = str(tmp_path / "warehouse")
    data_dir = write_tables(tmp_path / "raw", **tables)
    assert (
        main(["build", "--data", data_dir, "--output", output_dir]) == EXIT_TESTS_FAILED
    )

    report_df = run_report(spark, output_dir).read()
    assert collect_multiset(report_df, "run_status") == {("error",): 65}
    assert collect_by_key(report_df.filter("not passed"), "subject", "failures") == {
        "attendance_log.person_local_id": 2,
        "fact_village_attendance.person_local_id": 1,
        "check_attendance_in_window": 1,
        "check_log_grain": 1,
        "check_rate_bounds": 1,
    }
    assert "FAILED assertion on check_log_grain: 1" in capsys.readouterr().out
    assert get_stored_tables(spark, output_dir).keys() == TABLES.keys()


def test_failed_selective_build_restarts_without_modifying_other_tables(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "raw", **make_single_village_tables())
    output_dir = str(tmp_path / "warehouse")
    Warehouse(spark, data_dir, output_dir=output_dir).build("dim_campus")
    campus_files = TABLES["dim_campus"].table(spark, output_dir).read().inputFiles()

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            TABLES["membership_windows"],
            "model",
            lambda entries, _: entries.filter("raise_error('stopped') is null"),
        )
        village_attendance_build(spark, data_dir, output_dir, SEPTEMBER_SETTINGS)
    assert "membership_windows" not in get_stored_tables(spark, output_dir)

    totals_df = village_attendance_build(
        spark, data_dir, output_dir, SEPTEMBER_SETTINGS
    )
    assert collect_rows(totals_df) == [("N", 4, 1, 6, 12, 5, 1)]
    assert TABLES["resolve_roster_chains"].table(spark, output_dir).read().count() == 7
    assert (
        TABLES["dim_campus"].table(spark, output_dir).read().inputFiles()
        == campus_files
    )
    assert not {"dim_person", "fact_village_submission"} & set(
        get_stored_tables(spark, output_dir)
    )
    assert Table(spark, f"{output_dir}/quality/check_rate_bounds").read().count() == 0


def test_selective_build_output_is_validated_and_queryable_by_name(
    spark, tmp_path, capsys
):
    data_dir = write_tables(tmp_path / "raw", sheet_villages=[{"village_id": "V9"}])
    output_dir = str(tmp_path / "warehouse")
    exit_code = main(
        ["build", "--data", data_dir, "--output", output_dir, "--only", "dim_village"]
    )
    assert exit_code == EXIT_TESTS_FAILED
    assert capsys.readouterr().out == "FAILED not_null on dim_village.church_code: 1\n"
    session = spark.newSession()
    assert publish_tables(session, output_dir) == ["dim_village"]
    assert collect_rows(session.sql("select village_id from dim_village")) == [("V9",)]


def test_village_mart_builds_without_people_or_member_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", **make_single_village_tables())
    output_dir = str(tmp_path / "warehouse")
    raw_tables = {
        table: read_raw(spark, data_dir, table)
        for table in [*SHEET_TABLES, "pco_lookups"]
    }
    totals_df = village_attendance_build(
        spark, raw_tables, output_dir, SEPTEMBER_SETTINGS, ["mart_village_attendance"]
    )
    assert collect_rows(totals_df) == [("N", 4, 1, 6, 12)]
    assert set(get_stored_tables(spark, output_dir)) == {
        "dim_village",
        "resolve_roster_chains",
        "resolve_attendance",
        "membership_windows",
        "fact_village_gathering",
        "mart_village_attendance",
    }
    assertions_df = Table(spark, f"{output_dir}/quality/attendance_assertions").read()
    assert collect_multiset(assertions_df, "passed") == {(True,): 5}


def test_single_mart_build_overwrites_mart_and_writes_no_other_tables(spark, tmp_path):
    output_dir = str(tmp_path / "warehouse")
    for headcount_id, total in enumerate([0, 10, 20]):
        headcount = make_resource_row(
            "Headcount", headcount_id, total=total, created_at="2026-01-04T10:00:00Z"
        )
        data_dir = write_tables(tmp_path / "raw", pco_activity=[headcount])
        trends_df = mart_attendance_trends(spark, data_dir, output_dir)
    assert collect_rows(trends_df) == [(date(2025, 12, 29), 30, 15.0, 2, *[None] * 5)]
    assert list(get_stored_tables(spark, output_dir)) == ["mart_attendance_trends"]


def test_monthly_snapshot_is_partitioned_by_month(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", **make_single_village_tables())
    snapshot_df = person_monthly_snapshot(
        spark, data_dir, str(tmp_path), SEPTEMBER_SETTINGS
    )
    assert collect_by_key(snapshot_df, "pco_person_id", "village_attendance_30d") == {
        "1": 3,
        "2": 0,
        "3": 1,
    }
    assert all("/month_end=2026-09-30/" in file for file in snapshot_df.inputFiles())


def test_unknown_table_raises_before_build_starts(spark, tmp_path):
    with pytest.raises(ValueError, match="mart_of_nothing"):
        Warehouse(spark, {}, output_dir=str(tmp_path)).build(
            "dim_campus", "mart_of_nothing"
        )
    assert not list(tmp_path.iterdir())


def test_uniqueness_checks_fail_for_campus_with_two_locations(spark, tmp_path):
    locations = [make_loaded_row(id=location_id, name=" North") for location_id in "12"]
    data_dir = write_tables(
        tmp_path, **make_single_village_tables(), es_locations=locations
    )
    results_df = column_test_suite(spark, data_dir)
    assert results_df.count() == 71
    assert sorted(collect_rows(results_df.filter("not passed"))) == [
        ("dim_campus", "pco_campus_id", "unique", 1, False),
        ("mart_campus_summary", "pco_campus_id", "unique", 1, False),
    ]


def test_cli_runs_single_job_with_settings_and_saves_result(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "raw", **make_single_village_tables())
    output_dir = str(tmp_path / "quiet")
    settings_args = ["--as-of", "2026-09-30", "--quiet-days", "7"]
    assert (
        main(
            [
                "run",
                "quiet_villages",
                "--data",
                data_dir,
                "--save",
                output_dir,
                *settings_args,
            ]
        )
        == 0
    )
    inactive_df = Table(spark, output_dir).read()
    assert collect_rows(
        inactive_df, "village_id", "days_since_village_last_gathering"
    ) == [("V1", 8)]
    assert main(["list"]) == 0
    assert "quiet_villages" in capsys.readouterr().out
