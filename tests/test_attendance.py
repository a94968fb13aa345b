"""Absences and statuses derived from a presence-only log match a hand-computed village example."""

from datetime import date

import pytest

from belfry import Settings, Warehouse
from belfry.models.engagement import member_engagement
from belfry.reports.villages import find_drifting_members
from tests.examples import (
    SEPTEMBER_SETTINGS,
    make_attendance_rows,
    make_single_village_tables,
)
from tests.support import collect_multiset, collect_by_key, collect_rows, write_tables


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    data_dir = write_tables(
        tmp_path_factory.mktemp("raw"), **make_single_village_tables()
    )
    return Warehouse(spark, data_dir, SEPTEMBER_SETTINGS)


def september(day: int) -> date:
    return date(2026, 9, day)


def test_superseded_roster_entries_resolve_to_current_entry(warehouse):
    superseded_df = warehouse.resolve_roster_chains.filter("not is_current")
    resolved = collect_by_key(
        superseded_df, "person_local_id", "current_person_local_id", "supersede_hops"
    )
    assert resolved == {"a": ("c", 2), "b": ("c", 1)}


def test_membership_windows_extend_to_cover_all_attendance(warehouse):
    date_columns = ("membership_start_date", "membership_end_date")
    assert collect_by_key(
        warehouse.membership_windows, "person_local_id", *date_columns
    ) == {
        "c": (september(1), None),
        "d": (september(1), None),
        "e": (september(10), None),
        "f": (september(1), september(8)),
        "g": (september(25), None),
    }


def test_aggregates_submissions_per_gathering_including_zero_attendance(warehouse):
    assert collect_rows(
        warehouse.mart_village_attendance.orderBy("gathering_date"),
        "submission_count",
        "attendee_count",
        "eligible_member_count",
        "attendee_count_change",
        "attendee_count_4_gathering_avg",
    ) == [
        (2, 3, 3, None, 3.0),
        (1, 2, 3, -1, 2.5),
        (1, 0, 3, -2, 1.7),
        (1, 1, 3, 1, 1.5),
    ]


def test_attendance_fact_includes_absences(warehouse):
    assert collect_multiset(warehouse.fact_village_attendance, "attended_flag") == {
        (True,): 6,
        (False,): 6,
    }


def test_assigns_each_engagement_status(warehouse):
    assert collect_by_key(
        warehouse.mart_member_engagement,
        "person_local_id",
        "gatherings_eligible",
        "gatherings_attended",
        "consecutive_misses",
        "attendance_rate_last_28_days",
        "engagement_status",
    ) == {
        "c": (4, 3, 0, 2 / 3, "engaged"),
        "d": (4, 1, 3, 0.0, "drifting"),
        "e": (2, 0, 2, 0.0, "watch"),
        "f": (2, 2, 0, 1.0, "retired"),
        "g": (0, 0, 0, None, "no_data"),
    }


def test_drifting_report_applies_thresholds_and_sorts_by_severity(warehouse):
    strict_settings = Settings(
        as_of=SEPTEMBER_SETTINGS.as_of, watch_misses=1, drifting_misses=2
    )
    engagement_df = member_engagement(
        warehouse.roll_call, warehouse.membership_windows, strict_settings
    )
    report_df = find_drifting_members(
        engagement_df, warehouse.kept_roster, warehouse.villages_with_church
    )
    drifting_members = collect_rows(
        report_df, "person_local_id", "days_since_last_attended"
    )
    assert drifting_members == [("d", 29), ("e", None)]


def test_rejects_watch_threshold_above_drifting_threshold():
    with pytest.raises(ValueError, match="watch_misses"):
        Settings(watch_misses=4, drifting_misses=3)


def test_school_year_starts_on_third_monday_of_august():
    assert Settings(as_of=date(2026, 8, 16)).school_year_start == date(2025, 8, 18)
    assert Settings(as_of=date(2026, 8, 17)).school_year_start == date(2026, 8, 17)


def test_links_members_to_people_by_name_and_campus(warehouse):
    linked_df = warehouse.roster_links.filter("pco_person_id is not null")
    links = collect_by_key(
        linked_df, "person_local_id", "pco_person_id", "pco_match_confidence"
    )
    assert links == {"c": ("1", "exact"), "d": ("3", "likely")}


def test_engagement_is_unaffected_by_duplicates_row_order_and_resubmissions(
    spark, tmp_path, warehouse
):
    tables = {
        name: rows[::-1] * 2 for name, rows in make_single_village_tables().items()
    }
    tables["sheet_submissions"].append(
        tables["sheet_submissions"][-1] | {"submission_id": "s7"}
    )
    tables["sheet_attendance_log"] += make_attendance_rows({"s7": "c"})
    rebuilt_warehouse = Warehouse(
        spark, write_tables(tmp_path, **tables), SEPTEMBER_SETTINGS
    )
    assert collect_multiset(
        rebuilt_warehouse.mart_member_engagement
    ) == collect_multiset(warehouse.mart_member_engagement)
