"""Check jobs against hand-computed results on synthetic rows with ties, nulls and boundaries."""

from datetime import date

import pytest

from belfry import Settings, Warehouse
from belfry.jobs import JOBS
from belfry.models.gatherings import with_attendee_count
from belfry.reports import identity, villages
from belfry.reports.journeys import build_journey_funnel
from belfry.reports.scorecard import build_church_health_scorecard
from tests.examples import (
    email,
    make_attendance_rows,
    make_person,
    make_identity_match_tables,
    make_user,
)
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_df,
    make_loaded_row,
    make_resource_row,
    collect_rows,
    make_sheet_rows,
    utc,
    write_tables,
)

MARCH_2, MARCH_9, MARCH_16, MARCH_23 = (date(2026, 3, day) for day in (2, 9, 16, 23))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job by name on the given raw tables."""
    return lambda job, **tables: JOBS[job](
        spark, write_tables(tmp_path / job, **tables)
    )


@pytest.fixture(scope="module")
def march(spark, tmp_path_factory) -> Warehouse:
    """A warehouse with members `a` and `b` in village V1 and member `c` in V2.

    `b` misses two gatherings, visits V2, then misses another. V2 meets on a Sunday and,
    like V1, on 16 March. V3 never meets, and V9 is not registered.
    """
    forms = make_sheet_rows(
        "submission_id village_id church_code gathering_date submitted_at",
        ("s1", "V1", "N", "2026-03-02", "2026-03-03"),
        ("s2", "V1", "N", "2026-03-02", "2026-03-03"),
        ("s3", "V1", "N", "2026-03-02"),
        ("s4", "V1", "N", "2026-03-09"),
        ("s5", "V1", "N", "2026-03-16"),
        ("s6", "V1", "N", "2026-03-23"),
        ("t1", "V2", None, "2026-03-08"),
        ("t2", "V2", None, "2026-03-16"),
        ("u1", "V9", None, "2026-02-24"),
    )
    roster = make_sheet_rows(
        "person_local_id village_id display_name completeness",
        ("a", "V1", "Al Ash", "full"),
        ("b", "V1", "Bo Reed", "full"),
        ("c", "V2", "Cy", "partial"),
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("march"),
        pco_lookups=[make_resource_row("Campus", 1, name="North")],
        pco_people=[
            make_person(1, "Al Ash", "1"),
            make_person(2, "Bo Reed"),
            make_person(3, "Bo Reed"),
        ],
        sheet_churches=make_sheet_rows("church_code church_name", ("N", "North")),
        sheet_villages=make_sheet_rows(
            "village_id church_code", ("V1", "N"), ("V2",), ("V3", "N")
        ),
        sheet_roster=[entry | {"first_seen_at": "2026-03-02"} for entry in roster],
        sheet_submissions=[form | {"status": "processed"} for form in forms],
        sheet_attendance_log=make_attendance_rows(
            {"s1": "a", "s3": "a", "s4": "a", "s6": "a", "t2": "bc"}
        ),
    )
    return Warehouse(spark, data_dir)


def test_attendance_rates_by_level_are_ratios_of_counts(march):
    assert set(
        collect_rows(
            villages.compute_attendance_rate_by_level(march.roll_call, march.turnout)
        )
    ) == {
        ("network", None, None, 6, 3, 11, 5, 5 / 11),
        ("church", "N", None, 4, 2, 8, 3, 3 / 8),
        ("church", None, None, 2, 2, 3, 2, 2 / 3),
        ("village", "N", "V1", 4, 2, 8, 3, 3 / 8),
        ("village", None, "V2", 2, 2, 3, 2, 2 / 3),
    }


def test_weekly_church_rates_are_sorted_by_church_and_week(march):
    assert collect_rows(
        villages.compute_weekly_church_rate(march.roll_call, march.villages_with_church)
    ) == [
        (None, MARCH_2, 0, 1, 0.0),
        (None, MARCH_16, 2, 2, 1.0),
        ("North", MARCH_2, 1, 2, 0.5),
        ("North", MARCH_9, 1, 2, 0.5),
        ("North", MARCH_16, 0, 2, 0.0),
        ("North", MARCH_23, 1, 2, 0.5),
    ]


def test_weekly_campus_trend_is_sorted_by_campus_and_week(march):
    assert collect_rows(
        villages.compute_weekly_campus_trend(march.fact_village_gathering)
    ) == [
        (None, date(2026, 2, 23), 1, 0, None),
        (None, MARCH_2, 1, 0, 0.0),
        (None, MARCH_16, 1, 2, 2.0),
        ("North", MARCH_2, 1, 1, 0.5),
        ("North", MARCH_9, 1, 1, 0.5),
        ("North", MARCH_16, 1, 0, 0.0),
        ("North", MARCH_23, 1, 1, 0.5),
    ]


def test_calendar_counts_consecutive_inactive_weeks_within_date_range(march):
    gatherings = with_attendee_count(march.held_gatherings, march.presence)
    calendar = villages.build_village_week_calendar(
        march.kept_villages, gatherings, MARCH_9, date(2026, 4, 1)
    )
    weeks = collect_rows(
        calendar, "village_id", "iso_week", "gatherings", "attendees", "silent_weeks"
    )
    assert sorted(weeks) == [
        *[
            ("V1", 11, 1, 1, 0),
            ("V1", 12, 1, 0, 0),
            ("V1", 13, 1, 1, 0),
            ("V1", 14, 0, 0, 1),
        ],
        *[
            ("V2", 11, 0, 0, 1),
            ("V2", 12, 1, 2, 0),
            ("V2", 13, 0, 0, 1),
            ("V2", 14, 0, 0, 2),
        ],
        *[
            ("V3", 11, 0, 0, 1),
            ("V3", 12, 0, 0, 2),
            ("V3", 13, 0, 0, 3),
            ("V3", 14, 0, 0, 4),
        ],
    ]


def test_latest_submission_is_selected_by_timestamp_then_id(march):
    effect = villages.compute_resubmission_effect(march.form_keys, march.logged_people)
    assert collect_rows(effect) == [("V1", MARCH_2, 3, "s2", 1, 0, 1)]


def test_attending_another_village_resets_miss_streak(march):
    current_streaks = collect_by_key(
        march.member_engagement, "person_local_id", "consecutive_misses"
    )
    assert current_streaks == {"a": 0, "b": 1, "c": 0}
    outcomes = villages.compute_miss_streak_outcomes(march.roll_call)
    assert collect_rows(outcomes) == [(1, 4, 3, 0.75), (2, 1, 1, 1)]


def test_inactive_villages_use_inclusive_threshold_and_sort_longest_inactive_first(
    march,
):
    settings = Settings(as_of=date(2026, 4, 6))
    inactive = villages.quiet_villages(
        march.valid_forms, march.villages_with_church, settings
    )
    assert [(row[0], row[-1]) for row in collect_rows(inactive)] == [
        ("V9", 41),
        ("V2", 21),
    ]


def test_roster_link_coverage(march):
    inputs = march.together("resolve_roster_chains", "roster_links", "dim_village")
    coverage = set(collect_rows(identity.compute_roster_link_coverage(*inputs)))
    assert coverage == {("N", 2, 2, 1, 1, 0.5), (None, 1, 0, 0, 0, 0.0)}


def test_scorecard_computes_growth_and_includes_churches_without_villages(spark, march):
    schema = "church_code string, church_name string, pco_campus_id string"
    churches = make_df(spark, schema, [("N", "North", "9"), ("E", "Empty", "1")])
    inputs = march.together("dim_village", "turnout", "dim_person", "fact_check_ins")
    # The 12-week lookback window for this date starts on 23 March.
    scorecard = build_church_health_scorecard(churches, *inputs, date(2026, 6, 15))
    measures = "villages", "attendees", "attendance_growth", "active_people"
    expected = {"N": (2, 1, -0.5, None), "E": (0, 0, None, 0)}
    assert collect_by_key(scorecard, "church_code", *measures) == expected


def test_funnel_uses_lower_median(spark):
    schema = (
        "pco_campus_id string, stage_number long, stage string, is_furthest_stage boolean,"
        " days_from_previous_stage long"
    )
    journeys = make_df(
        spark, schema, [(None, 2, "village", False, n) for n in (9, None, -2, 4, 100)]
    )
    assert collect_rows(
        build_journey_funnel(journeys), "people", "median_days_to_reach"
    ) == [(5, 4)]


def test_custom_fields_keep_lexicographic_max(run):
    slugs = {1: "baptized", 2: "major", 3: "major", 4: "Major"}
    values = [
        ("1", 1, ""),
        ("1", 2, "Zoo"),
        ("1", 3, "art"),
        ("1", 2, None),
        ("2", 4, "x"),
    ]
    values += [(None, 2, "law"), ("3", 9, "x")]
    fields = run(
        "person_custom_fields",
        pco_lookups=[
            make_resource_row("FieldDefinition", n, slug=slug)
            for n, slug in slugs.items()
        ],
        pco_people=[
            make_resource_row(
                "FieldDatum",
                n,
                {"customizable": person_id, "field_definition": field_id},
                value=value,
            )
            for n, (person_id, field_id, value) in enumerate(values)
        ],
    )
    expected = {"1": ("", "art"), "2": (None, None), None: (None, "law")}
    assert collect_by_key(fields, "pco_person_id", "is_baptized", "major") == expected


def test_primary_contacts_are_selected_by_timestamp_then_string_id(run):
    def make_contact(contact_type: str, contact_id: int, day: int | None, **attributes):
        updated_at = day and f"2026-01-0{day}T00:00:00Z"
        attributes = {"primary": True, "updated_at": updated_at, **attributes}
        return make_resource_row(
            contact_type, contact_id, {"person": "1"}, **attributes
        )

    contacts = [
        make_contact("Email", 9, 1, address="nine", blocked=False),
        make_contact("Email", 10, 1, address="ten", blocked=False),
        make_contact("Email", 11, 2, address="maybe blocked"),
        make_contact("PhoneNumber", 1, 1, number="dated"),
        make_contact("PhoneNumber", 2, None, number="undated", carrier="x"),
        make_contact("Address", 1, 1, city="Elsewhere", primary=False),
    ]
    primary_contacts = run("primary_contacts", pco_people=contacts)
    assert collect_rows(primary_contacts) == [("1", "nine", "dated", *[None] * 6)]


def test_campus_group_counts_match_exact_site_ids(run):
    sites = ["12,12", "5, 12 ", "112", None]
    summary = run(
        "mart_campus_summary",
        pco_lookups=[
            make_resource_row("Campus", 1, name="North"),
            make_resource_row("Campus", 2, name="South"),
        ],
        es_locations=[make_loaded_row(id="12", name="North")],
        es_catalog=[
            make_loaded_row(feed="groups", id=n, sites=site_ids)
            for n, site_ids in enumerate(sites)
        ],
    )
    counts = collect_by_key(summary, "pco_campus_id", "es_location_id", "group_count")
    assert counts == {"1": ("12", 2), "2": (None, 0)}


def test_exact_group_membership_matches_whole_list_items(run):
    names = ["A", " A ", "A2", "a", "", None, "A%", "A2,A"]
    members = run(
        "exact_group_membership",
        es_catalog=[
            make_loaded_row(feed="groups", id=n, name=name)
            for n, name in enumerate(names)
        ],
        es_users=[
            make_user(1, "Al Ash", currentgroups=" ,A2,A, A"),
            make_user(2, "Bo Reed"),
        ],
    )
    assert sorted(collect_rows(members)) == [
        ("1", "0", 3),
        ("1", "1", 3),
        ("1", "2", 2),
    ]


def make_activity_rows() -> list:
    """Build activity rows around the week and month boundary at 2025-09-01 00:00 UTC."""
    sunday = "2025-08-31T23:59:59Z"
    monday = "2025-08-31T17:00:00-07:00"
    return [
        make_resource_row("Headcount", 1, total=10, created_at=sunday),
        make_resource_row("Headcount", 1, total=10, created_at=sunday),
        make_resource_row("Headcount", 2, total=0, created_at=monday),
        make_resource_row("Headcount", 3, total=-1),
        make_resource_row("Headcount", 4),
        make_resource_row(
            "CheckIn", 1, {"person": "1"}, kind="Regular", created_at=sunday
        ),
        make_resource_row(
            "CheckIn", 2, {"person": "1"}, kind="Volunteer", created_at=monday
        ),
        make_resource_row(
            "CheckIn", 3, {"person": "2"}, kind="volunteer", created_at=sunday
        ),
        make_resource_row("CheckIn", 4, one_time_guest=True, created_at=monday),
        make_resource_row("CheckIn", 5, {"person": "3"}),
    ]


def test_network_totals(run):
    time_range = utc("2025-08-31T23:59:59"), utc("2025-09-01")
    totals = run("network_totals", pco_activity=make_activity_rows())
    assert collect_rows(totals) == [(4, 9, 3.0, *time_range, 5, 3, 1, *time_range)]


def test_attendance_trends_are_sorted_by_week(run):
    assert collect_rows(
        run("mart_attendance_trends", pco_activity=make_activity_rows()[::-1])
    ) == [
        (date(2025, 8, 25), 10, 10.0, 1, 2, 2, 1, 0, 0),
        (date(2025, 9, 1), None, None, None, 2, 1, 0, 1, 1),
    ]


def test_cohorts_are_grouped_by_utc_month(run):
    cohorts = sorted(
        collect_rows(
            run("check_in_cohort_retention", pco_activity=make_activity_rows())
        )
    )
    assert cohorts == [
        (date(2025, 8, 1), 0, 2, 2, 0, 1.0),
        (date(2025, 8, 1), 1, 2, 1, 1, 0.5),
    ]


def test_baptisms_by_campus_and_year(run):
    field_values = [
        (1, 1, "12/31/25"),
        (1, 2, "true"),
        (2, 1, "2025-01-01"),
        (3, 2, " TRUE "),
    ]
    field_values += [(4, 1, "soon"), (9, 2, "true")]
    baptisms = run(
        "baptisms_by_campus_year",
        pco_lookups=[
            make_resource_row("FieldDefinition", 1, slug="baptism_date"),
            make_resource_row("FieldDefinition", 2, slug="baptized"),
        ],
        pco_people=[
            *(
                make_person(n, "Al Ash", campus)
                for n, campus in enumerate(["1", None, "1", "1"], 1)
            ),
            *(
                make_resource_row(
                    "FieldDatum",
                    n,
                    {"customizable": person_id, "field_definition": field_id},
                    value=text,
                )
                for n, (person_id, field_id, text) in enumerate(field_values)
            ),
        ],
    )
    assert set(collect_rows(baptisms)) == {
        ("1", 2025, 1, 2),
        (None, 2025, 1, 2),
        ("1", None, 1, 1),
    }


def test_ambiguous_matches_count_all_same_name_records_and_sort_by_surname(run):
    tables = make_identity_match_tables()
    tables["pco_people"] += [
        make_person(8, "Zoe Ash"),
        make_person(9, "zoe ash"),
        email(9, "z@example.org"),
    ]
    tables["es_users"] += [
        make_user(30, "ZOE ASH"),
        make_user(31, "Zoe Ash", username="z@example.org"),
    ]
    first, *others = collect_rows(run("ambiguous_matches", **tables))
    assert first == ("8", "30", "Zoe", "Ash", "ZOE", "ASH", 2, 2)
    assert sorted(row[:2] for row in others) == [
        ("5", "10"),
        ("5", "9"),
        ("6", "10"),
        ("6", "9"),
    ]


def test_contacts_merge_per_field_but_address_comes_from_one_source(run):
    contact_kwargs = {"links": {"person": "1"}, "primary": True}
    merged = run(
        "merge_contacts_by_priority",
        pco_people=[
            make_person(1, "Al Ash"),
            email(1, " "),
            make_resource_row("PhoneNumber", 1, number=" 555 ", **contact_kwargs),
            make_resource_row("Address", 1, zip=" 99 ", city="", **contact_kwargs),
        ],
        es_users=[
            make_user(7, "Al Ash", username=" AL@x ", phone="777", city="Ely"),
            make_user(8, "Bo Elm"),
        ],
    )
    assert set(collect_rows(merged)) == {
        ("1", "7", "al@x", "es", "555", "pco", None, None, "99", "pco"),
        (None, "8", *[None] * 8),
    }


def test_unknown_check_ins_get_a_suggestion_only_for_a_unique_name(run):
    check_ins = [
        (None, " AL", "ash"),
        ("9", "Bo", "Reed"),
        (None, " ", "Ash"),
        ("1", "Al", "Ash"),
    ]
    queue = run(
        "unknown_people_queue",
        pco_people=[
            make_person(1, "Al Ash"),
            make_person(2, "Bo Reed"),
            make_person(3, "Bo Reed"),
        ],
        pco_activity=[
            make_resource_row(
                "CheckIn", n, {"person": person_id}, first_name=first, last_name=last
            )
            for n, (person_id, first, last) in enumerate(check_ins)
        ],
    )
    assert collect_by_key(
        queue, "pco_check_in_id", "reason", "candidate_count", "suggested_person_id"
    ) == {
        "0": ("no_person", 1, "1"),
        "1": ("unknown_person", 2, None),
        "2": ("no_person", 0, None),
    }


def make_invalid_tabs() -> dict:
    """Build workbook rows with deliberate data quality errors."""
    churches = [
        ("N", "1", " ACTIVE"),
        (" N ", "1.0", "active"),
        ("n", "1", "Open"),
        ("S", "x"),
    ]
    roster = [
        ("a", "V1", "x", "A"),
        ("b", "v1", "x"),
        ("b", "v1", " "),
        ("c", None, "x", "a"),
    ]
    return {
        "sheet_churches": make_sheet_rows("church_code church_sk status", *churches),
        "sheet_villages": make_sheet_rows(
            "village_id church_code", ("V1", "N"), ("", "N"), ("", "N")
        ),
        "sheet_roster": make_sheet_rows(
            "person_local_id village_id choice_label superseded_by", *roster
        ),
    }


def test_duplicate_key_check_distinguishes_exact_duplicates_from_conflicts(run):
    assert sorted(collect_rows(run("check_repeated_keys", **make_invalid_tabs()))) == [
        ("stage_churches.church_code", "N", 2, 1),
        ("stage_churches.church_sk", "1", 3, 2),
        ("stage_roster.person_local_id", "b", 2, 2),
    ]


def test_missing_and_disallowed_values(run):
    assert sorted(
        collect_rows(run("check_required_and_allowed_values", **make_invalid_tabs()))
    ) == [
        ("stage_churches.church_sk", "missing", "S", None),
        ("stage_churches.status", "not_allowed", "n", "open"),
        ("stage_roster.choice_label", "missing", "b", None),
        ("stage_roster.village_id", "missing", "c", None),
    ]


def test_orphan_check_is_case_sensitive_and_ignores_nulls(run):
    assert sorted(
        collect_rows(run("check_orphan_references", **make_invalid_tabs()))
    ) == [
        ("stage_roster.superseded_by", "A", 1),
        ("stage_roster.village_id", "v1", 2),
    ]


def test_error_review_uses_local_time_weeks_and_keeps_duplicates(run):
    log_rows = [("2026-03-08 23:59:59", " WARN ", " a\nb ")] * 2
    log_rows += [
        ("3/9/2026", "error", " "),
        ("soon", "Error", "x"),
        ("3/9/2026", "info", "x"),
    ]
    review = run(
        "error_log_review",
        sheet_errors=make_sheet_rows("logged_at severity message", *log_rows),
    )
    assert collect_multiset(
        review, "week_start", "logged_at", "severity", "message"
    ) == {
        (MARCH_2, utc("2026-03-09T06:59:59"), "warn", "a\nb"): 2,
        (MARCH_9, utc("2026-03-09T07:00"), "error", None): 1,
        (None, None, "error", "x"): 1,
    }
