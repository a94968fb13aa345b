"""Tests for report behavior not specified by SQL: estimates, ordering, journeys and the scorecard."""

import math
import random
from datetime import date, timedelta

import pytest

from belfry import Warehouse
from belfry.reports import estimates, queries
from belfry.reports.journeys import build_journey_funnel
from belfry.reports.scorecard import METRIC_RANGES
from belfry.scratch import materialize
from tests.examples import (
    SEPTEMBER_SETTINGS,
    make_single_village_tables,
    make_person,
    make_user,
)
from tests.support import (
    collect_by_key,
    make_df,
    make_loaded_row,
    make_resource_row,
    collect_rows,
    utc,
    write_tables,
)


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    """Write the example village (member `c` is person 1) and three more people at the same campus."""

    def make_check_in(record_id: int, person_id: str, kind: str, day: str):
        created_at = f"{day}T17:00:00Z"
        return make_resource_row(
            "CheckIn",
            record_id,
            {"person": person_id},
            kind=kind,
            created_at=created_at,
        )

    def make_field_datum(record_id: int, person_id: str, field: str, value: str):
        relationships = {"customizable": person_id, "field_definition": field}
        return make_resource_row("FieldDatum", record_id, relationships, value=value)

    tables = make_single_village_tables()
    slugs = ("baptism_date", "baptized", "staff_role")
    tables["pco_lookups"] += [
        make_resource_row("FieldDefinition", slug, slug=slug) for slug in slugs
    ]
    tables["pco_people"] = [
        make_person(1, "Cy Moss", "1", status="active", membership="Owner"),
        make_person(2, "Bo Reed", "1", status="active"),
        make_person(3, "Bo Reed", "1", status="active"),
        make_person(4, "Al Yew", "1", status="active"),
        make_field_datum(1, "1", "baptism_date", "9/13/2026"),
        make_field_datum(2, "2", "baptized", "true"),
        make_field_datum(3, "2", "staff_role", "not sure"),
    ]
    tables["pco_activity"] = [
        make_check_in(1, "1", "Regular", "2026-08-23"),
        make_check_in(2, "1", "Volunteer", "2026-09-06"),
        make_check_in(3, "2", "Regular", "2026-09-06"),
        make_check_in(4, "404", "Volunteer", "2026-09-06"),
    ]
    tables["es_users"] = [
        make_user(
            8, "Al Yew", belief_status=status, lastupdated=utc(f"2026-0{month}-01")
        )
        for month, status in enumerate(["Committed", "Leading", "Leading"], start=1)
    ]
    tables["es_catalog"] = [
        make_loaded_row(
            feed="groups", id=group_id, leader=leader, lastupdated=utc("2026-09-26")
        )
        for group_id, leader in enumerate(["cy moss ", "Bo Reed"])
    ]
    return write_tables(tmp_path_factory.mktemp("raw"), **tables)


def test_journeys_use_earliest_date_for_each_stage(spark, network):
    journeys_df = materialize(queries.person_journey_stages(spark, network), "journeys")
    assert collect_rows(
        journeys_df.orderBy("pco_person_id", "stage_number"),
        *(
            "pco_person_id",
            "stage",
            "reached_on",
            "days_from_previous_stage",
            "is_furthest_stage",
        ),
    ) == [
        ("1", "first_visit", date(2026, 8, 23), None, False),
        ("1", "village", date(2026, 9, 1), 9, False),
        ("1", "baptism", date(2026, 9, 13), 12, False),
        ("1", "ownership", None, None, False),
        ("1", "serving", date(2026, 9, 6), -7, False),
        ("1", "leadership", date(2026, 9, 26), 20, True),
        ("2", "first_visit", date(2026, 9, 6), None, False),
        ("2", "baptism", None, None, True),
        ("3", "first_visit", None, None, True),
        ("4", "first_visit", None, None, False),
        ("4", "leadership", date(2026, 2, 1), None, True),
    ]
    funnel = collect_by_key(
        build_journey_funnel(journeys_df), "stage", "people", "people_staying_here"
    )
    assert funnel["first_visit"] == (4, 1)
    assert funnel["baptism"] == (2, 1)
    assert funnel["leadership"] == (2, 2)


def test_scorecard_metrics(spark, network):
    (church,) = queries.church_health_scorecard(
        spark, network, SEPTEMBER_SETTINGS
    ).collect()
    assert church.asDict() == {
        "church_code": "N",
        "church_name": "North",
        "pco_campus_id": "1",
        "villages": 2,
        "attendees": 6,
        "active_people": 4,
        "attendance_rate": 6 / 12,
        "attendance_consistency": 4 / 24,
        "attendance_growth": None,
        "volunteer_ratio": 1 / 2,
        "discipleship_ratio": 2 / 4,
        "health_score": 60.0,
    }


def test_scorecard_has_one_row_per_church_on_messy_data(spark, messy_dir):
    scorecard_df = queries.church_health_scorecard(spark, messy_dir)
    metrics_by_church = collect_by_key(
        scorecard_df, "church_code", "health_score", *METRIC_RANGES
    )
    expected_churches = collect_rows(
        Warehouse(spark, messy_dir).kept_churches, "church_code"
    )
    assert sorted(zip(metrics_by_church)) == sorted(expected_churches)
    for score, *metrics in metrics_by_church.values():
        assert score is None if set(metrics) == {None} else 0 <= score <= 100
    scores = [-1 if row[0] is None else row[0] for row in metrics_by_church.values()]
    assert scores == sorted(scores, reverse=True)
    assert scores[0] > 0


def test_village_health_is_sorted_by_rate_ascending(spark, messy_dir):
    rates = [
        rate
        for (rate,) in collect_rows(
            queries.latest_village_health(spark, messy_dir), "rate"
        )
    ]
    assert len(set(rates)) > 1
    assert rates == sorted(rates, key=lambda rate: -1 if rate is None else rate)


def reference_rollup(visits: list[tuple]) -> dict[tuple, list[str]]:
    groups: dict[tuple, list[str]] = {}
    for church, day, person_id in visits:
        month = day.replace(day=1)
        keys = [
            ("church_month", church, month),
            ("church", church, None),
            ("month", None, month),
        ]
        for key in [*keys, ("network", None, None)]:
            groups.setdefault(key, []).append(person_id)
    return groups


def assert_close_to_exact(estimates_df, visits: list[tuple]) -> None:
    exact_rollup = reference_rollup(visits)
    rows = collect_rows(estimates_df)
    assert len(rows) == len(exact_rollup)
    for *key, attendance_count, approx_distinct_count in rows:
        person_ids = exact_rollup[tuple(key)]
        assert attendance_count == len(person_ids)
        assert approx_distinct_count == pytest.approx(
            len(set(person_ids)), rel=0.05, abs=2
        )


def test_unique_attendee_estimates_at_high_cardinality(spark):
    rng = random.Random(1)
    days = [date(2026, 1, 9), date(2026, 2, 9)]
    visits = [
        (rng.choice(["A", "A", None]), rng.choice(days), str(rng.randrange(50_000)))
        for _ in range(100_000)
    ]
    visits_df = make_df(
        spark, "church_code string, gathering_date date, person_local_id string", visits
    )
    assert_close_to_exact(
        estimates.estimate_unique_attendees(
            estimates.build_attendee_sketches(visits_df)
        ),
        visits,
    )


def test_unique_attendee_estimates_on_messy_data(spark, messy_dir):
    attendance_df = Warehouse(spark, messy_dir).resolve_attendance
    visits = collect_rows(
        attendance_df, "church_code", "gathering_date", "person_local_id"
    )
    assert_close_to_exact(queries.approx_unique_attendees(spark, messy_dir), visits)


def test_lag_percentile_rank_error_is_within_one_percent(spark):
    day = date(2026, 3, 8)
    local_midnight = utc("2026-03-08T08:00")
    lags = sorted(random.Random(2).sample(range(-5_000, 900_000), 30_000))
    forms = [(None, day, local_midnight + timedelta(seconds=lag)) for lag in lags]
    forms += [(None, day, None), ("undated", None, local_midnight)]
    forms_df = make_df(
        spark, "church_code string, gathering_date date, submitted_at timestamp", forms
    )
    ((church, count, *percentiles, max_lag),) = collect_rows(
        estimates.estimate_submission_lag(forms_df)
    )
    assert (church, count, max_lag) == (None, len(lags), lags[-1])
    for quantile, lag in zip((0.5, 0.9, 0.99), percentiles, strict=True):
        rank = lags.index(lag) + 1
        assert (
            math.floor((quantile - 0.01) * count)
            <= rank
            <= math.ceil((quantile + 0.01) * count)
        )
