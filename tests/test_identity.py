"""Tests for person-to-user identity resolution against hand-computed expected matches."""

import pytest

from belfry import Settings, Warehouse
from belfry.matching.overrides import apply_match_overrides, read_decisions
from belfry.matching.queries import identity_clusters, match_by_phone, match_fuzzy_names
from belfry.reports.identity import (
    find_dropped_and_shared_users,
    find_person,
    compute_match_coverage,
)
from tests.examples import email, make_person, make_identity_match_tables, make_user
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_resource_row,
    collect_rows,
    write_tables,
)

PAIR_COLUMNS = ("pco_person_id", "es_user_id")


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    return Warehouse(
        spark,
        write_tables(tmp_path_factory.mktemp("raw"), **make_identity_match_tables()),
    )


def make_decisions_df(spark, tmp_path, *lines: str):
    (tmp_path / "decisions.csv").write_text("\n".join(["person,user,decision", *lines]))
    return read_decisions(spark, str(tmp_path))


def test_match_confidence_depends_on_name_frequency_and_campus(warehouse):
    pairs = collect_rows(
        warehouse.bridge_person_identity,
        *PAIR_COLUMNS,
        "match_method",
        "match_confidence",
    )
    assert sorted(pairs) == [
        ("1", "21", "email", "exact"),
        ("2", "22", "name", "exact"),
        ("3", "23", "name", "exact"),
        ("4", "23", "name", "likely"),
        *(
            (person_id, user_id, "name", "ambiguous")
            for person_id in "56"
            for user_id in ("10", "9")
        ),
    ]


def test_ties_resolve_to_lexicographic_max_id_and_dropped_user_is_reported(warehouse):
    user_by_person = collect_by_key(warehouse.dim_person, *PAIR_COLUMNS)
    assert (
        user_by_person["5"],
        user_by_person["6"],
        user_by_person["7"],
        user_by_person[None],
    ) == ("9", "9", None, "7")
    audit_df = find_dropped_and_shared_users(
        *warehouse.together("match_blocks", "match_offers", "best_matches")
    )
    assert collect_by_key(audit_df, "es_user_id", "issue") == {
        "10": "dropped",
        "9": "shared",
        "23": "shared",
    }


def test_exact_list_matching_and_keeping_unselected_users_are_opt_in(spark, warehouse):
    settings = Settings(whole_list_items=True, keep_unchosen_users=True)
    strict_warehouse = Warehouse(spark, warehouse.data_dir, settings)
    assert collect_by_key(
        warehouse.mart_group_summary, "group_name", "member_count"
    ) == {"A": 2, "A2": 1}
    assert collect_by_key(
        strict_warehouse.mart_group_summary, "group_name", "member_count"
    ) == {"A": 1, "A2": 1}
    assert strict_warehouse.bridge_person_identity.filter("campus_match").isEmpty()
    es_only_df = strict_warehouse.dim_person.filter("primary_source = 'es_only'")
    assert sorted(collect_rows(es_only_df, "es_user_id")) == [("10",), ("7",)]


def test_check_ins_are_not_attributed_to_user_with_colliding_id(warehouse):
    same_id_df = warehouse.mart_person_engagement.filter("person_id = '7'")
    activity = collect_by_key(
        same_id_df, "primary_source", "total_check_ins", "days_since_last_check_in"
    )
    assert activity == {"pco": (1, 3), "es_only": (0, None)}


def test_find_person_searches_both_systems_case_insensitively(warehouse):
    assert collect_rows(
        find_person(warehouse.dim_person, "FLO", "elm"), *PAIR_COLUMNS
    ) == [(None, "7")]


def test_manual_decisions_override_rule_based_matches(spark, tmp_path, warehouse):
    decisions_df = make_decisions_df(
        spark, tmp_path, "1,7,confirm", "1,7,Confirm ", "5,9,reject", "2,22,reject"
    )
    pairs_df = apply_match_overrides(warehouse.bridge_person_identity, decisions_df)
    assert sorted(
        collect_rows(pairs_df.filter("pco_person_id in ('1', '2', '5')"))
    ) == [
        ("1", "21", "email", "exact", False),
        ("1", "7", "manual", "exact", True),
        ("5", "10", "name", "ambiguous", True),
    ]


def test_unknown_decision_raises_instead_of_rejecting_match(spark, tmp_path, warehouse):
    with pytest.raises(Exception, match="unknown match decision 'confrim'"):
        decisions_df = make_decisions_df(spark, tmp_path, "2,22,confrim")
        apply_match_overrides(warehouse.bridge_person_identity, decisions_df).collect()


def test_phone_and_fuzzy_name_matching_find_pairs_missing_from_bridge(spark, tmp_path):
    def make_phone(person_id: int, number: str):
        return make_resource_row(
            "PhoneNumber", person_id, {"person": str(person_id)}, number=number
        )

    data_dir = write_tables(
        tmp_path,
        pco_people=[
            *(
                make_person(1, "Robert Ash", nickname="Bob"),
                make_phone(1, "(555) 010-0001"),
            ),
            *(make_person(2, "Kate Yew"), make_phone(2, "555-010-0002")),
            *(make_person(3, "Lee Yew"), make_phone(3, "5550100002")),
        ],
        es_users=[
            make_user(11, "bob Ash", phone="+1 555 010 0001"),
            make_user(12, "Cate Yew", phone="555.010.0002"),
            make_user(13, "Cate Yow"),
        ],
    )
    assert sorted(
        collect_rows(match_by_phone(spark, data_dir), *PAIR_COLUMNS, "match_confidence")
    ) == [
        ("1", "11", "exact"),
        ("2", "12", "ambiguous"),
        ("3", "12", "ambiguous"),
    ]
    fuzzy_matches = collect_by_key(
        match_fuzzy_names(spark, data_dir), *PAIR_COLUMNS, "match_method"
    )
    assert fuzzy_matches == {"1": ("11", "nickname"), "2": ("12", "spelling")}


def test_high_frequency_name_or_email_does_not_cause_join_explosion(spark, tmp_path):
    block_size = 40_000
    shared_email_ids = range(block_size, 2 * block_size)
    data_dir = write_tables(
        tmp_path,
        pco_people=[
            make_person(person_id, "Jo Ash") for person_id in range(2 * block_size)
        ]
        + [email(person_id, "office@example.org") for person_id in shared_email_ids],
        es_users=[make_user(user_id, "Jo Ash") for user_id in range(block_size)]
        + [
            make_user(user_id, "Jo Ash", username="office@example.org")
            for user_id in shared_email_ids
        ],
    )
    coverage_df = compute_match_coverage(Warehouse(spark, data_dir).dim_person)
    assert collect_by_key(coverage_df, "es_match_method", "person_count") == {
        "name": block_size,
        "email": block_size,
    }
    cluster_sizes = collect_multiset(
        identity_clusters(spark, data_dir), "people", "users"
    )
    assert cluster_sizes == {
        (block_size, block_size): 2 * block_size,
        (1, 0): block_size,
        (0, 1): block_size,
    }
