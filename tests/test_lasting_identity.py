"""Tests for stable person keys, check-in rekeying, and group-to-village matching."""

import pytest

from belfry.matching.groups import find_best_matching_villages
from belfry.matching.queries import extend_key_registry, person_key_registry
from belfry.matching.rekeying import (
    IDENTIFICATIONS_SCHEMA,
    MERGES_SCHEMA,
    KeyedCheckIns,
)
from belfry.sources.tables import Table
from tests.examples import email, make_person, make_user
from tests.support import (
    collect_by_key,
    make_df,
    make_resource_row,
    collect_rows,
    utc,
    write_tables,
)

CHECK_IN_SCHEMA = "pco_check_in_id string, pco_person_id string, updated_at timestamp"


def with_extracted_at(day: str, *rows: dict) -> list[dict]:
    return [row | {"extracted_at": utc(day)} for row in rows]


def collect_registry(registry_df) -> dict:
    records_df = registry_df.selectExpr("source || ':' || record_id as record", "*")
    assert records_df.filter("is_primary_source != (person_key = record)").isEmpty()
    return collect_by_key(
        records_df,
        "record",
        "person_key",
        "match_method",
        "first_run",
        "merge_candidate_key",
    )


def test_person_keys_are_stable_across_new_matches_interruptions_and_reruns(
    spark, tmp_path, monkeypatch
):
    # The email addresses and phone number are synthetic.
    phone = make_resource_row("PhoneNumber", 1, {"person": "3"}, number="555 010 0199")
    people = [
        *with_extracted_at(
            "2026-01-05", make_person(5, "Ada Fern"), email(5, "a@x.example")
        ),
        *with_extracted_at("2026-01-05", make_person(2, "Bo Ash")),
        *with_extracted_at("2026-02-05", make_person(3, "Cy Moss"), phone),
        *with_extracted_at(
            "2026-03-05", email(2, "b@x.example"), make_person(4, "Al Fern")
        ),
        *with_extracted_at("2026-03-05", email(4, "a@x.example")),
    ]
    users = [
        *with_extracted_at("2026-01-05", make_user(7, "A F", username="A@x.example")),
        *with_extracted_at("2026-01-05", make_user(8, "B A", username="b@x.example")),
        *with_extracted_at("2026-01-05", make_user(9, "C M", phone="5550100199")),
    ]
    data_dir = write_tables(tmp_path / "raw", pco_people=people, es_users=users)
    original_append = Table.append

    def fail_on_second_run(table: Table, df, last_run: int) -> Table:
        if last_run == 2:
            raise InterruptedError
        return original_append(table, df, last_run=last_run)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_second_run)
        person_key_registry(spark, data_dir, str(tmp_path))
    expected = {
        "pco:5": ("pco:5", None, 1, None),
        "es:7": ("pco:5", "email_exact", 1, None),
        "pco:4": ("pco:5", "email_exact", 3, None),
        "pco:2": ("pco:2", None, 1, "es:8"),
        "es:8": ("es:8", None, 1, "pco:2"),
        "es:9": ("es:9", None, 1, None),
        "pco:3": ("es:9", "phone_exact", 2, None),
    }
    for _ in range(2):
        assert (
            collect_registry(person_key_registry(spark, data_dir, str(tmp_path)))
            == expected
        )

    updated_user = make_user(7, "A F", username="new@x.example")
    new_user = make_user(6, "B A", username="b@x.example")
    write_tables(
        tmp_path / "raw",
        es_users=with_extracted_at("2026-04-02", updated_user, new_user),
    )
    extended_registry = collect_registry(
        extend_key_registry(spark, data_dir, str(tmp_path))
    )
    assert extended_registry == expected | {"es:6": ("pco:2", "email_exact", 4, None)}


@pytest.fixture
def store(spark, tmp_path) -> KeyedCheckIns:
    """Return a store with people 0 to 49, matched check-ins `a` and `b`, and unmatched `c` and `d`."""
    check_in_store = KeyedCheckIns(spark, str(tmp_path))
    check_ins = [
        ("a", "40", None),
        ("b", "45", None),
        ("c", None, None),
        ("d", "gone", None),
    ]
    for _ in range(2):
        people_df = spark.range(50).selectExpr("string(id) as pco_person_id")
        check_in_store.load(make_df(spark, CHECK_IN_SCHEMA, check_ins), people_df)
    return check_in_store


def merge(store: KeyedCheckIns, day: str, *pairs: tuple) -> None:
    store.record_merges(
        make_df(
            store.spark, MERGES_SCHEMA, [(*pair, "same", utc(day)) for pair in pairs]
        )
    )


def keys(store: KeyedCheckIns) -> dict:
    return collect_by_key(
        store.rekey(), "pco_check_in_id", "pco_person_id", "person_key", "outcome"
    )


def test_rekey_resolves_merge_chains_and_reverts_withdrawn_merges(spark, store):
    initial_keys = {
        "a": ("40", "40", "kept"),
        "b": ("45", "45", "kept"),
        "c": (None, "-1", "unknown"),
        "d": ("gone", "-1", "unknown"),
    }
    assert keys(store) == initial_keys
    merge(store, "2026-04-01", *((str(n + 1), str(n)) for n in range(40)))
    store.record_identifications(
        make_df(spark, IDENTIFICATIONS_SCHEMA, [("c", "7", utc("2026-04-01"))])
    )
    resolved_keys = initial_keys | {
        "a": ("40", "0", "merged"),
        "c": (None, "0", "identified"),
    }
    assert keys(store) == keys(store) == resolved_keys
    assert store.fact.table.read().count() == 4 + 2

    merge(store, "2026-04-02", ("40", None))
    assert keys(store) == resolved_keys | {"a": initial_keys["a"]}


def test_rekey_rejects_cyclic_merges_without_writing(store):
    merge(store, "2026-04-01", ("40", "1"), ("1", "2"), ("2", "1"), ("45", "3"))
    with pytest.raises(ValueError, match="circle"):
        store.rekey()
    assert store.fact.table.read().count() == 4


def test_group_matches_village_by_largest_overlap_then_smallest_size(spark):
    group_rows = [("1", " A"), ("2", "A"), ("3", "B"), ("4", "C"), ("5", None)]
    groups_df = make_df(spark, "es_group_id string, group_name string", group_rows)
    user_rows = [("u", "A,A"), ("v", "B, A"), ("w", "A,C"), ("x", "A2,")]
    users_df = make_df(spark, "es_user_id string, current_groups string", user_rows)
    match_rows = list(
        zip("pqrs", "uuvw", ["exact", "likely", "exact", "ambiguous"], strict=True)
    )
    match_schema = "pco_person_id string, es_user_id string, match_confidence string"
    matches_df = make_df(spark, match_schema, match_rows)
    rosters = {"V1": "pqyz", "V2": "rsz", "V3": "ry", "V4": "rz"}
    member_rows = [
        (village_id, person_id)
        for village_id, people in rosters.items()
        for person_id in people
    ]
    members_df = make_df(spark, "village_id string, pco_person_id string", member_rows)
    assert sorted(
        collect_rows(
            find_best_matching_villages(groups_df, users_df, matches_df, members_df)
        )
    ) == [
        ("1", 3, 3, "V1", 4, 2, 0.4),
        ("2", 3, 3, "V1", 4, 2, 0.4),
        ("3", 1, 1, "V3", 2, 1, 0.5),
        ("4", 1, 0, None, None, 0, None),
        ("5", 0, 0, None, None, 0, None),
    ]
