"""Tests for detecting added, changed, removed and restored records between snapshots."""

from collections import Counter

from belfry.loading.changes import diff_snapshots
from belfry.sources.schemas import RESOURCE_ENVELOPE
from tests.support import collect_multiset, make_df, make_resource_row, collect_rows


def delivery(
    record_type: str, record_id: int, generation: int, name: str = "x", **overrides
):
    """Build a raw record whose `raw_id` is `<id>@<generation>` unless set in `overrides`."""
    record = make_resource_row(record_type, record_id, generation=generation, name=name)
    return record | {"raw_id": f"{record_id}@{generation}"} | overrides


def compute_snapshot_changes(spark, *records):
    return diff_snapshots(make_df(spark, RESOURCE_ENVELOPE, list(records)))


def test_each_change_type_records_the_generation_it_was_detected_in(spark):
    names = {1: {1: "a", 2: "a", 5: "b"}, 2: {1: "a", 5: "b"}, 3: {2: "a"}}
    rows = [
        delivery("Campus", key, *version)
        for key, history in names.items()
        for version in history.items()
    ]
    assert collect_multiset(compute_snapshot_changes(spark, *rows)) == Counter(
        [
            ("Campus", "1", 5, "changed", "1@5", "1@2"),
            ("Campus", "2", 2, "removed", None, "2@1"),
            ("Campus", "2", 5, "restored", "2@5", "2@1"),
            ("Campus", "3", 2, "added", "3@2", None),
            ("Campus", "3", 5, "removed", None, "3@2"),
        ]
    )


def test_record_type_missing_from_a_sync_is_not_marked_removed(spark):
    campuses = [delivery("Campus", 1, generation) for generation in (1, 2, 3, 4)]
    teams = [delivery("Team", 1, generation) for generation in (1, 3)]
    assert collect_rows(compute_snapshot_changes(spark, *campuses, *teams)) == []


def test_keeps_last_duplicate_per_snapshot_and_detects_change_to_null(spark):
    changes = compute_snapshot_changes(
        spark,
        delivery("Campus", 1, 1),
        delivery("Campus", 1, 2, "draft", raw_id="0"),
        delivery("Campus", 1, 2),
        delivery("Campus", 1, 3, attributes=None),
        delivery("Campus", 1, 4, attributes=None),
    )
    assert collect_rows(changes, "generation", "change") == [(3, "changed")]


def test_empty_input_produces_no_changes(spark):
    assert collect_rows(compute_snapshot_changes(spark)) == []
