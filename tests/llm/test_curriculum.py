"""Tests for per-source mix targets and schedule-driven training order."""

import re
from collections import Counter

import numpy as np
import pytest

from belfry.llm.curriculum import (
    Budget,
    build_mix,
    plan_mix,
    assign_schedules_round_robin,
)
from belfry.llm.queries import SCHEDULES
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    make_text,
)
from tests.support import make_df, collect_rows

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = dict.fromkeys(sizes, 0)
    remaining = 1.5 * sizes.total()
    while remaining > 1e-9:
        below_cap = {
            source: weights[source]
            for source in sizes
            if targets[source] < 2 * sizes[source]
        }
        for source, weight in below_cap.items():
            share = remaining * weight / sum(below_cap.values())
            targets[source] = min(targets[source] + share, 2 * sizes[source])
        remaining = 1.5 * sizes.total() - sum(targets.values())
    return targets


def test_sources_meet_targets_regardless_of_partitioning(spark):
    counts = {"Z": 400, "a": 300, "b": 3, "é": 200, "": 500}
    rows = [
        (n, make_text(n, 20 + n % 90), source)
        for source in counts
        for n in range(counts[source])
    ]
    docs = make_documents_df(spark, [*rows, *make_edge_case_rows(), (1, "", "silent")])
    plan_df = plan_mix(docs, assign_schedules_round_robin(docs, SCHEDULES))
    columns = "doc_id", "source", "size", "source_size", "target", "positions"
    plan_rows = collect_rows(plan_df, *columns, "text")

    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, source, size, _, _, positions, text in plan_rows:
        assert size == len((text or "").encode().split())
        assert len(positions) <= min(size * 2, 2) and all(
            0 < pos < 1 for pos in positions
        )
        sizes[source] += size
        sampled_sizes[source] += size * len(positions)
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_targets(sizes)
    assert len(plan_rows) == docs.count()
    assert {row[1]: row[3] for row in plan_rows} == sizes
    assert {row[1]: row[4] for row in plan_rows} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
    assert not re.search("Python|Arrow", get_physical_plan(plan_df))
    assert_colliding_columns_preserved(plan_df)

    repartitioned_rows = collect_rows(
        plan_mix(docs.repartition(5), assign_schedules_round_robin(docs, SCHEDULES)),
        *columns
    )
    assert Counter(map(repr, repartitioned_rows)) == Counter(
        repr(row[:-1]) for row in plan_rows
    )


def test_cumulative_source_counts_follow_schedule_cdf(spark):
    cdfs = {"rising": lambda t: t**2, "falling": lambda t: 1 - (1 - t) ** 2}
    cdfs["late"] = lambda t: np.maximum(2 * t - 1, 0) ** 2
    schedules = [
        ("rising", [0, 2]),
        ("falling", [2, 1, 0]),
        ("late", [0, 0, 4]),
        ("off", [0, 0]),
    ]
    rows = [
        (n, "two words", source)
        for source in (*cdfs, "off", "unlisted")
        for n in range(200)
    ]
    mixed_df = build_mix(
        make_documents_df(spark, rows),
        make_df(spark, SCHEDULE_SCHEMA, schedules),
        Budget(share=0.9),
    )
    sources, positions = map(
        np.array, zip(*collect_rows(mixed_df, "source", "position"), strict=True)
    )
    assert Counter(sources) == dict.fromkeys(cdfs, 300)
    assert (np.diff(positions) >= 0).all()
    for source, cdf in cdfs.items():
        assert np.cumsum(sources == source) == pytest.approx(
            300 * cdf(positions), abs=0.501
        )
    assert_colliding_columns_preserved(mixed_df)


def test_build_mix_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_rows(
            build_mix(empty_df, assign_schedules_round_robin(empty_df, SCHEDULES))
        )
        == []
    )
    with pytest.raises(Exception, match="none negative"):
        collect_rows(
            build_mix(
                make_documents_df(spark, [(1, "a", "s")]),
                make_df(spark, SCHEDULE_SCHEMA, [("s", [1, -1])]),
            )
        )
