"""Compare the distributed sequence operators with an in-memory sort of each group."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

from belfry.operators.sequences import sessionize, with_row_numbers, build_scd2_history
from tests.support import collect_multiset, collect_by_key, make_df, utc

START = utc("2026-01-01")


def test_row_numbers_continue_across_partitions_of_a_large_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", None]
    rows = [(rng.choice(keys), rng.choice([1, 2, None]), n) for n in range(300)]
    expected = {}
    for key in ("hot", "a", None):
        group = sorted(
            (sort_value or 0, n) for row_key, sort_value, n in rows if row_key == key
        )
        expected |= {
            n: (position, len(group)) for position, (_, n) in enumerate(group, start=1)
        }
    numbered = with_row_numbers(
        make_df(session, "key string, at int, n int", rows), ["key"], ["at", "n"]
    )
    assert collect_by_key(numbered, "n", "position", "group_size") == expected


def test_scd2_versions_span_day_boundaries(spark):
    rng = random.Random(2)
    observations, expected = [], []
    for key in range(12):
        hours = sorted(rng.sample(range(24 * 9), 1 + 3 * key))
        values = [
            (START + timedelta(hours=hour), rng.choice([*"aaab", None]))
            for hour in hours
        ]
        observations += [(key, *observation) for observation in values]
        changes = [
            next(run)
            for _, run in groupby(values, key=lambda observation: observation[1])
        ]
        end_times = [ts for ts, _ in changes[1:]] + [None]
        for index, (ts, value) in enumerate(changes):
            expected.append((key, index + 1, value, ts, end_times[index]))
    df = make_df(spark, "key int, at timestamp, value string", observations)
    assert collect_multiset(build_scd2_history(df, ["key"], "at", "value")) == Counter(
        expected
    )


def test_incremental_sessionization_matches_single_batch(spark):
    rng, gap = random.Random(3), timedelta(minutes=15)
    events = [
        (rng.choice(["a", None]), START + timedelta(minutes=5 * rng.randrange(200)))
        for _ in range(150)
    ]
    sessions: list[list] = []
    for key in ("a", None):
        for ts in sorted(ts for event_key, ts in events if event_key == key):
            if sessions and sessions[-1][0] == key and ts - sessions[-1][2] <= gap:
                sessions[-1][2:] = [ts, sessions[-1][3] + 1]
            else:
                sessions.append([key, ts, ts, 1])

    def make_spans(batch: list):
        schema = "key string, started_at timestamp, ended_at timestamp, lines long"
        return make_df(spark, schema, [(key, ts, ts, 1) for key, ts in batch])

    def merge_spans(df):
        return sessionize(df, ["key"], gap, ["lines"])

    expected = Counter(map(tuple, sessions))
    assert collect_multiset(merge_spans(make_spans(events))) == expected
    assert (
        collect_multiset(
            merge_spans(
                merge_spans(make_spans(events[:90])).union(make_spans(events[90:]))
            )
        )
        == expected
    )
