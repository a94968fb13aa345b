"""Change detection between consecutive full snapshots of a stream.

A full refresh overwrites its table, so records deleted at the source or missed by a faulty
extraction disappear silently. Diffing the landed snapshots shows which records were lost and when.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from belfry.operators.joins import skew_safe_lookup
from belfry.operators.latest import greatest_per_key

_SNAPSHOT_KEY = ["type", "generation"]


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per record `added`, `changed`, `removed` or `restored` in each snapshot.

    A snapshot is all rows with the same type and generation. Each is compared with the previous
    snapshot of its type; the first is the baseline and has no changes. Duplicates in a snapshot
    resolve to the last loaded. A record is changed if the text of either JSON document differs, and
    restored if it reappears after being removed. `raw_id` identifies its raw row in this snapshot,
    and `previous_raw_id` its latest one in an earlier snapshot; either may be null.

    Only document hashes are shuffled, and each window partition has at most one row per snapshot.
    """
    content_hash = sha2(to_json(struct("attributes", "relationships")), 256).alias(
        "content"
    )
    load_order = ["extracted_at", "raw_id"]
    digests = snapshots.select(*_SNAPSHOT_KEY, "id", *load_order, content_hash)
    record_window = Window.partitionBy("type", "id").orderBy("generation")
    records = greatest_per_key(digests, [*_SNAPSHOT_KEY, "id"], load_order).select(
        "*",
        lag(struct("generation", "raw_id", "content"))
        .over(record_window)
        .alias("last_seen"),
        lead("generation").over(record_window).alias("next_seen"),
    )

    upsert_change = (
        when(isnull("snapshot_before"), None)
        .when(isnull("last_seen"), "added")
        .when(col("last_seen.generation") < col("snapshot_before"), "restored")
        .when(col("last_seen.content") != col("content"), "changed")
    )
    delete_change = when(~equal_null("next_seen", "snapshot_after"), "removed")
    events = array(
        _change_event("generation", upsert_change, col("raw_id"), "last_seen.raw_id"),
        _change_event("snapshot_after", delete_change, lit(None), "raw_id"),
    )
    return (
        skew_safe_lookup(records, _get_adjacent_snapshots(snapshots), _SNAPSHOT_KEY)
        .select("type", "id", inline(events))
        .filter("change is not null")
    )


def _get_adjacent_snapshots(snapshots: DataFrame) -> DataFrame:
    type_window = Window.partitionBy("type").orderBy("generation")
    return (
        snapshots.select(_SNAPSHOT_KEY)
        .distinct()
        .select(
            "*",
            lag("generation").over(type_window).alias("snapshot_before"),
            lead("generation").over(type_window).alias("snapshot_after"),
        )
    )


def _change_event(
    generation: str, change: Column, raw_id: Column, previous_raw_id: str
) -> Column:
    return struct(
        col(generation).alias("generation"),
        change.alias("change"),
        raw_id.alias("raw_id"),
        col(previous_raw_id).alias("previous_raw_id"),
    )
