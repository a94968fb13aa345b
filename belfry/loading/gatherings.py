"""Incremental refresh of stored gathering counts from new and late-arriving forms.

A late form does not just add a gathering. Everyone it lists was a member by that date, which can
extend their membership window and change the denominator of other gatherings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count_distinct,
    equal_null,
    explode,
    expr,
    lit,
    struct,
    when,
)

from belfry.models import attendance, gatherings
from belfry.models.attendance import GATHERING_KEYS
from belfry.models.roster import resolve_roster_chains
from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.scratch import materialize
from belfry.sources.ledgers import Ledger
from belfry.sources.skipping import semi_join_stored
from belfry.sources.tables import Table

COUNT_COLUMNS = ["attendee_count", "eligible_member_count", "submission_count"]


class GatheringStore:
    """Stored gathering counts, along with the forms and visits used to recompute them.

    A store is valid for one version of the roster and its corrections. If either changes, backfill
    a new store, since a correction can merge people in any past gathering. Each batch appends its
    forms and visits, reads those of the affected villages, and writes only the changed counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        roster: DataFrame,
        corrections: DataFrame,
    ) -> None:
        self.corrections = corrections
        self.entries = materialize(
            resolve_roster_chains(roster, corrections), "entries"
        )
        self.forms = Table(spark, f"{store_dir}/forms", lookup_by="village_id")
        self.visits = Table(spark, f"{store_dir}/visits", lookup_by="filed_with")
        self.counts = Ledger(spark, f"{store_dir}/gatherings", GATHERING_KEYS)

    def apply(
        self, forms: DataFrame, attendance_log: DataFrame, batch_id: str
    ) -> DataFrame:
        """Apply valid `forms` and their log rows; return all gatherings with a `refresh_action`.

        Every step is idempotent, so an interrupted refresh can be rerun with the same batch IDs.
        The counts are committed together with a digest of the batch. A completed batch is therefore
        skipped, and changes from a later, interrupted batch cannot be attributed to it.
        """
        forms = forms.select("submission_id", *GATHERING_KEYS)
        logged_visits = materialize(
            attendance.logged_visits(forms, attendance_log), "logged-visits"
        )
        hashes = union_all(
            df.selectExpr("xxhash64(*) as hash") for df in (forms, logged_visits)
        )
        digest = hashes.agg(bit_xor("hash")).collect()[0][0] or 0
        completed_batches = self.counts.table.notes().get("finished", {})
        if completed_batches.get(batch_id) != digest:
            changed = self._take_in(forms, logged_visits).withColumn(
                "last_batch", lit(batch_id)
            )
            self.counts.add(changed, finished=completed_batches | {batch_id: digest})
        action = when(col("last_batch") == batch_id, col("last_action")).otherwise(
            "unchanged"
        )
        return self.counts.read().select(
            *GATHERING_KEYS, *COUNT_COLUMNS, action.alias("refresh_action")
        )

    def _take_in(self, forms: DataFrame, logged_visits: DataFrame) -> DataFrame:
        """Append forms and visits, and return the gatherings whose counts changed.

        Each visit is stored under the visited village, where it is counted, and the visitor's home
        village, where it can extend their membership window. Duplicate forms and visits count once.
        """
        home_villages = self.entries.selectExpr("person_local_id", "village_id as home")
        village_ids = array_distinct(
            array("village_id", coalesce("home", "village_id"))
        )
        visits = materialize(
            attendance.corrected_visits(logged_visits, self.corrections)
            .join(home_villages, "person_local_id", "left")
            .withColumn("filed_with", explode(village_ids))
            .drop("home"),
            "visits",
        )
        self.forms.append(forms)
        self.visits.append(visits)
        affected_villages = (
            forms.select("village_id").union(visits.select("filed_with")).distinct()
        )
        return self._changes(
            self._recount(materialize(affected_villages, "affected-villages"))
        )

    def _recount(self, villages: DataFrame) -> DataFrame:
        """Recompute the counts of all gatherings in `villages` from the stored forms and visits."""

        def filter_to_villages(df: DataFrame) -> DataFrame:
            return skew_safe_lookup(df, villages, ["village_id"], "left_semi")

        stored_visits = semi_join_stored(
            self.visits.read(), villages.toDF("filed_with"), ["filed_with"]
        )
        visits = materialize(
            attendance.as_visits(attendance.presence(stored_visits)), "known-visits"
        )
        members = filter_to_villages(self.entries).select("person_local_id")
        member_presence = attendance.presence(
            visits.join(members, "person_local_id", "left_semi")
        )
        windows = filter_to_villages(
            attendance.membership_windows(self.entries, member_presence)
        )
        village_presence = attendance.presence(filter_to_villages(visits))
        submission_counts = (
            semi_join_stored(self.forms.read(), villages, ["village_id"])
            .groupBy(GATHERING_KEYS)
            .agg(count_distinct("submission_id").alias("submission_count"))
        )
        turnout = gatherings.with_turnout(submission_counts, village_presence, windows)
        return turnout.select(*GATHERING_KEYS, *COUNT_COLUMNS)

    def _changes(self, new_counts: DataFrame) -> DataFrame:
        """Return the added or changed gatherings, with `last_action` set to `new` or `restated`."""
        if not self.counts.table.exists():
            return new_counts.withColumn("last_action", lit("new"))
        new_counts = materialize(new_counts, "recounted")
        old_counts = self.counts.find(new_counts).select(
            *GATHERING_KEYS, struct(*COUNT_COLUMNS).alias("before")
        )
        return (
            new_counts.join(old_counts, GATHERING_KEYS, "left")
            .filter(~equal_null("before", struct(*COUNT_COLUMNS)))
            .withColumn("last_action", expr("if(before is null, 'new', 'restated')"))
            .drop("before")
        )
