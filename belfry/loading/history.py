"""SCD Type 2 history for workbook tabs that are edited in place and cleared between school years."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from belfry.sources.ledgers import Ledger


@dataclass(frozen=True)
class Scd2History:
    """SCD Type 2 history by `key`. Only changes to `tracked` columns create a new version."""

    key: str
    carried: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The column names of the history table."""
        return [
            self.key,
            "valid_from",
            "valid_to",
            "closed_by",
            *self.carried,
            *self.tracked,
        ]

    def merge(self, snapshot: DataFrame, snapshot_date: date, path: str) -> DataFrame:
        """Merge a dated snapshot of a tab into the history at `path`, and return the history.

        A new key opens a version. A change closes the current version as `changed` and opens a new
        one, and a key missing from the snapshot is closed as `removed`. Only those rows are
        written. Snapshots must be merged in chronological order.
        """
        history = Ledger(snapshot.sparkSession, path, [self.key, "opened_in"])
        last_snapshot_date = history.table.notes().get("taken_on", "")
        if snapshot_date.isoformat() < last_snapshot_date:
            raise ValueError(
                f"the history already holds the snapshot of {last_snapshot_date}"
            )
        updates = snapshot.withColumns(
            {
                "valid_from": lit(snapshot_date),
                "valid_to": lit(None).cast("date"),
                "closed_by": lit(None).cast("string"),
                "opened_in": lit(history.table.version() + 1),
            }
        ).select(*self.columns, "opened_in")
        if last_snapshot_date:
            updates = self._roll_over(
                history.read().filter(isnull("valid_to")), updates, snapshot_date
            )
        return (
            history.add(updates, taken_on=snapshot_date.isoformat())
            .read()
            .select(self.columns)
        )

    def _roll_over(
        self, current: DataFrame, incoming: DataFrame, snapshot_date: date
    ) -> DataFrame:
        """Return the current versions that the snapshot closes and the new versions it opens."""

        def pack_for_join(df: DataFrame, name: str) -> DataFrame:
            return df.select(
                self.key,
                struct(*incoming.columns).alias(name),
                struct(*self.tracked).alias(f"{name}_values"),
            )

        old, new = col("old"), col("new")
        reason = when(new.isNull(), "removed").otherwise("changed")
        closed = old.withField("valid_to", lit(snapshot_date)).withField(
            "closed_by", reason
        )
        joined = pack_for_join(current, "old").join(
            pack_for_join(incoming, "new"), self.key, "full"
        )
        changed = joined.filter(~equal_null("old_values", "new_values"))
        return changed.select(inline(array_compact(array(closed, new))))


ROSTER_HISTORY = Scd2History(
    "person_local_id",
    carried=("village_id",),
    tracked=("retired_date", "superseded_by"),
)

FORM_HISTORY = Scd2History(
    "submission_id",
    carried=("church_code", "submitted_by", "submitted_at"),
    tracked=(
        "village_id",
        "gathering_date",
        "reported_attendee_count",
        "guest_count",
        "status",
    ),
)
