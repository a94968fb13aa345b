"""Append-only tables whose write cost depends on the batch size, not the table size.

Daily changes affect records of any age, so updating in place would rewrite nearly every file,
regardless of the layout. These tables append the changes instead.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from belfry.operators.joins import null_safe_join
from belfry.operators.latest import greatest_per_key
from belfry.scratch import materialize
from belfry.sources.skipping import semi_join_stored, anti_join_stored
from belfry.sources.tables import Table

_WRITTEN = "_written"


class Ledger:
    """A merge-on-read table of record versions.

    Among versions with the same `keys` (compared null-safely), the greatest by `order` is current,
    with ties going to the latest write. If `order` has no ties, batches can therefore arrive out
    of order and be replayed idempotently. Data skipping uses the first key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        self.table = Table(spark, path, lookup_by=keys[0])
        self.keys = list(keys)
        self.order = list(order)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Ledger":
        """Open the ledger at `path` using the keys and order stored in its metadata."""
        config = Table(spark, path).notes().get("ledger")
        if config is None:
            raise FileNotFoundError(f"no ledger has been written to {path}")
        return cls(spark, path, **config)

    def add(self, batch_df: DataFrame, **notes: Any) -> "Ledger":
        """Append the latest version of each record in `batch_df` without reading stored rows."""
        config = {"keys": self.keys, "order": self.order}
        if self.table.notes().get("ledger", config) != config:
            raise ValueError(
                f"{self.table.path} was written with other keys or another order"
            )
        versioned_df = batch_df.withColumn(_WRITTEN, lit(self.table.version() + 1))
        self.table.append(self._newest(versioned_df), ledger=config, **notes)
        return self

    def read(self) -> DataFrame:
        """Return the current version of every record.

        The oldest write is already unique by key, so only keys that appear in later writes need
        deduplication. As long as there are few of them, most of the table is not shuffled.
        """
        base_df, appended_df = self.table.read_apart()
        if appended_df is None:
            return base_df.drop(_WRITTEN)
        changed_keys_df = appended_df.select(self.keys)
        unchanged_df = null_safe_join(base_df, changed_keys_df, self.keys, "left_anti")
        changed_df = null_safe_join(
            base_df, changed_keys_df, self.keys, "left_semi"
        ).union(appended_df)
        return unchanged_df.union(self._newest(changed_df)).drop(_WRITTEN)

    def find(self, wanted: DataFrame) -> DataFrame:
        """Return the current version of each record whose keys appear in `wanted`."""
        return self._newest(
            semi_join_stored(self.table.read(), wanted, self.keys)
        ).drop(_WRITTEN)

    def since(self, condition: Column) -> DataFrame:
        """Return the current versions that match `condition`.

        The condition must be monotonic: once a version matches, all later versions must match too.
        """
        return self._newest(self.table.read().filter(condition)).drop(_WRITTEN)

    def compact(self) -> "Ledger":
        """Rewrite the table with only the current versions to restore read performance."""
        self.table.replace(
            self.read().withColumn(_WRITTEN, lit(self.table.version() + 1))
        )
        return self

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return greatest_per_key(versions_df, self.keys, [*self.order, _WRITTEN])


def append_missing(table: Table, batch_df: DataFrame, keys: list[str]) -> Table:
    """Append the rows of `batch_df` whose `keys` are not in the table, making replays idempotent.

    Only the table's key columns are read, with data skipping on the first key.
    """
    if table.exists():
        batch_df = anti_join_stored(materialize(batch_df, "batch"), table.read(), keys)
    return table.append(batch_df)
