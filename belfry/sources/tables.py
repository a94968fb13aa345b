"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes existing data before writing, and its append mode exposes files from
interrupted jobs. Here, each write goes to a new directory and is committed by a small manifest that
lists the active directories:

    <table>/write=<id>/[<partition column>=<value>/]*.parquet
    <table>/_versions/00000007.json

The manifest can also hold small metadata values (`notes`), such as a cursor, which are committed
atomically with the data. Concurrent writers are not supported. Nothing is deleted, so readers of an
earlier version are unaffected; `Table.unused_folders` lists what a retention job may remove.
"""

import json
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from belfry.sources.folders import Folder
from belfry.sources.skipping import bloom_filter_options


class Table:
    """A versioned Parquet table that supports partition and row group pruning on read.

    `partition_value` derives the `partition_by` column if the input does not have it. If
    `lookup_by` is set, files are sorted by that column and include Bloom filters for it. Disabling
    `rebalance` avoids a shuffle, but each task then writes its own file for every partition.
    `compression` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        lookup_by: str | None = None,
        rebalance: bool = True,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = [partition_by] if partition_by else []
        self._derived = (
            {} if partition_value is None else {partition_by: partition_value}
        )
        self._lookup_by = lookup_by
        self._rebalance = rebalance
        self._options = {"compression": compression} if compression else {}
        self._versions = Folder(spark, f"{path}/_versions")

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._latest()["number"]

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self.version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata, with the latest value for each key."""
        return self._latest()["notes"]

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._scan(self._latest(), slice(None))

    def read_apart(self) -> tuple[DataFrame, DataFrame | None]:
        """Read the latest version as a pair: its base write and any later appends (or None)."""
        manifest = self._latest()
        appended_df = (
            self._scan(manifest, slice(1, None)) if manifest["folders"][1:] else None
        )
        return self._scan(manifest, slice(1)), appended_df

    def replace(self, rows: DataFrame, **notes: Any) -> "Table":
        """Overwrite the table with `rows`."""
        return self._publish(rows, self._latest() | {"folders": []}, notes)

    def append(self, rows: DataFrame, **notes: Any) -> "Table":
        """Append `rows` to the table."""
        return self._publish(rows, self._latest(), notes)

    def unused_folders(self) -> list[str]:
        """List the paths of superseded and uncommitted writes, which the latest version omits."""
        unused = set(Folder(self.spark, self.path).names()) - set(
            self._latest()["folders"]
        )
        return [
            f"{self.path}/{name}"
            for name in sorted(unused)
            if name.startswith("write=")
        ]

    def _latest(self) -> dict[str, Any]:
        manifest_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        if not manifest_files:
            return {"number": 0, "notes": {}, "folders": []}
        return json.loads(self._versions.read_text(manifest_files[-1]))

    def _scan(self, manifest: dict[str, Any], write_slice: slice) -> DataFrame:
        if not manifest["number"]:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        paths = (f"{self.path}/{folder}" for folder in manifest["folders"][write_slice])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(schema.names)

    def _publish(
        self, rows: DataFrame, prev_manifest: dict[str, Any], notes: dict[str, Any]
    ) -> "Table":
        output_df = rows.withColumns(self._derived)
        options = self._options
        if self._partition_by and self._rebalance:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", *map(col, self._partition_by))
        if self._lookup_by:
            output_df = output_df.sortWithinPartitions(
                *self._partition_by, self._lookup_by
            )
            options = options | bloom_filter_options(self._lookup_by)
        folder = f"write=w{uuid.uuid4().hex}"
        writer = output_df.write.options(**options).partitionBy(*self._partition_by)
        writer.parquet(f"{self.path}/{folder}")
        manifest = {
            "number": prev_manifest["number"] + 1,
            "schema": rows.schema.jsonValue(),
            "notes": prev_manifest["notes"] | notes,
            "folders": [*prev_manifest["folders"], folder],
        }
        self._versions.create_text(
            f"{manifest['number']:08d}.json", json.dumps(manifest)
        )
        return self
