"""Expose the staged sources by name, as DataFrames and as SQL views."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from belfry.session import run_concurrently
from belfry.sources.raw import RawTables, register_raw_view, read_raw
from belfry.staging.engagement_system import EXPORTS, ExportSpec
from belfry.staging.people_system import RESOURCES
from belfry.staging.resources import Resource
from belfry.staging.workbook import TABS, Tab

Source = Resource | ExportSpec | Tab

VIEWS: dict[str, Source] = {
    **{f"stage_{name}": resource for name, resource in RESOURCES.items()},
    **{f"stage_es_{feed}": export for feed, export in EXPORTS.items()},
    **{f"stage_{name}": tab for name, tab in TABS.items()},
}

# Views over sources ingested by a loader, which excludes the workbook tabs.
LOADED_VIEWS = tuple(
    name for name, source in VIEWS.items() if not isinstance(source, Tab)
)


def stage_source(spark: SparkSession, data_dir: RawTables, source: Source) -> DataFrame:
    """Read a source's raw table and return its typed rows."""
    return source.stage(read_raw(spark, data_dir, source.table))


def publish_views(
    spark: SparkSession,
    data_dir: RawTables,
    lineage: bool = False,
    names: Collection[str] = tuple(VIEWS),
) -> None:
    """Register the named `VIEWS`. They are not materialized, so each query sees the current files.

    If `lineage` is set, views of loaded tables end with the `raw_id` and `extracted_at` columns.
    """
    tables = {VIEWS[name].table for name in names}
    raw_views = {table: register_raw_view(spark, data_dir, table) for table in tables}
    queries = {
        name: VIEWS[name].stage_sql(raw_views[VIEWS[name].table], lineage)
        for name in names
    }

    def create_view(name: str) -> None:
        spark.sql(f"create or replace temporary view {name} as {queries[name]}")

    run_concurrently(spark, create_view, names)
