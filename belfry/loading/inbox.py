"""Ingestion of a landing directory of source files into the raw tables that a build reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from belfry.loading.exports import load_exports
from belfry.loading.resources import land_files
from belfry.loading.sheets import load_tabs
from belfry.operators.joins import union_all
from belfry.sources.schemas import EXPORT_TABLES, RESOURCE_TABLES
from belfry.staging.engagement_system import EXPORTS
from belfry.staging.people_system import RESOURCES


def load_inbox(
    spark: SparkSession, inbox_dir: str, target_dir: str
) -> dict[str, DataFrame]:
    """Load all three source systems' files into `target_dir`, and return the raw tables by name.

    `inbox_dir` contains `resources/` (JSON Lines), `exports/<feed>/` and `sheets/<tab>/`.
    """
    tables = load_tabs(spark, f"{inbox_dir}/sheets")
    resources = land_files(spark, f"{inbox_dir}/resources", f"{target_dir}/resources")
    for table in RESOURCE_TABLES:
        types = [
            resource.types[0]
            for resource in RESOURCES.values()
            if resource.table == table
        ]
        tables[table] = resources.filter(col("type").isin(types))
    feeds = load_exports(spark, f"{inbox_dir}/exports", f"{target_dir}/exports")
    for table in EXPORT_TABLES:
        tables[table] = union_all(
            feeds[feed] for feed in EXPORTS if EXPORTS[feed].table == table
        )
    return tables
