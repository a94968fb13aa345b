"""Ingestion of the engagement system's export files into one current-state table per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from belfry.operators.joins import union_all
from belfry.session import run_concurrently
from belfry.sources.files import read_csv, read_json_lines
from belfry.sources.folders import Folder
from belfry.sources.ledgers import Ledger
from belfry.staging.engagement_system import EXPORT_ORDER, EXPORTS

# Feeds exported as CSV; all others are JSON Lines.
CSV_FEEDS = ("users",)

# SQL expressions for label and sites, for feeds that do not use the `name` and `sites` columns.
_LABEL_AND_SITES = {
    "users": ("username", "site"),
    "locations": ("name", "string(null)"),
}


def load_exports(
    spark: SparkSession, source_dir: str, target_dir: str
) -> dict[str, DataFrame]:
    """Upsert the files in each `<source_dir>/<feed>` into `<target_dir>/<feed>`; return the tables.

    If a feed is missing from `source_dir`, its table is left unchanged.
    """
    available_feeds = Folder(spark, source_dir).names()

    def load_feed(feed: str) -> DataFrame:
        ledger = Ledger(spark, f"{target_dir}/{feed}", ["id"], EXPORT_ORDER)
        if feed in available_feeds:
            reader = read_csv if feed in CSV_FEEDS else read_json_lines
            ledger.add(reader(spark, f"{source_dir}/{feed}", EXPORTS[feed].schema))
        return ledger.read()

    return dict(zip(EXPORTS, run_concurrently(spark, load_feed, EXPORTS), strict=True))


def build_export_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per loaded record, with its label and the `raw_id` of its current version."""
    inventories = []
    for feed, df in tables.items():
        label, sites = _LABEL_AND_SITES.get(feed, ("name", "sites"))
        inventory = df.selectExpr(
            "string(id) as id",
            "raw_id",
            f"{label} as label",
            f"{sites} as sites",
            "lastupdated as last_updated",
        )
        inventories.append(inventory.select(lit(feed).alias("feed"), "*"))
    return union_all(inventories)
