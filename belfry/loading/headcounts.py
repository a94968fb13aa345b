"""Incremental upserts into the headcount fact table, avoiding a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from belfry.operators.latest import greatest_per_key
from belfry.scratch import materialize
from belfry.sources.ledgers import Ledger
from belfry.staging.people_system import HEADCOUNTS
from belfry.staging.resources import DEDUP_ORDER_COLUMNS


def merge_headcounts(raw_df: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Upsert raw records into the fact table at `path`; return it with this batch's `merge_action`.

    Each row stores its load metadata, so versions can be compared without reading earlier batches.
    It also stores the ID of the batch that last changed it, so a rerun returns the same result.
    """
    fact = Ledger(raw_df.sparkSession, path, HEADCOUNTS.keys, DEDUP_ORDER_COLUMNS)
    change = struct(lit("inserted").alias("action"), lit(batch_id).alias("batch"))
    incoming = HEADCOUNTS.deliveries(raw_df).withColumn("last_change", change)
    if fact.table.exists():
        incoming = materialize(
            greatest_per_key(incoming, fact.keys, fact.order), "batch"
        )
        incoming = _get_rows_to_upsert(incoming, fact.find(incoming))
    is_current_batch = col("last_change.batch") == batch_id
    action = when(is_current_batch, col("last_change.action")).otherwise("unchanged")
    return (
        fact.add(incoming)
        .read()
        .select(*HEADCOUNTS.columns, action.alias("merge_action"))
    )


def _get_rows_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the new or newer `incoming` rows. Rows with unchanged facts keep `last_change`."""
    version = struct(*DEDUP_ORDER_COLUMNS)
    facts = struct(*HEADCOUNTS.columns)
    previous = existing.select(
        HEADCOUNTS.key,
        version.alias("old_version"),
        facts.alias("old_facts"),
        col("last_change").alias("old_change"),
    )
    is_new = isnull("old_version")
    change = (
        when(is_new, col("last_change"))
        .when(facts == col("old_facts"), col("old_change"))
        .otherwise(col("last_change").withField("action", lit("updated")))
    )
    return (
        incoming.join(previous, HEADCOUNTS.key, "left")
        .filter(is_new | (version > col("old_version")))
        .withColumn("last_change", change)
        .select(incoming.columns)
    )
