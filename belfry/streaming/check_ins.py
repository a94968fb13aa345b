"""Streaming check-in jobs over raw activity records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from belfry.functions.dates import utc_date, week_start
from belfry.scratch import materialize
from belfry.sources.ledgers import Ledger
from belfry.sources.skipping import semi_join_stored
from belfry.sources.tables import Table
from belfry.staging.people_system import CHECK_INS, PRIVATE_CHECK_IN_COLUMNS
from belfry.staging.resources import DEDUP_ORDER_COLUMNS
from belfry.streaming.runner import process_available_batches

EVENT_WEEK_KEY = ["week_start", "pco_event_id"]


def upsert_check_ins(activity_df: DataFrame, folder: str) -> DataFrame:
    """Upsert into the check-in fact table in `folder` and return it with its load metadata."""
    fact_ledger = Ledger(
        activity_df.sparkSession,
        f"{folder}/fact_check_ins",
        CHECK_INS.keys,
        DEDUP_ORDER_COLUMNS,
    )
    check_ins_df = CHECK_INS.deliveries(activity_df).drop(*PRIVATE_CHECK_IN_COLUMNS)
    process_available_batches(
        check_ins_df, folder, lambda batch_df, _: fact_ledger.add(batch_df)
    )
    return fact_ledger.read()


def count_weekly_check_ins(activity_df: DataFrame, folder: str) -> DataFrame:
    """Update and return the distinct check-in counts per week and event in `folder`.

    Each batch is appended to a history table, and the affected weeks and events are recounted.
    Duplicate history rows do not change the counts, so replaying a batch is idempotent.
    """
    history_table = Table(
        activity_df.sparkSession, f"{folder}/sightings", lookup_by="week_start"
    )
    counts_ledger = Ledger(
        activity_df.sparkSession, f"{folder}/weekly_check_ins", EVENT_WEEK_KEY
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_df = materialize(batch_df.distinct(), "batch").dropna(subset="week_start")
        affected_df = semi_join_stored(
            history_table.append(new_df).read(), new_df, EVENT_WEEK_KEY
        )
        counts_df = affected_df.groupBy(EVENT_WEEK_KEY).agg(
            count_distinct("pco_check_in_id").alias("check_ins"),
            F.min("created_at").alias("first_check_in_at"),
            F.max("created_at").alias("last_check_in_at"),
        )
        counts_ledger.add(counts_df)

    check_ins_df = CHECK_INS.deliveries(activity_df).withColumn(
        "week_start", week_start(utc_date("created_at"))
    )
    process_available_batches(
        check_ins_df.select(*EVENT_WEEK_KEY, "pco_check_in_id", "created_at"),
        folder,
        process_batch,
    )
    return counts_ledger.read()
