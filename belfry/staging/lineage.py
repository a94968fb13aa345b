"""Record-level lineage: trace each staged record back to its source delivery."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from belfry.functions.ratios import zero_if_null
from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.scratch import materialize
from belfry.sources.schemas import RESOURCE_TABLES
from belfry.staging.engagement_system import EXPORTS
from belfry.staging.people_system import RESOURCES
from belfry.staging.resources import DEDUP_ORDER_COLUMNS, UPDATED_AT, with_fields

RECORD_KEYS = ["source_table", "stream_name", "record_id"]
DELIVERY_COLUMNS = ["raw_id", "extracted_at", "generation", "updated_at"]


def union_deliveries(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw rows of all staged streams, selecting `RECORD_KEYS` and `DELIVERY_COLUMNS`."""
    streams = []
    for table in RESOURCE_TABLES:
        types = [
            resource.types[0]
            for resource in RESOURCES.values()
            if resource.table == table
        ]
        df = with_fields(raw_tables[table].filter(col("type").isin(types)), UPDATED_AT)
        streams.append((table, col("type"), df))
    for feed, export in EXPORTS.items():
        df = export.deliveries(raw_tables[export.table]).withColumnRenamed(
            "lastupdated", "updated_at"
        )
        streams.append((export.table, lit(feed), df))
    return union_all(
        df.select(lit(table), stream_name, expr("string(id)"), *DELIVERY_COLUMNS).toDF(
            *RECORD_KEYS, *DELIVERY_COLUMNS
        )
        for table, stream_name, df in streams
    )


def summarize_record_lineage(deliveries_df: DataFrame) -> DataFrame:
    """Return each record's current delivery, with counts of total and late-arriving stale ones.

    Deliveries are partially aggregated before the shuffle, so a record can have any number of
    them. Only the few records with later deliveries need a second pass, which does no parsing.
    """
    records_df = deliveries_df.groupBy(RECORD_KEYS).agg(
        F.max(struct(*DEDUP_ORDER_COLUMNS, "generation")).alias("shown"),
        count("*").alias("deliveries"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    records_df = materialize(
        records_df.select("*", "shown.*").drop("shown"), "traced-records"
    )
    has_later_delivery = col("last_extracted_at") > col("extracted_at")
    arrivals_df = deliveries_df.select(
        *RECORD_KEYS, col("extracted_at").alias("arrived_at")
    )
    later_counts_df = (
        skew_safe_lookup(
            arrivals_df, records_df.filter(has_later_delivery), RECORD_KEYS, "inner"
        )
        .filter("arrived_at > extracted_at")
        .groupBy(records_df.columns)
        .agg(count("*").alias("later_deliveries"))
    )
    return (
        union_all([records_df.filter(~has_later_delivery), later_counts_df])
        .withColumns(zero_if_null("later_deliveries"))
        .select(
            *RECORD_KEYS,
            *DELIVERY_COLUMNS,
            "deliveries",
            "first_extracted_at",
            "later_deliveries"
        )
    )
