"""Load monitoring: row volumes, source freshness and the workbook's operational log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    floor,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    unix_micros,
    when,
)

from belfry.functions.cells import WORKBOOK_ZONE
from belfry.functions.dates import SECONDS_PER_HOUR, local_date, utc_date, week_start
from belfry.operators.joins import union_all

STALE_HOURS = 24

# Daily volume is anomalous if it is over ANOMALY_FACTOR times above or below the trailing median.
BASELINE_DAYS = 7
ANOMALY_FACTOR = 2


def compute_counts_and_freshness(
    tables: dict[str, DataFrame], now: Column
) -> DataFrame:
    """Return row count, record count and age per `stream_name`. `tables` is keyed by table name."""
    raw_df = union_all(
        df.select(
            lit(table).alias("source_table"),
            "stream_name",
            col("id").cast("string"),
            "extracted_at",
        )
        for table, df in tables.items()
    )
    age_seconds = (unix_micros(now) - unix_micros("last_extracted_at")) / 1e6
    return (
        raw_df.groupBy("source_table", "stream_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("record_count"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
        .withColumn("age_hours", floor(age_seconds / SECONDS_PER_HOUR))
        .withColumn("is_stale", col("age_hours") >= STALE_HOURS)
    )


def detect_load_volume_anomalies(raw_df: DataFrame) -> DataFrame:
    """Compare daily row counts per type with the trailing median, filling date gaps with zero."""
    daily_window = Window.partitionBy("type").orderBy("load_date")
    load_date = col("load_date")
    gap_end_date = coalesce(date_sub(lead(load_date).over(daily_window), 1), load_date)
    daily_counts = (
        raw_df.groupBy("type", utc_date("extracted_at").alias("load_date"))
        .agg(count("*").alias("row_count"))
        .withColumn("days", sequence(load_date, gap_end_date))
        .select("type", "row_count", posexplode("days"))
        .selectExpr(
            "type", "col as load_date", "if(pos = 0, row_count, 0) as row_count"
        )
    )
    row_count = col("row_count")
    baseline = col("baseline")
    prior_counts = collect_list(row_count).over(
        daily_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    median = when(
        size(prior_counts) == BASELINE_DAYS,
        sort_array(prior_counts)[BASELINE_DAYS // 2],
    )
    anomaly = when(row_count > baseline * ANOMALY_FACTOR, "spike").when(
        row_count * ANOMALY_FACTOR < baseline, "drop"
    )
    return daily_counts.withColumn("baseline", median).withColumn("anomaly", anomaly)


def filter_warnings_and_errors(log_lines: DataFrame) -> DataFrame:
    """Return warnings and errors from the staged operational log, with their local week start."""
    return log_lines.filter(col("severity").isin("warn", "error")).select(
        week_start(local_date("logged_at", WORKBOOK_ZONE)).alias("week_start"), "*"
    )
