"""Ordered operations within groups: row numbering, SCD Type 2 history and sessionization.

A plain window sorts an entire group in one task. To handle skew, these operators process bounded
chunks of each group, then run a second, small window over one summary row per chunk.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from belfry.functions.dates import utc_date
from belfry.operators.joins import null_safe_join
from belfry.scratch import materialize


def with_row_numbers(
    df: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Add each row's 1-based `position` in its group, sorted by `order_cols`, and the `group_size`.

    Null keys form a group and nulls sort first. Range partitioning splits large groups across
    partitions; a position is the row's rank in its partition plus the group's rows in earlier ones.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order_cols)
        .sortWithinPartitions(*keys, *order_cols)
        .withColumns(
            {"_piece": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "numbering",
    )
    group_window = Window.partitionBy(keys)
    preceding_rows = F.sum("rows").over(group_window.orderBy("_piece")) - col("rows")
    offsets_df = (
        sorted_df.groupBy(*keys, "_piece")
        .agg(count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            *keys,
            "_piece",
            (preceding_rows - col("first_place") + 1).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    return (
        null_safe_join(sorted_df, offsets_df, [*keys, "_piece"], "inner")
        .withColumn("position", col("_place") + col("_shift"))
        .drop("_piece", "_place", "_shift")
    )


def build_scd2_history(
    df: DataFrame, keys: list[str], ts_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 history with one row per period in which a key's `value_col` is unchanged.

    `df` must have non-null keys and one row per key and `ts_col`. Returns the keys, a 1-based
    `version`, `value_col`, `valid_from` and an exclusive `valid_to` (null for the current version).
    Changes are detected per day; each day's first value is then compared with the prior day's last.
    """
    day_window = Window.partitionBy(*keys, "day").orderBy(ts_col)
    is_run_start = isnull(lag(ts_col).over(day_window)) | ~equal_null(
        value_col, lag(value_col).over(day_window)
    )
    runs_df = materialize(
        df.select(*keys, ts_col, value_col, utc_date(ts_col).alias("day"))
        .withColumn("is_new_today", is_run_start)
        .filter("is_new_today")
        .select(
            *keys, "day", ts_col, value_col, row_number().over(day_window).alias("run")
        )
        .withColumn("next_today", lead(ts_col).over(day_window)),
        "versions",
    )

    daily_df = runs_df.groupBy(*keys, "day").agg(
        count("*").alias("runs"),
        F.min(struct(ts_col, value_col)).alias("opening"),
        F.max(struct(ts_col, value_col)).alias("closing"),
        F.min("next_today").alias("second_run_at"),
    )
    history_window = Window.partitionBy(keys).orderBy("day")
    reverse_window = Window.partitionBy(keys).orderBy(desc("day"))
    prev_closing = lag("closing").over(history_window)
    is_carried_over = prev_closing.isNotNull() & equal_null(
        prev_closing[value_col], f"opening.{value_col}"
    )
    change_count = col("runs") - col("carried")
    first_change_at = when(col("carried") == 1, col("second_run_at")).otherwise(
        col(f"opening.{ts_col}")
    )
    daily_df = daily_df.withColumn("carried", is_carried_over.cast("int")).select(
        *keys,
        "day",
        "carried",
        (F.sum(change_count).over(history_window) - change_count).alias(
            "earlier_versions"
        ),
        F.min(first_change_at)
        .over(reverse_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_later"),
    )
    return (
        runs_df.join(daily_df, [*keys, "day"])
        .filter("run > carried")
        .select(
            *keys,
            expr("earlier_versions + run - carried").alias("version"),
            value_col,
            col(ts_col).alias("valid_from"),
            coalesce("next_today", "next_later").alias("valid_to"),
        )
    )


def sessionize(
    df: DataFrame, keys: list[str], gap: timedelta, count_cols: list[str]
) -> DataFrame:
    """Merge each key's intervals (`started_at`, `ended_at`) at most `gap` apart into sessions.

    `count_cols` are summed. A single event is a zero-length interval, and sessions can be merged
    again with later events. Intervals that start in the same `gap`-sized time bucket always share a
    session, so they are pre-aggregated and the window processes at most one row per bucket.
    """
    gap_micros = gap // timedelta(microseconds=1)
    start = unix_micros("started_at")
    end = unix_micros("ended_at")
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(count_col).alias(count_col) for count_col in count_cols),
    ]
    buckets_df = df.groupBy(*keys, (start - pmod(start, gap_micros)).alias("slot")).agg(
        *agg_exprs
    )
    time_window = Window.partitionBy(keys).orderBy("slot")
    prev_max_end = F.max(end).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn("after_gap", start - prev_max_end > gap_micros)
        .withColumn("burst", count_if("after_gap").over(time_window))
        .groupBy(*keys, "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )
