"""Point-in-interval joins and counts for dates and date ranges that share a key.

Both bounds are inclusive. An interval is open-ended if its end is null, and empty if its start is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    date_add,
    inline,
    isnull,
    lit,
    struct,
)

from belfry.operators.joins import salted_join, union_all


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    end_col: str,
    bare_spans: DataFrame | None = None,
) -> DataFrame:
    """Join each point to every interval with the same key that contains its `date_col`.

    Intervals are counted per key before the join. To make that cheaper, pass `bare_spans`: the
    same intervals before any expensive columns were joined on.
    """
    point_date = col(date_col)
    interval_keys = (
        None
        if bare_spans is None
        else _filter_nonempty_intervals(bare_spans, start_col, end_col)
    )
    return salted_join(
        points,
        _filter_nonempty_intervals(intervals, start_col, end_col),
        [key],
        right_keys=interval_keys,
    ).filter(
        (point_date >= col(start_col))
        & (isnull(end_col) | (point_date <= col(end_col)))
    )


def count_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Count the intervals `covering` each distinct `key` and `date_col` in `points`.

    Uses a sweep line instead of a join. Interval starts and ends are aggregated to a net change
    per day and cumulatively summed, so a window partition has at most one row per calendar day.
    """
    start_event = struct(col(start_col).alias(date_col), lit(1).alias("change"))
    end_event = struct(date_add(end_col, 1).alias(date_col), lit(-1).alias("change"))
    changes = _filter_nonempty_intervals(intervals, start_col, end_col).select(
        key, inline(array(start_event, end_event))
    )
    daily_changes = (
        union_all(
            [
                points.select(key, date_col, lit(True).alias("is_point")),
                changes.dropna(),
            ]
        )
        .groupBy(key, date_col)
        .agg(bool_or("is_point").alias("is_point"), F.sum("change").alias("change"))
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = daily_changes.withColumn(
        "covering", coalesce(F.sum("change").over(window), lit(0))
    )
    return running_totals.filter("is_point").select(key, date_col, "covering")


def _filter_nonempty_intervals(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Filter to intervals that cover at least one day."""
    return intervals.filter(col(start_col) <= coalesce(end_col, start_col))
