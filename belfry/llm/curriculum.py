"""Source mixing with a time-varying curriculum, using only built-in Spark functions.

Training runs from position 0 to position 1. A source's schedule defines its weight at evenly spaced
positions, with linear interpolation in between. The total area under the schedule determines the
source's target word count, and the area up to a position determines its cumulative target there.
Each source's documents are queued in a seeded random order that repeats on every pass, and each
document is placed where the cumulative target reaches its midpoint. Sorting by that position gives
the training order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc,
    element_at,
    explode,
    forall,
    greatest,
    isnan,
    least,
    lit,
    raise_error,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from belfry.llm.texts import pack_row, unpack_row, sanitize_text, word_count
from belfry.operators.joins import null_safe_join
from belfry.scratch import materialize

_PLAN_COLUMNS = ("size", "source_size", "target", "positions")


@dataclass(frozen=True)
class Budget:
    """Size and sampling settings for a data mix.

    Attributes:
        share: Target word count of the mix, as a multiple of the corpus word count.
        max_passes: Maximum number of times a document may be used. Any shortfall from a source
            reaching this limit is redistributed among the other sources by weight.
        seed: Random seed for the document order within each source.
    """

    share: float = 1.5
    max_passes: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_passes < 1:
            raise ValueError(
                "share must not be negative, and max_passes must be at least 1"
            )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, ordered by code point with nulls last."""
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", choices[index % len(schedules)])
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: Budget = Budget(),
    keep_text: bool = True,
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and `positions`.

    `positions` has one training position per use of the document and may be empty. A source's
    sampled word count matches its target to within half the size of its longest document.

    `schedules` must have one row per `source` with at least two non-negative `weights`. A null
    source is treated like any other, and a source without a schedule gets a target of 0. Texts that
    are null or contain no words are never sampled. Duplicate rows count as separate documents.

    The plan depends only on the rows and the seed, not on partitioning. Only rows with the same ID
    and text tie in the ordering, and those ties are broken arbitrarily. Empty input yields empty
    output. Other columns pass through unless their names collide with an output column. If
    `keep_text` is false, the `text` column is dropped after its words are counted.
    """
    row = pack_row() if keep_text else struct("*").dropFields("text").alias("row")
    return unpack_row(_build_plan(docs, row, schedules, budget), *_PLAN_COLUMNS)


def build_mix(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Return one row per document use planned by `plan_mix`, range-sorted by `position`."""
    plan = _build_plan(docs, pack_row(), schedules, budget)
    exploded = plan.select("row", explode("positions").alias("position"))
    return unpack_row(exploded, "position").orderBy("position", "source", "doc_id")


def _build_plan(
    docs: DataFrame, row: Column, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Return `row` and the plan columns, materializing rows with their size to count words once.

    To avoid windowing over an entire source, documents are bucketed by the leading bits of their
    random sort key. A document's word offset is the total size of all earlier buckets plus that of
    the preceding documents in its own bucket.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64(lit(budget.seed), "doc_id", "text")
    size = word_count(sanitize_text()).alias("size")
    keyed = materialize(
        docs.select(row, "source", size, sort_key.alias("ticket")), "queue"
    )
    keyed = keyed.withColumn(
        "number", shiftright("ticket", 62 - num_partitions.bit_length())
    )
    # A single string bucket key lets the join and the window below share one shuffle.
    keyed = keyed.withColumn("piece", concat_ws(":", "number", "source"))

    buckets = keyed.groupBy("source", "number", "piece").agg(
        F.sum("size").alias("words")
    )
    buckets = materialize(buckets, "queue-pieces")
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = null_safe_join(
        sources, _integrate_schedules(schedules), ["source"], "left"
    )
    sources = _with_targets(sources, budget)
    buckets = buckets.select(
        "piece",
        "source",
        _exclusive_running_sum("words", "source", "number").alias("piece_start"),
    )
    buckets = null_safe_join(buckets, sources, ["source"], "inner").drop("source")

    midpoint = (
        col("piece_start")
        + _exclusive_running_sum("size", "piece", "ticket")
        + col("size") / 2
    )
    offsets = transform(
        sequence(lit(0), lit(budget.max_passes - 1)),
        lambda pass_idx: pass_idx * col("source_size") + col("middle"),
    )
    selected = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        selected,
        lambda offset: _position_at_area(offset / col("target") * col("weight")),
    )
    joined = keyed.join(buckets, "piece").withColumn("middle", midpoint)
    return joined.withColumn("positions", positions).select("row", *_PLAN_COLUMNS)


def _exclusive_running_sum(value: str, group: str, order: str) -> Column:
    window = (
        Window.partitionBy(group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - col(value)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add `areas`, each schedule's cumulative integral at every point, by the trapezoidal rule."""
    weights = col("weights")
    num_steps = F.size(weights) - 1
    is_valid = (num_steps > 0) & forall(
        weights, lambda weight: (weight >= 0) & ~isnan(weight)
    )
    areas = aggregate(
        sequence(lit(0), num_steps - 1),
        array(lit(0.0)),
        lambda acc, step: array_append(
            acc, acc[step] + (weights[step] + weights[step + 1]) / 2 / num_steps
        ),
    )
    error = raise_error(lit("a schedule needs two or more weights, none negative"))
    return schedules.select(
        "source", weights, when(is_valid, areas).otherwise(error).alias("areas")
    )


def _with_targets(sources: DataFrame, budget: Budget) -> DataFrame:
    """Add the mean `weight` and `target` word count to a DataFrame with one row per source.

    Sources reach their limits in ascending order of limit / weight. For each source, assuming that
    all earlier ones are capped gives a candidate rate of words per unit weight for the rest. The
    true rate is the maximum candidate, so no iterative redistribution is needed.
    """
    weight = col("weight")
    limit = col("source_size") * budget.max_passes
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide(limit, weight), "source")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = Window.orderBy(try_divide(limit, weight).desc(), desc("source"))
    allocated = coalesce(F.sum(when(weight > 0, limit)).over(preceding_window), lit(0))
    total_target = F.sum("source_size").over(global_window) * float(budget.share)
    rate = coalesce(F.max("rate").over(global_window), lit(0.0))
    return (
        sources.withColumn("weight", coalesce(element_at("areas", -1), lit(0.0)))
        .withColumn(
            "rate",
            try_divide(total_target - allocated, F.sum(weight).over(desc_window)),
        )
        .withColumn("target", least(limit.cast("double"), rate * weight))
        .drop("rate")
    )


def _position_at_area(area: Column) -> Column:
    """Find the position where a schedule's piecewise-quadratic integral reaches `area` (> 0)."""
    weights, areas = col("weights"), col("areas")
    num_steps = F.size(weights) - 1
    step = F.size(F.filter(areas, lambda cumulative_area: cumulative_area < area)) - 1
    height = weights[step]
    slope = weights[step + 1] - weights[step]
    remaining_area = (area - areas[step]) * num_steps
    end_height = sqrt(greatest(height * height + 2 * slope * remaining_area, lit(0.0)))
    return (step + 2 * remaining_area / (height + end_height)) / num_steps
