"""Join and union helpers, including null-safe, skew-safe and salted joins."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    equal_null,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from belfry.scratch import materialize

# Maximum and minimum worthwhile salt bucket sizes, in rows per key and join side.
ROWS_PER_SALT_BUCKET = 1_000
_MIN_ROWS_PER_SALT_BUCKET = 100


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform an inner or left equi-join that treats null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (equal_null(key, alias) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_safe_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    row_id: str | None = None,
) -> DataFrame:
    """Join `df`, which may have skewed or null keys, to a `lookup` table with few rows per key.

    Adaptive query execution (AQE) splits a hot key only if both join sides come directly from a
    shuffle, rather than from, say, an aggregation on that key. Adding the key's hash to the join
    keys forces that shuffle. Rows with a null key never match, and are salted by `row_id` if given.
    """
    key_hash = salted_hash = xxhash64(*keys)
    if row_id:
        has_null_key = reduce(operator.or_, map(isnull, keys))
        salted_hash = when(has_null_key, xxhash64(row_id)).otherwise(key_hash)
    return (
        df.withColumn("_hash", salted_hash)
        .join(lookup.withColumn("_hash", key_hash), ["_hash", *keys], how)
        .drop("_hash")
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across the whole cluster before a step that multiplies rows.

    Spark sizes tasks by their input, so a small input with a large fan-out would run in one task.
    """
    return df.repartition(_get_partition_count(df), *keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many inner equi-join, salting hot keys to spread them across tasks.

    Spark plans joins by input size, but here a modest input can produce a huge output. The output
    size is therefore computed first, so both inputs should be cheap to scan. Each side of a hot
    key is then split into salt buckets, and each pair of left and right buckets gets its own
    shuffle key. A bucket pair produces at most about one task's share of the output. A key is hot
    if either side exceeds the bucket size. Other keys are not replicated.

    If `right` is expensive, pass any DataFrame with the same keys as `right_keys` to count instead.
    """
    right_to_count = right if right_keys is None else right_keys
    tagged_keys = left.selectExpr(*keys, "true as _is_left").union(
        right_to_count.selectExpr(*keys, "false")
    )
    key_counts = tagged_keys.groupBy(keys).agg(
        expr("count_if(_is_left) as _lefts"), expr("count_if(not _is_left) as _rights")
    )
    pair_count = expr("double(_lefts) * _rights")
    larger_side_rows = greatest("_lefts", "_rights")
    key_counts = key_counts.dropna().filter(pair_count > 0)
    total_pairs, max_key_rows = (
        key_counts.agg(F.sum(pair_count), F.max(larger_side_rows))
        .fillna(0)
        .collect()[0]
    )
    if total_pairs <= rows_per_slice**2:
        return left.join(right, keys)
    target_bucket_size = math.isqrt(int(total_pairs) // _get_partition_count(left))
    rows_per_slice = min(
        rows_per_slice, max(target_bucket_size, _MIN_ROWS_PER_SALT_BUCKET)
    )
    if max_key_rows <= rows_per_slice:
        return repartition_for_fanout(left, *keys).join(
            repartition_for_fanout(right, *keys), keys
        )

    hot_keys = materialize(
        key_counts.filter(larger_side_rows > rows_per_slice), "hot-keys"
    )
    salted_keys = [*keys, "_lefts_slice", "_rights_slice"]

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            ceil(coalesce(side, lit(1)) / rows_per_slice)
            for side in (this_side, other_side)
        )
        salted = df.join(hot_keys, keys, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_buckets).alias(f"{this_side}_slice"),
            explode(sequence(lit(0), num_other_buckets - 1)).alias(
                f"{other_side}_slice"
            ),
        )
        return repartition_for_fanout(salted, *salted_keys)

    joined = add_salt(left, "_lefts", "_rights").join(
        add_salt(right, "_rights", "_lefts"), salted_keys
    )
    return joined.drop("_lefts_slice", "_rights_slice")


def _get_partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
