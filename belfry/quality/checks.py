"""The four generic check types for any table. Only `find_missing_values` checks for nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, xxhash64

from belfry.scratch import materialize


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of `keys` that occur in more than one row, with their `row_count`."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).filter("row_count > 1")


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `keys` of rows whose key hash is not unique, a superset of the true duplicates.

    When duplicates are rare, only the hashes are shuffled. `df` is scanned twice.
    """
    hashed_df = df.select(*keys, xxhash64(*keys).alias("_hash"))
    duplicate_hashes = materialize(
        find_duplicate_keys(hashed_df, ["_hash"]).select("_hash"), "repeated-hashes"
    )
    return hashed_df.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")


def count_duplicate_variants(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate `key_value` with its `row_count` and distinct row count (`variants`)."""
    return (
        df.filter(isnotnull(key))
        .groupBy(df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(col(key).cast("string").alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
    )


def find_missing_values(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return df.filter(isnull(column))


def find_disallowed_values(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return rows where `column` has a non-null value outside `allowed_values`."""
    return df.filter(~col(column).isin(*allowed_values))


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each `foreign_key` value with no parent row as `missing_key`, with its `row_count`."""
    return (
        child_df.groupBy(col(foreign_key).alias("missing_key"))
        .agg(count(foreign_key).alias("row_count"))
        .filter("row_count > 0")
        .join(
            parent_df.select(col(parent_key).alias("missing_key")),
            "missing_key",
            "left_anti",
        )
    )
