"""Data skipping for looking up a batch's keys in a large Parquet table.

The keys are pushed down to the scan as a predicate. Spark then prunes partitions by value, and
Parquet row groups by their statistics, dictionaries and Bloom filters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from belfry.operators.joins import null_safe_join

# Maximum number of distinct keys in an IN predicate. Above this, a min/max range is used.
MAX_LISTED_KEYS = 10_000


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Bloom filter writer options that keep false positives rare for the largest IN list."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": str(0.1 / MAX_LISTED_KEYS),
        f"parquet.bloom.filter.candidates.number#{column}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(8 << 20),
    }


def semi_join_stored(
    stored_df: DataFrame, wanted: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of `stored_df` whose `keys` appear in `wanted`, using null-safe equality.

    Data skipping uses the first key. `wanted` is evaluated more than once; if it is small, Spark
    broadcasts it to avoid shuffling the stored rows.
    """
    candidates_df = stored_df.filter(_build_skipping_predicate(wanted, keys[0]))
    return null_safe_join(
        candidates_df, wanted.select(keys).distinct(), keys, "left_semi"
    )


def anti_join_stored(
    batch_df: DataFrame, stored_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of `batch_df` whose `keys` are not in `stored_df`.

    The lookup uses `semi_join_stored`, so the same data skipping and caveats apply.
    """
    return null_safe_join(
        batch_df,
        semi_join_stored(stored_df.select(keys), batch_df, keys),
        keys,
        "left_anti",
    )


def _build_skipping_predicate(wanted: DataFrame, key: str) -> Column:
    values = [row[0] for row in wanted.select(key).distinct().take(MAX_LISTED_KEYS + 1)]
    if len(values) > MAX_LISTED_KEYS:
        return col(key).between(*wanted.agg(F.min(key), F.max(key)).first()) | isnull(
            key
        )
    in_predicate = col(key).isin([value for value in values if value is not None])
    return in_predicate | isnull(key) if None in values else in_predicate
