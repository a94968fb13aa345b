"""Select the top N rows per key, treating nulls as the lowest values.

Spark also applies the rank limit before the shuffle, so a hot key emits few rows per map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number

Columns = Sequence[Column | str]


def top_n_per_key(df: DataFrame, keys: Columns, order_by: Columns, n: int) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by`, with a 1-based `rank` column."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def greatest_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order_by` values."""
    return top_n_per_key(df, keys, [desc(column) for column in order_by], 1).drop(
        "rank"
    )


def greatest_per_key_sql(
    query: str, keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build the SQL equivalent of `greatest_per_key` over the result of `query`."""
    window = f"partition by {', '.join(keys)} order by {' desc, '.join(order_by)} desc"
    ranked = f"select *, row_number() over ({window}) as rank from ({query})"
    return f"select * except (rank) from ({ranked}) where rank = 1"


def least_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order_by` values."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank")
