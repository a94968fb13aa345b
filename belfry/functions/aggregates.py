"""Aggregates that select a value by sort order. Like `max`, they support partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, when


def last_non_null(value_col: str, order_by: list[str]) -> Column:
    """Return the last non-null `value_col` in a group sorted by `order_by`, nulls first."""
    return F.max(when(isnotnull(value_col), struct(*order_by, value_col)))[value_col]
