"""Helpers for computing ratios and filling null counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, when

from belfry.functions.columns import as_column


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return the ratio of two counts rounded half up, or null if the denominator is 0.

    Rounding uses integer arithmetic. As a double, 23/40 is just below 0.575 and could give 0.57.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale = 10**decimals
    scaled_ratio = call_function(
        "div", numerator * (2 * scale) + denominator, denominator * 2
    )
    return when(denominator != 0, scaled_ratio / scale)


def zero_if_null(*count_cols: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that fills outer-join nulls in `count_cols` with 0."""
    return {name: coalesce(name, lit(0)) for name in count_cols}
