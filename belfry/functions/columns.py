"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def expression_property(build: Callable[[Any], Any]) -> property:
    """Create a property that caches a frozen object's column expressions per Spark context.

    Every column operation is a JVM call, and a wide table requires thousands of them.
    """
    cached_build = lru_cache(maxsize=1024)(lambda obj, _context: build(obj))
    return property(
        lambda obj: cached_build(obj, SparkContext.getOrCreate()), doc=build.__doc__
    )


def as_sql(column: Column) -> str:
    """Render a column expression as SQL that a view can store and re-resolve at query time."""
    return SparkSession.active()._jsparkSession.expression(column._jc).sql()


def build_select_list(columns: Iterable[tuple[str, Column]]) -> str:
    """Build a SQL select list from `(alias, expression)` pairs."""
    return ", ".join(f"{as_sql(column)} as `{name}`" for name, column in columns)
