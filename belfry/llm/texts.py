"""Column expressions shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the `row` struct and append `result_cols`, which replace fields of the same name."""
    names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)
