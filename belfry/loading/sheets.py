"""Load the workbook's tabs from their CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, expr, greatest, inline, length, lit

from belfry.functions.text import trimmed
from belfry.operators.joins import union_all
from belfry.sources.files import read_csv
from belfry.sources.schemas import SHEET_TABLES


def load_tabs(spark: SparkSession, files_dir: str) -> dict[str, DataFrame]:
    """Read each `<files_dir>/<tab>` as strings and register it as a temp view named after the tab.

    Columns are mapped by position because the workbook's maintainers may rename the headers.
    """
    tabs = {
        name: read_csv(spark, f"{files_dir}/{name}", schema, strict=False)
        for name, schema in SHEET_TABLES.items()
    }
    for name, df in tabs.items():
        df.createOrReplaceTempView(name)
    return tabs


def profile_tabs(tabs: dict[str, DataFrame]) -> DataFrame:
    """Profile column completeness for each tab to help detect moved or emptied columns."""
    return union_all(_profile_tab(name, df) for name, df in tabs.items())


def _profile_tab(tab_name: str, df: DataFrame) -> DataFrame:
    lengths = df.withColumns({name: length(trimmed(name)) for name in df.columns})
    column_stats = [
        expr(
            f"struct('{name}' as column_name, {position}L as position,"
            f" count_if({name} > 0) as filled_cells, coalesce(sum({name}), 0) as total_chars)"
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    non_empty_row_count = count_if(greatest(*df.columns) > 0)
    return (
        lengths.agg(
            non_empty_row_count.alias("data_rows"), array(column_stats).alias("columns")
        )
        .select(lit(tab_name).alias("tab"), "data_rows", inline("columns"))
        .select(
            "tab", "column_name", "position", "data_rows", "filled_cells", "total_chars"
        )
    )
