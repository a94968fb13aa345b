"""Readers for the raw tables, each a file or directory at `<data_dir>/<table>.parquet`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from belfry.sources.schemas import RAW_TABLES

# A directory of raw tables, or a mapping of table name to DataFrame for other sources.
RawTables = str | Mapping[str, DataFrame]

# Columns that trace a row of a loaded table back to its delivery.
LINEAGE_COLUMNS = ("raw_id", "extracted_at")


def read_raw(spark: SparkSession, data_dir: RawTables, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    if isinstance(data_dir, Mapping):
        return data_dir[table].to(RAW_TABLES[table])
    return spark.read.schema(RAW_TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def register_raw_view(spark: SparkSession, data_dir: RawTables, table: str) -> str:
    """Register a view of a raw table with its declared types, and return the view's name.

    A DataFrame caches its initial file listing, so file-backed tables are registered as SQL views,
    which refresh the listing on every query.
    """
    view_name = f"raw_{table}"
    if isinstance(data_dir, Mapping):
        read_raw(spark, data_dir, table).createOrReplaceTempView(view_name)
        return view_name
    path = f"{data_dir}/{table}.parquet"
    existing_columns = {name.lower() for name in spark.read.parquet(path).columns}
    select_list = ", ".join(
        f"cast({name if name in existing_columns else 'null'} as {data_type}) as {name}"
        for name, data_type in read_raw(spark, data_dir, table).dtypes
    )
    source = f"parquet.`{path.replace('`', '``')}`"
    spark.sql(
        f"create or replace temporary view {view_name} as select {select_list} from {source}"
    )
    return view_name


def stream_raw(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a stream that picks up new files as they arrive."""
    # By default, the file source ignores files more than a week older than the latest one seen.
    reader = spark.readStream.schema(RAW_TABLES[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file through a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")
