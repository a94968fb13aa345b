"""Test helpers for building small raw tables and comparing results."""

import itertools
import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from belfry.sources.schemas import RAW_TABLES

Record = dict[str, Any]

_raw_ids = itertools.count()


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_loaded_row(
    extracted_at: str = "2026-01-01", generation: int = 1, **columns: Any
) -> Record:
    """Build a raw table row with load metadata."""
    metadata = {"extracted_at": utc(extracted_at), "generation": generation}
    return {"raw_id": f"raw-{next(_raw_ids):07d}", **metadata, **columns}


def make_resource_row(
    record_type: str,
    record_id: int | str,
    links: dict[str, Any] | None = None,
    extracted_at: str = "2026-01-01",
    generation: int = 1,
    **attributes: Any,
) -> Record:
    """Build a raw row for one extracted version of a JSON resource."""
    relationships = {
        name: {"data": {"id": target_id}} for name, target_id in (links or {}).items()
    }
    return make_loaded_row(
        extracted_at,
        generation,
        id=str(record_id),
        type=record_type,
        attributes=json.dumps(attributes),
        relationships=json.dumps(relationships),
    )


def make_sheet_rows(columns: str, *rows: tuple[str | None, ...]) -> list[Record]:
    """Build worksheet rows by mapping values to `columns` in order, leaving the rest unset."""
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def write_tables(data_dir: Path, **tables: list[Record]) -> str:
    """Append a Parquet file to each raw table in `data_dir`; omitted tables get an empty file."""
    for table_name, schema in RAW_TABLES.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            tables.get(table_name, []), to_arrow_schema(schema)
        )
        pq.write_table(
            arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def make_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    arrow_table = df.select(*(columns or ["*"])).toArrow()
    return [tuple(record.values()) for record in arrow_table.to_pylist()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each value of the unique `key` column to one column's value, or a tuple for several."""
    rows = collect_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def assert_matches_sql(actual_table: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql` over `data_dir`."""
    with duckdb.connect() as conn:
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"create view {name} as select * from '{file_pattern}'")
        conn.execute(f"create table expected as {sql}")
        conn.register("actual", actual_table)

        def get_schema(table_name: str) -> list[tuple[str, str]]:
            return [
                column[:2]
                for column in conn.execute(f"describe {table_name}").fetchall()
            ]

        def fetch_rows(table_name: str) -> Counter:
            select_exprs = (
                f'round("{name}", 9)' if data_type == "DOUBLE" else f'"{name}"::varchar'
                for name, data_type in get_schema(table_name)
            )
            return Counter(
                conn.execute(
                    f"select {', '.join(select_exprs)} from {table_name}"
                ).fetchall()
            )

        assert get_schema("actual") == get_schema("expected"), (
            get_schema("actual"),
            get_schema("expected"),
        )
        actual = fetch_rows("actual")
        expected = fetch_rows("expected")
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"extra rows {extra[:3]}, missing rows {missing[:3]}"
