"""Helpers for running this package's vectorized array code in Spark tasks."""

import io
import itertools
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from belfry.scratch import new_scratch_path
from belfry.sources.folders import Folder

# Intermediate arrays are many times larger than the input text, so tasks process it in slices.
SLICE_SIZE = 1 << 19
# Fixed per-row overhead added to the text size, which also bounds the number of rows per slice.
_ROW_SIZE = 512


def map_values(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply `func` as an Arrow UDF to non-null strings, lists, or structs with a `text` field."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in _iter_slices(batch, slice_size)
            )

    ship_library(spark)
    return arrow_udf(apply_in_slices, result_type)(column)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `func` via `mapInArrow` to batches of about `slice_size` bytes of non-null `text`."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in _iter_slices(batch["text"], slice_size)
        )

    ship_library(df.sparkSession)
    return df.mapInArrow(apply_in_slices, schema)


@lru_cache(maxsize=8)
def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so it does not have to be installed on them."""
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder, _, name = f"{new_scratch_path(spark, package.name)}.zip".rpartition("/")
    Folder(spark, folder).create_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")


def _iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Yield consecutive slices of about `size` bytes or list items, without splitting any value."""
    if pa.types.is_struct(values.type):
        values = values.field("text")
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).to_numpy().astype(np.int64) + _ROW_SIZE)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
        len(values),
    ]
    for start, end in itertools.pairwise(boundaries if len(values) else []):
        yield slice(start, end)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
