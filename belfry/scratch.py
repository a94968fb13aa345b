"""Shared storage for intermediate results and for tables with no explicit output location."""

import tempfile
import threading
import uuid
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from belfry.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="belfry-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/belfry/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return output_dir or new_folder_path(spark, "output")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for files that are deleted on application exit."""
    return f"{_get_scratch_folder(spark, get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder as Parquet and return a DataFrame that reads it back.

    Unlike a cache, the files survive executor loss, support column pruning, and give the optimizer
    actual size statistics for choosing join strategies. They are deleted on application exit.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the value of each aggregate in `metrics`."""
    materialized = materialize(df, label)
    return materialized, dict(
        zip(metrics, materialized.agg(*metrics.values()).collect()[0], strict=True)
    )


@lru_cache(maxsize=8)
def _get_scratch_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, f"{shared}/belfry").create_scratch()
