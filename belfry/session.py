"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("belfry").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Split skewed join partitions even if that adds a shuffle downstream.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # The JVM won't JIT-compile larger methods, so skip whole-stage codegen for wide projections.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            # A build compiles far more distinct stages than the default cache size of 100.
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Let identical stages reuse one compiled class, regardless of their position in a plan.
            "spark.sql.codegen.useIdInClassName": "false",
            # No job adds custom classes, so avoid class lookups on the driver during compilation.
            "spark.sql.artifact.isolation.enabled": "false",
            # AQE regenerates the plan description after every stage, and only listeners use it.
            "spark.sql.ui.explainMode": "simple",
            # Recording the Python call site of every column expression dominates planning time.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(config or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool so that small Spark jobs share the cluster."""
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
