"""Pipeline steps: descriptors that apply a model on first access and memoize the result."""

from collections.abc import Callable
from concurrent.futures import Future
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc

from belfry.scratch import materialize
from belfry.session import run_concurrently
from belfry.settings import DEFAULT_SETTINGS, Settings
from belfry.sources.raw import RawTables, read_raw
from belfry.sources.tables import Table


class Pipeline:
    """Base class that evaluates and memoizes `Step` attributes over the raw tables in `data_dir`.

    An instance reflects one snapshot of the raw tables and is thread-safe. Subclasses use
    `also_shared` to materialize any additional steps that they read more than once.
    """

    also_shared: frozenset[str] = frozenset()

    def __init__(
        self,
        spark: SparkSession,
        data_dir: RawTables,
        settings: Settings = DEFAULT_SETTINGS,
        output_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.output_dir = output_dir
        self._results: dict[str, Future[DataFrame]] = {}

    def once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Run `compute` once per `name`; later callers get the same result or exception."""
        new_future: Future[DataFrame] = Future()
        future = self._results.setdefault(name, new_future)
        if future is new_future:
            try:
                new_future.set_result(compute())
            except BaseException as error:
                new_future.set_exception(error)
        return future.result()

    def is_started(self, name: str) -> bool:
        """Return whether evaluation of the named step has started."""
        return name in self._results

    def raw(self, table: str) -> DataFrame:
        """Read a raw table."""
        return read_raw(self.spark, self.data_dir, table)

    def named(self, name: str) -> DataFrame:
        """Return the result of the named step."""
        return getattr(self, name)

    def together(self, *names: str) -> list[DataFrame]:
        """Return the results of the named steps, evaluating independent steps concurrently."""
        not_started = [name for name in names if not self.is_started(name)]
        run_concurrently(self.spark, self.named, not_started)
        return [self.named(name) for name in names]


class Step:
    """A descriptor that applies `model` to `inputs`: other steps or callables taking the pipeline.

    A step evaluates to a lazy DataFrame unless it is `shared`. Shared steps have multiple consumers
    and are materialized in the shared scratch directory to avoid recomputation.
    """

    def __init__(
        self,
        model: Callable[..., DataFrame],
        *inputs: "Step | Callable[[Steps], Any]",
        shared: bool = False,
    ) -> None:
        self.model = model
        self.inputs = inputs
        self.shared = shared

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(
        self, pipeline: Pipeline | None, owner: type | None = None
    ) -> DataFrame:
        if pipeline is None:
            return self
        return pipeline.once(
            self.name,
            lambda: self.keep(pipeline, self.model(*self._arguments(pipeline))),
        )

    def keep(self, pipeline: Pipeline, df: DataFrame) -> DataFrame:
        """Return the model output for downstream steps, materializing it if this step is shared."""
        is_shared = self.shared or self.name in pipeline.also_shared
        return materialize(df, self.name) if is_shared else df

    def _arguments(self, pipeline: Pipeline) -> list[Any]:
        pipeline.together(
            *(source.name for source in self.inputs if isinstance(source, Step))
        )
        return [
            (
                pipeline.named(source.name)
                if isinstance(source, Step)
                else source(pipeline)
            )
            for source in self.inputs
        ]


class PublishedStep(Step):
    """A step that is written as a table in its `layer` when `output_dir` is set.

    `key` lists the primary key columns. Large tables are partitioned by the month of the date
    returned by `dated_by`. Any `storage_options` are passed through to `Table`.
    """

    def __init__(
        self,
        model: Callable[..., DataFrame],
        *inputs: Step | Callable[[Pipeline], Any],
        key: list[str],
        layer: str = "core",
        dated_by: Callable[[], Column] | None = None,
        shared: bool = False,
        **storage_options: Any,
    ) -> None:
        super().__init__(model, *inputs, shared=shared)
        self.key = key
        self.layer = layer
        self.dated_by = dated_by
        self.storage = storage_options

    def table(self, spark: SparkSession, output_dir: str) -> Table:
        """Return this step's table under the warehouse directory `output_dir`."""
        path = f"{output_dir}/{self.layer}/{self.name}"
        if self.dated_by is None:
            return Table(spark, path, **self.storage)
        return Table(
            spark, path, "month", trunc(self.dated_by(), "month"), **self.storage
        )

    def keep(self, pipeline: Pipeline, df: DataFrame) -> DataFrame:
        if pipeline.output_dir is None:
            return super().keep(pipeline, df)
        return self.table(pipeline.spark, pipeline.output_dir).replace(df).read()
