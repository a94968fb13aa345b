"""Run a streaming query until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> None:
    """Call `process_batch` with each micro-batch that is new since the last run, and its id.

    Progress is saved in `<folder>/checkpoint`. An interrupted batch is replayed with the same rows
    and batch id.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
