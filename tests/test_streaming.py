"""Tests that streaming jobs match their batch results regardless of batching or restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from belfry.jobs import JOBS
from tests.definitions import build_reference_sql
from tests.messy import generate_messy_tables
from tests.support import assert_matches_sql, utc, write_tables

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
OLD_TIMESTAMP = utc("2020-01-01").timestamp()


def split_into_three_batches(tables: dict[str, list]) -> list[dict[str, list]]:
    """Split rows randomly into three batches. The roster is static, so it all goes in the first."""
    roster = tables.pop("sheet_roster")
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    batches = [
        {name: rows[offset::3] for name, rows in tables.items()} for offset in range(3)
    ]
    batches[0]["sheet_roster"] = roster
    return batches


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_after_failure_before_checkpoint_commit_is_idempotent(
    spark, tmp_path, monkeypatch, name
):
    first, second, third = split_into_three_batches(generate_messy_tables(seed=2))
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "output")
    write_tables(raw_dir, **first)
    data_dir = write_tables(raw_dir, **second)
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_second_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped")

        return original_foreach_batch(writer, process_then_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", fail_after_second_batch)
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1)

    write_tables(raw_dir, **third)
    for late_file in raw_dir.glob("*/part-2.parquet"):
        os.utime(late_file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    result = JOBS[name](spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(result.toArrow(), build_reference_sql(name), data_dir)
