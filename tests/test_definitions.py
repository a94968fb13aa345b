"""Tests that each job with reference SQL exactly matches that query's result in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from belfry.jobs import JOBS
from tests.definitions import build_reference_sql, find_sql_files
from tests.support import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in find_sql_files()]


@pytest.fixture(scope="module", params=["messy", "sample"])
def data_dir(request, messy_dir, sample_data) -> str:
    return messy_dir if request.param == "messy" else str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected jobs, run concurrently since jobs on small tables mostly wait."""

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(name, results, data_dir):
    assert_matches_sql(results[name].result(), build_reference_sql(name), data_dir)
