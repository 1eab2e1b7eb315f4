"""Check that each job with a reference SQL query matches its result and uses no cross join."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from coldshelf.jobs import expected_sql
from coldshelf.jobs.registry import discover_jobs
from tests.support import assert_matches_sql, get_physical_plan

SQL_JOB_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in (resources.files("coldshelf.jobs") / "sql").iterdir()
)


def check(spark, job, data_dir):
    result_df = discover_jobs()[job](spark, data_dir)
    assert_matches_sql(result_df, data_dir, expected_sql(job))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, odd_dir):
    """Run the selected checks concurrently, since a single small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, data): pool.submit(check, spark, job, data_dirs[data])
        for job, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("job", SQL_JOB_NAMES)
def test_job_matches_reference_sql(checks, job, data):
    checks[job, data].result()
