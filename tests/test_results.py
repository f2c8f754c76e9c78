"""Compare each job's output with its reference SQL, where the result can be specified exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortcast.cli import jobs
from cohortcast.result_sql import has_result_sql
from tests.support import assert_same_table, sql_result

JOBS = {name: job for name, job in jobs().items() if has_result_sql(name)}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on this small dataset."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, str(sample_dir)).toArrow(), JOBS[name])
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_reference_sql(results, sample_dir, name):
    expected = sql_result(sample_dir, name)
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
