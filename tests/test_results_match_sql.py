"""Check that every job with an exact SQL equivalent matches its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from portillon.jobs import discover_jobs
from portillon.operators.windows import MIN_SPLIT_ROWS
from tests.helpers import assert_matches_sql, get_job_sql

# Force large-table query plans on the edge-case data: disable broadcast joins and split large window partitions.
SESSION_OPTIONS = {
    "small_dir": {},
    "awkward_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SPLIT_ROWS: "1"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SESSION_OPTIONS)
def comparisons(spark, request):
    """Yield a comparison future for each selected job. Jobs this small mostly wait, so they run concurrently."""
    source_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for name, value in SESSION_OPTIONS[request.param].items():
        session.conf.set(name, value)

    def assert_job_matches_sql(job):
        assert_matches_sql(job(session, source_dir), get_job_sql(job), source_dir)

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {
            job: pool.submit(assert_job_matches_sql, job)
            for job in dict.fromkeys(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_job_sql(job)]
)
def test_result_matches_sql(comparisons, job):
    comparisons[job].result()
