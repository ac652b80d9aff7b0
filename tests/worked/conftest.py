import pytest

from portillon.jobs import discover_jobs
from tests.helpers import write_sources


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that writes source tables to a new directory, runs the named job and collects its rows."""

    def run_and_collect(job_name, options=None, **tables):
        source_dir = write_sources(tmp_path_factory.mktemp(job_name), **tables)
        return discover_jobs()[job_name](spark, source_dir, **(options or {})).collect()

    return run_and_collect
