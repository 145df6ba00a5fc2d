"""Every job with an exact result returns the same rows as its reference DuckDB statement."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from camtally import jobs
from camtally.statements import result_statements
from tests.support import assert_matches_statement

STATEMENTS = result_statements()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently per dataset, since small jobs are mostly idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def compare(name, data_dir):
        assert_matches_statement(
            getattr(jobs, name)(spark, data_dir), data_dir, STATEMENTS[name]
        )

    pool = ThreadPoolExecutor(6)
    yield cache(
        lambda data_dir: {
            name: pool.submit(compare, name, data_dir) for name in job_names
        }
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, data_dir, name):
    comparisons(data_dir)[name].result()
