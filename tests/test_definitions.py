"""Compare each job that has an exact result with its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skerry.definitions import load_sql_definition, list_sql_files
from skerry.jobs import JOBS
from tests.support import assert_same_table, run_sql, sample_dir

JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in list_sql_files()]


def compare(spark, name):
    data_dir = sample_dir("sf0.01")
    expected = run_sql(load_sql_definition(name), data_dir)
    assert expected.num_rows > 0
    assert_same_table(JOBS[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since query planning dominates the runtime on small tables."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, spark, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
