"""Check that every job with an exact SQL equivalent returns the same rows and types as its DuckDB query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoopmart.cli import discover_jobs
from hoopmart.equivalent_sql import equivalent_sql
from tests.comparing import assert_same_rows, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if equivalent_sql(job)}


@pytest.fixture(scope="module")
def results(spark, any_tables, request):
    """Run the selected jobs concurrently, since query planning dominates the runtime on small tables."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, any_tables).toArrow(), JOBS[name])
            for name in dict.fromkeys(job_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(name, results, any_tables, empty):
    expected = run_sql(equivalent_sql(JOBS[name]), any_tables)
    assert expected.num_rows or any_tables == empty
    assert_same_rows(results[name].result(), expected)
