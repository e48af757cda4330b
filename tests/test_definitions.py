"""Test that every job with a SQL definition returns the same result as that definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelfatlas.catalog import JOBS
from shelfatlas.definitions import list_definition_names, get_definition_sql
from tests.helpers import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_sample) -> Iterator[dict[str, Future]]:
    """Run the selected tests' comparisons concurrently, since each job uses only one core on such a small input."""

    def compare(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, odd_sample), odd_sample, get_definition_sql(name)
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_definition_names()]
)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
