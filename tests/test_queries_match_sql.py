"""Tests that each query with DuckDB reference SQL returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tests.comparison import assert_matches_sql
from tillbook.queries.catalog import all_queries, get_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for item in selected_tests:
            name, tables = item.callspec.params["name"], item.callspec.params["tables"]
            with suppress(pytest.skip.Exception):
                data_dir = request.getfixturevalue(f"{tables}_dir")
                futures[name, tables] = pool.submit(compare, name, data_dir)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["typical", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    request.getfixturevalue(f"{tables}_dir")
    comparisons[name, tables].result()
