"""Test that each query with a reference SQL statement matches that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leaselake.queries import list_sql_queries, load_query_sql
from leaselake.queries.index import all_queries
from tests.support import assert_same_rows, connect_duckdb, get_sample_dir

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    return {
        "sample": get_sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Queries run concurrently, as each alone leaves cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = connect_duckdb(folders[tables]).sql(load_query_sql(name))
    actual = results[name, tables].result()
    assert actual.column_names == expected.columns
    assert_same_rows(actual, expected)
