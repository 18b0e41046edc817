"""Compare each query that has reference SQL with its DuckDB result on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lodgemart.plain_sql import has_statement, load_statement
from lodgemart.queries import QUERIES
from tests.support import assert_matches_sql, planned_as_if_huge

QUERIES_WITH_SQL = sorted(filter(has_statement, QUERIES))
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))


def compare_selected(request, spark, folder):
    """Run the session's selected comparisons for a fixture concurrently, since each uses only one core."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, folder), load_statement(name), folder)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    # PySpark initializes its callbacks on first use without a lock, so run streaming queries serially.
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                compare, name
            )
            for name in names
        }


@pytest.fixture(scope="module")
def on_realistic_tables(request, spark, small_folder):
    return compare_selected(request, spark, small_folder)


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_folder):
    with planned_as_if_huge(spark):
        return compare_selected(request, spark, odd_folder)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_folder):
    return compare_selected(request, spark, empty_folder)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_on_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
