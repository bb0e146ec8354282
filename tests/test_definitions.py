"""Tests that queries match their reference SQL exactly and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from vacantia.queries.catalog import all_queries, get_reference_sql

QUERIES = all_queries()
CASES = [
    (name, folder)
    for name, query in QUERIES.items()
    for folder in ("sample_dir", "odd_dir", "empty_dir")
    if get_reference_sql(query) or folder == "empty_dir"
]


def check(spark, query, data_dir):
    if sql := get_reference_sql(query):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)
    else:
        assert query(spark, data_dir).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a single case would leave most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(
            check, spark, QUERIES[name], request.getfixturevalue(folder)
        )
        for name, folder in (test.callspec.params.values() for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_returns_expected_rows(checks, name, folder):
    checks[name, folder].result()
