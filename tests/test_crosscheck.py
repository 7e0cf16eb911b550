"""Cross-check every query that has an exact result against independent DuckDB SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from goalmouth.catalog import get_all_queries
from goalmouth.crosscheck import load_crosscheck_statements
from tests.compare import (
    assert_same_result,
    get_last_execution_id,
    get_plans_since,
    run_in_duckdb,
)

QUERIES = get_all_queries()
STATEMENTS = load_crosscheck_statements()


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the selected cases to a thread pool up front, as small jobs leave most cores idle.

    On teardown, assert that no executed plan used a Python UDF or a Cartesian or nested loop join.
    """

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    baseline_execution_id = get_last_execution_id(spark)
    yield {
        (c["name"], c["feed"]): pool.submit(
            run_query, c["name"], request.getfixturevalue(c["feed"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)
    disallowed_operators = re.compile(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop"
    )
    assert not any(
        map(disallowed_operators.search, get_plans_since(spark, baseline_execution_id))
    )


@pytest.mark.parametrize("feed", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_result_matches_duckdb(results, request, name, feed):
    expected = run_in_duckdb(STATEMENTS[name], request.getfixturevalue(feed))
    assert_same_result(results[name, feed].result(), expected)


@pytest.mark.parametrize("feed", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(STATEMENTS)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, feed
):
    assert results[name, feed].result().num_rows == 0
