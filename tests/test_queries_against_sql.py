"""Tests that every query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from shelfcast.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_duckdb, rows, get_reference_sql

# Queries whose plan depends on a size check or on the number of sort partitions.
SIZE_SENSITIVE = [
    "unit_volatility",
    "policy_sort",
    "policy_report_job",
    "scenario_report_job",
    "heavy_products_approx",
    "daily_demand_refresh",
    "policy_upsert",
    "stream_reorder_alerts",
]


def assert_query_matches_sql(spark, data_dir, query):
    result = QUERIES[query](spark, data_dir)
    expected = run_duckdb(data_dir, get_reference_sql(query))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(rows(result), expected.fetchall())


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Check the selected queries concurrently on all datasets and return a future per query."""

    def check_all_datasets(query):
        assert_query_matches_sql(spark, sample_dir, query)
        assert_query_matches_sql(spark, awkward_dir, query)
        assert_query_matches_sql(spark, empty_dir, query)

    tests = [item for item in request.session.items if "checks" in item.fixturenames]
    selected_queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(
                inheritable_thread_target(spark)(check_all_datasets), query
            )
            for query in selected_queries
        }


@pytest.mark.parametrize("query", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(checks, query):
    checks[query].result()


@pytest.mark.parametrize("query", SIZE_SENSITIVE)
def test_large_data_plan_matches_reference_sql(spark, awkward_dir, as_if_large, query):
    assert_query_matches_sql(spark, awkward_dir, query)
