"""Test that queries match their reference SQL definitions in columns, types and rows."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, sample_data_dir
from tillroll.queries.catalog import QUERIES
from tillroll.queries.definitions import has_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
CORE_QUERIES = [
    "clean_customers",
    "clean_orders",
    "enrich_orders",
    "monthly_revenue",
    "top_customers",
    "category_performance",
    "regional_analysis",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir) -> dict[str, Future]:
    """Run the selected comparisons on edge-case data concurrently, since each mostly waits."""

    def compare_to_sql(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, name)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_to_sql, name) for name in query_names}


@pytest.mark.parametrize("name", [*CORE_QUERIES, "customer_directory_export"])
def test_matches_sql_on_sample_data(spark, name):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "enrich_orders",
        "order_quarantine",
        "customer_directory_export",
        "upsert_customers",
    ],
)
def test_matches_sql_on_large_table_code_paths(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, name)
