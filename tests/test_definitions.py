"""Tests that deterministic queries match their reference SQL definitions."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.support import FORCE_SHUFFLE_CONF, assert_arrow_matches_sql, settings_changed
from tillwise.definitions import get_definition_names, load_definition
from tillwise.registry import get_queries

QUERIES = get_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in get_definition_names()]

MAX_CONCURRENT_QUERIES = 5

ORDERED_QUERIES = {
    "category_revenue",
    "churn_risk",
    "churn_summary",
    "churn_worklist",
    "cohort_checkpoints",
    "cohort_grid",
    "cohort_matrix",
    "cohort_retention",
    "rfm_scores",
    "rfm_summary",
    "segment_profile",
    "top_products",
}

# Expected row counts for queries that return rows even when the input tables are empty.
FIXED_ROW_COUNTS = {
    "analyze_and_export": 8,
    "churn_alert": 1,
    "churn_status_projection": 48,
    "cleaning_audit": 19,
    "dashboard_snapshot": 1,
    "erase_closed_accounts": 5,
    "generate_raw_exports": 14,
    "order_integrity_audit": 8,
    "overall_summary": 1,
    "raw_column_profile": 21,
    "rolling_active_customers": 640,
    "sales_kpis": 1,
    "stream_sales_kpis": 1,
}


@contextmanager
def running(request, spark, folder):
    """Submit the queries needed by a fixture's tests and yield their futures by query name.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    try:
        query_names = (test.callspec.params["name"] for test in tests)
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def ordinary_results(request, spark, medium_shop):
    with running(request, spark, medium_shop) as futures:
        yield futures


@pytest.fixture(scope="class")
def awkward_results(request, spark, awkward_shop):
    with settings_changed(spark, FORCE_SHUFFLE_CONF), running(
        request, spark, awkward_shop
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_shop):
    with running(request, spark, empty_shop) as futures:
        yield futures


def assert_matches_definition(name, futures, folder):
    ordered = name in ORDERED_QUERIES
    assert_arrow_matches_sql(
        futures[name].result(), load_definition(name), folder, ordered
    )


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_expected_row_count(self, empty_results, name):
        assert len(empty_results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
