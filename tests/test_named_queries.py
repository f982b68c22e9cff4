"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, table_to_rows, run_sql
from tillhouse.plans import periods
from tillhouse.plans.catalog import named_queries, get_query_sql

QUERIES = named_queries()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Return a future per selected query. Queries run concurrently because Spark is mostly idle on small tables."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for name, query in QUERIES.items()
            if name in selected
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(name, results, data_dir):
    result = results[name].result()
    if sql := get_query_sql(QUERIES[name]):
        assert_matches_sql(result, data_dir, sql)


@pytest.mark.parametrize("query", [periods.monthly_sales, periods.calendar_revenue])
def test_months_are_sorted_chronologically(spark, data_dir, query):
    month_columns = ["year_no", "month_name"]
    result = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_query_sql(query))
    assert table_to_rows(result.select(month_columns)) == table_to_rows(
        expected.select(month_columns)
    )


def test_large_table_code_paths_match_reference_sql(spark, awkward_dir, as_if_large):
    names = [
        *(
            "customer_sales",
            "purchase_frequency",
            "rank_customers",
            "branch_dashboard",
            "sales_detail",
            "sales_cube",
        ),
        *(
            "running_total",
            "sorted_sales",
            "date_dimension",
            "orphan_customers",
            "build_fact",
            "food_orders_since",
        ),
        *(
            "validated_fact_merge",
            "change_inserts",
            "restore_rows",
            "replace_table",
            "linked_customer_accounts",
        ),
    ]
    with ThreadPoolExecutor(6) as pool:
        tables = list(
            pool.map(lambda name: QUERIES[name](spark, awkward_dir).toArrow(), names)
        )
    for name, table in zip(names, tables):
        assert_matches_sql(table, awkward_dir, get_query_sql(QUERIES[name]))
