"""Tests for physical plans: scans, shuffles and operators that must not appear."""

import re

import pytest

from tests.support import rows_read
from tillhouse.operators.star import DIMENSIONS
from tillhouse.plans import (
    branches,
    customers,
    food,
    products,
    quality,
    sales,
    statements,
)
from tillhouse.plans.inputs import read_star


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (sales.sale_lookup, "EqualTo(sale_id,10)"),
        (food.food_delivered_orders, "EqualTo(status,Delivered)"),
        (food.food_orders_since, "GreaterThanOrEqual(order_date,2026-07-13T00:00)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, capsys, query, pushed):
    assert pushed in get_query_plan(query(spark, sample_dir), capsys)


def test_top_ten_prunes_columns_and_avoids_global_sort(spark, sample_dir, capsys):
    plan = get_query_plan(customers.top_ten_customers(spark, sample_dir), capsys)
    assert "ReadSchema: struct<customer_id:bigint,total_amount:decimal(10,2)>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query", [products.top_product_per_category, statements.change_feed]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, capsys, query):
    assert re.search(
        r"row_number\(\), 1, Partial", get_query_plan(query(spark, sample_dir), capsys)
    )


@pytest.mark.parametrize(
    "query",
    [
        sales.running_total,
        sales.sorted_sales,
        sales.overall_average,
        sales.sales_detail,
        customers.rank_customers,
        customers.above_average_customers,
        customers.membership_summary,
        branches.branch_dashboard,
        branches.branch_daily_trend,
        quality.orphan_customers,
        quality.check_constraints,
    ],
)
def test_large_tables_avoid_broadcasts_cross_joins_and_global_windows(
    spark, awkward_dir, as_if_large, capsys, query
):
    plan = get_query_plan(query(spark, awkward_dir), capsys)
    assert not re.search("Broadcast|CartesianProduct|Python", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )


def test_running_total_uses_one_shuffle(spark, sample_dir, as_if_large, capsys):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_query_plan(sales.running_total(spark, sample_dir), capsys),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [(quality.check_constraints, 3), (quality.revenue_reconciliation, 1)],
)
def test_foreign_key_checks_share_one_fact_scan(
    spark, sample_dir, capsys, query, scans
):
    assert (
        get_query_plan(query(spark, sample_dir), capsys).count("fact_sales.parquet")
        == scans
    )


def test_hot_key_detection_scans_fact_table_once_for_all_dimensions(
    spark, sample_dir, as_if_large
):
    star = read_star(spark, sample_dir, "fact_sales")
    assert (
        rows_read(spark, lambda: star.enrich(dict.fromkeys(DIMENSIONS, [])))
        == star.sales.count()
    )
