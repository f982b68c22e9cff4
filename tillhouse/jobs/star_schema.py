"""Rebuild the whole star schema from all staged files, and write its fifteen reports and dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.steps import files_with_errors, load_feeds, write_reports
from tillhouse.operators.star import DIMENSIONS, Star
from tillhouse.reports import branches, customers, periods, products, sales
from tillhouse.sources.feeds import STAR_SCHEMA_FEEDS, Feed
from tillhouse.sources.loader import LoadMode
from tillhouse.sources.warehouse import Warehouse

FEEDS = STAR_SCHEMA_FEEDS


def run(
    spark: SparkSession, stage: str, output: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Rebuild the tables and reports in ``output``, and return a sales overview across all four dimensions.

    Previously loaded files are reprocessed. Files containing a bad record are rejected entirely and listed in
    ``report_refused_files``.
    """
    warehouse = Warehouse(spark, output)
    load_results = load_feeds(warehouse, stage, feeds, LoadMode.REPLACE)
    star = Star(warehouse.read("fact_sales"), warehouse.read).with_shared_totals(
        *DIMENSIONS
    )
    reports = {
        "branch_dashboard": lambda: branches.branch_dashboard(star),
        "overview": lambda: sales.star_overview(star),
        "refused_files": lambda: files_with_errors(load_results),
        "customer_sales": lambda: customers.customer_sales(star),
        "product_sales": lambda: products.product_sales(star),
        "branch_sales": lambda: branches.branch_sales(star),
        "state_revenue": lambda: branches.state_revenue(star),
        "regional_sales": lambda: branches.regional_sales(star),
        "category_summary": lambda: products.category_summary(star),
        "monthly_sales": lambda: periods.monthly_sales(star),
        "quarterly_sales": lambda: periods.quarterly_sales(star),
        "daily_weekday_trend": lambda: periods.daily_weekday_trend(star),
        "top_ten_customers": lambda: customers.top_customers(star, 10),
        "top_ten_products": lambda: products.top_products(star, 10),
        "top_ten_branches": lambda: branches.top_branches(star, 10),
        "membership_summary": lambda: customers.membership_summary(star),
        "product_dashboard": lambda: products.product_dashboard(star),
    }
    write_reports(warehouse, reports)
    return warehouse.read("report_overview")
