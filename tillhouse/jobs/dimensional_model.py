"""Load the fact table and its four dimensions, skipping bad records, and write the management reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.steps import files_with_errors, load_feeds, write_reports
from tillhouse.operators.ordering import sort_rows
from tillhouse.operators.star import DIMENSIONS, Star
from tillhouse.reports import branches, customers, periods, products
from tillhouse.sources.feeds import STAR_SCHEMA_FEEDS, Feed
from tillhouse.sources.loader import LoadMode, OnError
from tillhouse.sources.warehouse import Warehouse

FEEDS = STAR_SCHEMA_FEEDS


def run(
    spark: SparkSession, stage: str, output: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Rebuild the tables and reports in ``output``, and return the daily sales trend.

    All valid records are loaded. Bad records are written to ``<table>_rejects`` with their file, line and reason.
    """
    warehouse = Warehouse(spark, output)
    load_results = load_feeds(
        warehouse, stage, feeds, LoadMode.REPLACE, OnError.CONTINUE
    )
    star = Star(warehouse.read("fact_sales"), warehouse.read).with_shared_totals(
        *DIMENSIONS
    )
    reports = {
        "customer_revenue": lambda: customers.customer_revenue(star),
        "product_sales": lambda: products.product_sales(star),
        "branch_revenue": lambda: branches.branch_revenue(star),
        "calendar_revenue": lambda: periods.calendar_revenue(star),
        "damaged_files": lambda: files_with_errors(load_results),
        "state_revenue": lambda: branches.state_revenue(star),
        "category_summary": lambda: products.category_summary(star),
        "top_customer_name": lambda: customers.top_customer_name(star),
        "top_ten_customers": lambda: customers.top_customers(star, 10),
        "top_ten_products": lambda: products.top_products(star, 10),
        "branch_sales": lambda: branches.branch_sales(star),
        "daily_trend": lambda: periods.daily_trend(star),
    }
    write_reports(warehouse, reports)
    return sort_rows(
        warehouse.read("report_daily_trend"), "calendar_date", "month_name"
    )
