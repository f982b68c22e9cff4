"""Load the food shop's customers, menu and orders, write its reports and publish the customer sales view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.steps import files_with_errors, load_feeds, write_reports
from tillhouse.operators.ordering import sort_by_measure_desc
from tillhouse.reports import food
from tillhouse.reports.sales import total_revenue
from tillhouse.reports.views import publish_customer_sales
from tillhouse.session import cached
from tillhouse.sources.feeds import FOOD_FEEDS, Feed
from tillhouse.sources.loader import LoadMode
from tillhouse.sources.warehouse import Warehouse

FEEDS = FOOD_FEEDS
ORDERS_SINCE = "2026-07-13"


def run(
    spark: SparkSession,
    stage: str,
    output: str,
    feeds: Sequence[Feed] = FEEDS,
    since: str = ORDERS_SINCE,
) -> DataFrame:
    """Rebuild the tables and reports in ``output``, and return the customer sales view by descending total spend.

    Files containing a bad record are rejected entirely and listed in ``report_refused_files``.
    """
    warehouse = Warehouse(spark, output)
    load_results = load_feeds(warehouse, stage, feeds, LoadMode.REPLACE)
    orders_df, customers_df, items_df = map(
        warehouse.read, ("food_orders", "food_customers", "food_items")
    )
    reports = {
        "refused_files": lambda: files_with_errors(load_results),
        "total_revenue": lambda: total_revenue(orders_df),
        "category_revenue": lambda: food.category_revenue(orders_df, items_df),
        "status_revenue": lambda: food.status_revenue(orders_df),
        "top_spender": lambda: food.top_spenders(orders_df, customers_df, 1),
        "top_three_spenders": lambda: food.top_spenders(orders_df, customers_df, 3),
        "orders_per_customer": lambda: food.orders_per_customer(
            orders_df, customers_df
        ),
        "delivered_orders": lambda: food.orders_with_status(orders_df, "Delivered"),
        "orders_since": lambda: food.orders_since(orders_df, customers_df, since),
    }
    with cached(food.totals_per_customer(orders_df)):
        write_reports(warehouse, reports)
    publish_views(warehouse)
    return sort_by_measure_desc(
        spark.table("customer_sales_report"), "total_amount_spent"
    )


def publish_views(warehouse: Warehouse) -> None:
    """Make ``customer_sales_report`` available to SQL in the warehouse's session. It follows later loads."""
    publish_customer_sales(warehouse)
