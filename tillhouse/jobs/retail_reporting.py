"""Load the four daily retail feeds, write revenue, ranking and running-total reports, and publish the sales views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.steps import files_with_errors, load_feeds, write_reports
from tillhouse.operators.star import BRANCH, CUSTOMER, PRODUCT, Star
from tillhouse.reports import branches, customers, products, sales
from tillhouse.reports.views import CustomerTotals, publish_sales_detail
from tillhouse.sources.feeds import BRANCHES, CUSTOMERS, PRODUCTS, SALES_HISTORY, Feed
from tillhouse.sources.loader import LoadMode
from tillhouse.sources.warehouse import Warehouse

FEEDS = (SALES_HISTORY, CUSTOMERS, PRODUCTS, BRANCHES)


def run(
    spark: SparkSession, stage: str, output: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Rebuild the tables, reports and customer totals in ``output``, and return the rows of the sales detail view.

    Files containing a bad record are rejected entirely and listed in ``report_refused_files``.
    """
    warehouse = Warehouse(spark, output)
    load_results = load_feeds(warehouse, stage, feeds, LoadMode.REPLACE)
    star = Star(warehouse.read("sales_history"), warehouse.read).with_shared_totals(
        CUSTOMER, PRODUCT, BRANCH
    )
    reports = {
        "running_revenue": lambda: sales.running_revenue(star.sales),
        "customer_ranking": lambda: customers.rank_customers(star),
        "branch_ranking": lambda: branches.rank_branches(star),
        "refused_files": lambda: files_with_errors(load_results),
        "total_revenue": lambda: sales.total_revenue(star.sales),
        "customer_spend": lambda: customers.customer_spend(star),
        "branch_revenue": lambda: branches.branch_revenue(star),
        "product_revenue": lambda: products.product_revenue(star),
        "category_revenue": lambda: products.category_revenue(star),
        "top_branch": lambda: branches.top_branch(star),
        "top_customer": lambda: customers.top_spenders(star, 1),
        "top_three_customers": lambda: customers.top_spenders(star, 3),
        "top_three_products": lambda: products.best_sellers(star, 3),
        "top_product_per_category": lambda: products.top_product_per_category(star),
        "sales_with_average": lambda: sales.sales_with_average(star.sales),
        "above_average_customers": lambda: customers.above_average_customers(star),
    }
    write_reports(warehouse, reports)
    _customer_totals(warehouse).rebuild(star.sales)
    publish_views(warehouse)
    return sales.sales_detail(star)


def publish_views(warehouse: Warehouse) -> None:
    """Register ``sales_report`` and the materialized ``top_customers`` as SQL views in the warehouse's session.

    ``sales_report`` reflects subsequent loads into any of its source tables. ``top_customers`` reflects subsequent
    customer loads, but its sales totals are only refreshed when the job runs.
    """
    publish_sales_detail(warehouse)
    warehouse.table(CUSTOMER.table).expose(
        "top_customers", lambda: _customer_totals(warehouse).read()
    )


def _customer_totals(warehouse: Warehouse) -> CustomerTotals:
    return CustomerTotals(warehouse, warehouse.read("dim_customer"))
