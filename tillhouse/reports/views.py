"""Named views for analysts and materialized aggregates for dashboards.

Aggregates are stored per key and joined to their dimension at read time, so they remain correct for renamed or
late-arriving dimension members.
"""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.measures import revenue
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.operators.star import (
    BRANCH,
    CUSTOMER,
    PRODUCT,
    Dimension,
    Star,
    summarize,
)
from tillhouse.operators.views import MaterializedTotals, create_view
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

# Pre-aggregate sales and orders by join key, so a skewed customer or branch key is joined as a single row.
_REVENUE_VIEW = """
    SELECT {key}, {attributes}, CAST(SUM(IF(amounts > 0, revenue, NULL)) AS DECIMAL(20, 2)) AS total_revenue
    FROM (
        SELECT {key}, SUM(sign * total_amount) AS revenue, SUM(sign) FILTER (WHERE total_amount IS NOT NULL) AS amounts
        FROM {sales} GROUP BY {key} HAVING SUM(sign) > 0
    )
    JOIN {members} USING ({key})
    GROUP BY ALL
"""
_CUSTOMER_SALES_VIEW = """
    SELECT customer_id, first_name || ' ' || last_name AS customer_name,
           CAST(SUM(spent) AS DECIMAL(20, 2)) AS total_amount_spent
    FROM (SELECT customer_id, SUM(total_amount) AS spent FROM {food_orders} GROUP BY customer_id)
    JOIN {food_customers} USING (customer_id)
    GROUP BY customer_id, first_name, last_name
"""
# These plain inner joins rely on adaptive query execution (AQE) to handle skewed keys.
_SALES_DETAIL_VIEW = """
    SELECT sale_id, customer_name, product_name, category, branch_name, quantity, sale_date, total_amount
    FROM {sales_history}
    JOIN {dim_branch} USING (branch_id)
    JOIN {dim_product} USING (product_id)
    JOIN {dim_customer} USING (customer_id)
"""


def publish_customer_sales(
    warehouse: Warehouse, name: str = "customer_sales_report"
) -> None:
    """Create a view of total spending per food customer. The view reflects subsequent loads."""
    tables = _expose_tables(warehouse, "food_orders", "food_customers")
    create_view(warehouse.spark, name, _CUSTOMER_SALES_VIEW.format(**tables))


def publish_sales_detail(warehouse: Warehouse, name: str = "sales_report") -> None:
    """Create a view of sales with customer, product and branch names. The view reflects subsequent loads."""
    tables = _expose_tables(
        warehouse, "sales_history", CUSTOMER.table, PRODUCT.table, BRANCH.table
    )
    create_view(warehouse.spark, name, _SALES_DETAIL_VIEW.format(**tables))


def publish_customer_revenue(
    sales: LoggedTable, name: str = "customer_revenue"
) -> None:
    """Create a view of revenue per customer that reflects changes to the warehouse's sales and customer dimension."""
    _publish_revenue(sales, name, CUSTOMER, "customer_name, membership")


def publish_branch_revenue(sales: LoggedTable, name: str = "branch_revenue") -> None:
    """Create a view of revenue per branch that reflects changes to the warehouse's sales and branch dimension."""
    _publish_revenue(sales, name, BRANCH, "branch_name, state")


def _publish_revenue(
    sales: LoggedTable, name: str, dimension: Dimension, attributes: str
) -> None:
    tables = {
        "sales": sales.expose_signed_rows(),
        "members": sales.warehouse.table(dimension.table).expose(),
    }
    create_view(
        sales.warehouse.spark,
        name,
        _REVENUE_VIEW.format(key=dimension.key, attributes=attributes, **tables),
    )


def _expose_tables(warehouse: Warehouse, *tables: str) -> dict[str, str]:
    return {table: warehouse.table(table).expose() for table in tables}


class KeyTotals(MaterializedTotals):
    """Sales totals per dimension key, materialized as ``<dimension>_totals`` and refreshed incrementally."""

    def __init__(self, warehouse: Warehouse, dimension: Dimension):
        table = warehouse.table(f"{dimension.name}_totals")
        super().__init__(
            table,
            [dimension.key],
            ["total_amount", "quantity"],
            ["sale_id", "total_amount"],
        )
        self.dimension = dimension

    def per_key(self) -> DataFrame:
        """Return the totals in the output schema of :func:`~tillhouse.operators.star.key_totals`."""
        totals = (
            MaterializedTotals.read(self)
            .drop("row_count")
            .dropna(subset=self.dimension.key)
        )
        return totals.toDF(
            self.dimension.key, "_revenue", "_units", "_transactions", "_amounts"
        )


class CustomerTotals(KeyTotals):
    """Total spending per customer with purchases, with names joined from ``customers``."""

    def __init__(self, warehouse: Warehouse, customers: DataFrame):
        super().__init__(warehouse, CUSTOMER)
        self._customers = customers

    def read(self) -> DataFrame:
        group_by = ["customer_id", "customer_name"]
        return summarize(
            self.per_key(),
            self._customers,
            CUSTOMER.key,
            group_by,
            total_spending=revenue(),
        )


class BranchTotals(KeyTotals):
    """Revenue per branch, with names and states joined from ``branches``."""

    def __init__(self, warehouse: Warehouse, branches: DataFrame):
        super().__init__(warehouse, BRANCH)
        self._branches = branches

    def read(self) -> DataFrame:
        group_by = ["branch_id", "branch_name", "state"]
        return summarize(
            self.per_key(),
            self._branches,
            BRANCH.key,
            group_by,
            total_revenue=revenue(),
        )


def star_with_stored_totals(sales: LoggedTable, *dimensions: Dimension) -> Star:
    """Incrementally refresh the materialized sales totals for ``dimensions`` and return a ``Star`` that uses them."""
    materialized_totals = [
        KeyTotals(sales.warehouse, dimension) for dimension in dimensions
    ]
    run_concurrently(
        sales.warehouse.spark,
        [partial(totals.follow, sales) for totals in materialized_totals],
    )
    return Star(
        sales.read(),
        sales.warehouse.read,
        {totals.dimension: totals.per_key() for totals in materialized_totals},
    )
