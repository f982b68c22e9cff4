"""Food order reports. All order statuses are included unless a report states otherwise."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import typed_literal
from tillhouse.functions.measures import money_sum, revenue, transactions
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import sort_by_measure_desc, sort_rows, top_k
from tillhouse.operators.star import key_totals, summarize

_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name"]


def customer_name() -> Column:
    """Concatenate first and last name with a space. Unlike ``concat_ws``, this yields null if either part is null."""
    return F.concat("first_name", F.lit(" "), "last_name").alias("customer_name")


def totals_per_customer(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer in a single pass, as the basis for all customer reports."""
    return key_totals(orders, "customer_id", "order_id")


def _summarize_by_customer(
    orders: DataFrame, customers: DataFrame, **measures: Column
) -> DataFrame:
    return summarize(
        totals_per_customer(orders),
        customers,
        "customer_id",
        _CUSTOMER_COLUMNS,
        **measures
    )


def customer_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return total spending per customer, unsorted."""
    spending = _summarize_by_customer(orders, customers, total_amount_spent=revenue())
    return spending.select("customer_id", customer_name(), "total_amount_spent")


def top_spenders(orders: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customers who spent the most. Namesakes stay apart."""
    top_customers = top_k(
        _summarize_by_customer(orders, customers, total_spent=revenue()),
        "total_spent",
        k,
    )
    return top_customers.select("customer_id", customer_name(), "total_spent")


def orders_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order count for each customer with at least one order."""
    order_counts = _summarize_by_customer(
        orders, customers, orders_placed=transactions()
    )
    return sort_rows(
        order_counts.select("customer_id", customer_name(), "orders_placed"),
        "customer_id",
    )


def category_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return revenue per menu category."""
    totals = key_totals(orders, "food_id", "order_id")
    report = summarize(totals, items, "food_id", ["category"], total_revenue=revenue())
    return sort_by_measure_desc(report, "total_revenue")


def status_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue per order status."""
    report = orders.groupBy(F.col("status").alias("order_status")).agg(
        money_sum("total_amount").alias("total_revenue")
    )
    return sort_by_measure_desc(report, "total_revenue")


def orders_with_status(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Return orders whose status exactly matches ``status``."""
    return orders.filter(F.col("status") == status)


def orders_since(
    orders: DataFrame, customers: DataFrame, start: str | date | datetime
) -> DataFrame:
    """Return orders placed at or after ``start`` (midnight if it is a date), with customer names, oldest first."""
    recent_orders = orders.filter(
        F.col("order_date")
        >= typed_literal(str(start), orders.schema["order_date"].dataType)
    )
    detail_columns = ["order_date", "status", "total_amount"]
    customer_names = customers.select("customer_id", customer_name())
    enriched = skew_join(
        recent_orders.select("customer_id", "order_id", *detail_columns),
        customer_names,
        "customer_id",
    )
    return sort_rows(
        enriched.select("order_id", "customer_name", *detail_columns), "order_date"
    )
