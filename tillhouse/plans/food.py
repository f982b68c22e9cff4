"""Food order analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.food_orders import ORDERS_SINCE
from tillhouse.operators.ordering import sort_by_measure_desc
from tillhouse.reports import food
from tillhouse.reports.sales import total_revenue
from tillhouse.sources.tables import read_table


def _read_orders_and_table(
    table: str, spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "food_orders"), read_table(
        spark, data_dir, table
    )


FOOD_TOP_SPENDERS_SQL = """
    SELECT first_name || ' ' || last_name AS customer_name, sum(total_amount)::DECIMAL(20, 2) AS total_spent
    FROM food_orders JOIN food_customers USING (customer_id)
    GROUP BY customer_id, first_name, last_name
    ORDER BY total_spent DESC, customer_id, first_name, last_name LIMIT 3
"""


def food_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names of the three food customers who spent the most."""
    return food.top_spenders(
        *_read_orders_and_table("food_customers", spark, data_dir), k=3
    ).drop("customer_id")


FOOD_CATEGORY_REVENUE_SQL = """
    SELECT category, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM food_orders JOIN food_items USING (food_id) GROUP BY ALL ORDER BY total_revenue DESC
"""


def food_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return food revenue per menu category."""
    return food.category_revenue(*_read_orders_and_table("food_items", spark, data_dir))


FOOD_STATUS_REVENUE_SQL = """
    SELECT status AS order_status, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM food_orders GROUP BY ALL ORDER BY total_revenue DESC
"""


def food_status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return food revenue per order status."""
    return food.status_revenue(read_table(spark, data_dir, "food_orders"))


FOOD_ORDERS_PER_CUSTOMER_SQL = """
    SELECT customer_id, first_name || ' ' || last_name AS customer_name, count(order_id) AS orders_placed
    FROM food_orders JOIN food_customers USING (customer_id)
    GROUP BY customer_id, first_name, last_name ORDER BY customer_id
"""


def food_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count food orders per customer, excluding customers with no orders."""
    return food.orders_per_customer(
        *_read_orders_and_table("food_customers", spark, data_dir)
    )


FOOD_DELIVERED_ORDERS_SQL = "FROM food_orders WHERE status = 'Delivered'"


def food_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered food orders."""
    return food.orders_with_status(
        read_table(spark, data_dir, "food_orders"), "Delivered"
    )


FOOD_ORDERS_SINCE_SQL = """
    SELECT order_id, first_name || ' ' || last_name AS customer_name, order_date, status, total_amount
    FROM food_orders JOIN food_customers USING (customer_id)
    WHERE order_date >= TIMESTAMP '2026-07-13 00:00:00' ORDER BY order_date
"""


def food_orders_since(
    spark: SparkSession, data_dir: str, start: str = ORDERS_SINCE
) -> DataFrame:
    """Return food orders placed on or after ``start``, with customer names, sorted by order date."""
    return food.orders_since(
        *_read_orders_and_table("food_customers", spark, data_dir), start=start
    )


FOOD_TOTAL_REVENUE_SQL = (
    "SELECT sum(total_amount)::DECIMAL(20, 2) AS total_revenue FROM food_orders"
)


def food_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue across all food orders."""
    return total_revenue(read_table(spark, data_dir, "food_orders"))


FOOD_CUSTOMER_SALES_SQL = """
    SELECT customer_id, first_name || ' ' || last_name AS customer_name,
           sum(total_amount)::DECIMAL(20, 2) AS total_amount_spent
    FROM food_orders JOIN food_customers USING (customer_id)
    GROUP BY customer_id, first_name, last_name ORDER BY total_amount_spent DESC
"""


def food_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food customer's full name and total spend, sorted by spend descending."""
    return sort_by_measure_desc(
        food.customer_sales(*_read_orders_and_table("food_customers", spark, data_dir)),
        "total_amount_spent",
    )
