"""Product queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import read_star
from tillhouse.reports import products

PRODUCT_REVENUE_SQL = """
    SELECT product_id, product_name, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM sales_history JOIN dim_product USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC
"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product in the sales history."""
    return products.product_revenue(read_star(spark, data_dir, "sales_history"))


TOP_PRODUCTS_SQL = """
    SELECT product_id, product_name, sum(quantity)::BIGINT AS quantity_sold,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM sales_history JOIN dim_product USING (product_id)
    GROUP BY ALL ORDER BY revenue DESC, product_id, product_name LIMIT 5
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in the sales history."""
    return products.best_sellers(read_star(spark, data_dir, "sales_history"), 5)


CATEGORY_REVENUE_SQL = """
    SELECT category, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM sales_history JOIN dim_product USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC
"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category in the sales history."""
    return products.category_revenue(read_star(spark, data_dir, "sales_history"))


TOP_PRODUCT_PER_CATEGORY_SQL = """
    SELECT category, product_name, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM sales_history JOIN dim_product USING (product_id) GROUP BY category, product_name
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_name) = 1
"""


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name with the highest revenue in each category."""
    return products.top_product_per_category(
        read_star(spark, data_dir, "sales_history")
    )


PRODUCT_SALES_SQL = """
    SELECT product_id, product_name, category, brand, sum(quantity)::BIGINT AS total_units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM fact_sales JOIN dim_product USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC
"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per product."""
    return products.product_sales(read_star(spark, data_dir, "fact_sales"))


TOP_TEN_PRODUCTS_SQL = """
    SELECT product_id, product_name, category, sum(quantity)::BIGINT AS units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY ALL ORDER BY total_revenue DESC, product_id, product_name, category LIMIT 10
"""


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(read_star(spark, data_dir, "fact_sales"), 10)


PRODUCT_DASHBOARD_SQL = """
    SELECT category, brand, product_name, price AS unit_price, sum(quantity)::BIGINT AS total,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM fact_sales JOIN dim_product USING (product_id) GROUP BY ALL ORDER BY revenue DESC
"""


def product_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue by category, brand, product name and list price."""
    return products.product_dashboard(read_star(spark, data_dir, "fact_sales"))


CATEGORY_SUMMARY_SQL = """
    SELECT category, count(DISTINCT product_id) AS total_products, sum(quantity)::BIGINT AS total_units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS category_revenue
    FROM fact_sales JOIN dim_product USING (product_id) GROUP BY ALL ORDER BY category_revenue DESC
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product count, units sold and revenue per category."""
    return products.category_summary(read_star(spark, data_dir, "fact_sales"))


PRICE_VARIANCE_SQL = """
    WITH products AS (
        SELECT product_id, category, price FROM dim_product GROUP BY product_id, category, price
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category, price) = 1
    )
    SELECT category, sum(quantity)::BIGINT AS units_sold, sum(quantity * price)::DECIMAL(20, 2) AS list_revenue,
           sum(total_amount)::DECIMAL(20, 2) AS revenue,
           sum(quantity * price - total_amount)::DECIMAL(20, 2) AS discount
    FROM fact_sales JOIN products USING (product_id)
    WHERE quantity * price - total_amount IS NOT NULL GROUP BY ALL ORDER BY discount DESC
"""


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between list-price revenue and actual revenue per category."""
    return products.price_variance(read_star(spark, data_dir, "fact_sales"))


PRODUCT_ABC_CLASSES_SQL = """
    SELECT product_id, revenue,
           (sum(revenue) OVER (ORDER BY revenue DESC, product_id))::DECIMAL(20, 2) AS running_revenue,
           CASE WHEN running_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
                WHEN running_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT product_id, sum(total_amount)::DECIMAL(20, 2) AS revenue FROM fact_sales GROUP BY ALL)
    WHERE product_id IS NOT NULL AND revenue > 0 ORDER BY revenue DESC, product_id
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue share: the first 80% (A), the next 15% (B) and the rest (C)."""
    return products.abc_classes(read_star(spark, data_dir, "fact_sales"))
