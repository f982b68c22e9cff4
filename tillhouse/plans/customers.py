"""Customer analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import read_star
from tillhouse.reports import customers
from tillhouse.sources.tables import read_table

_CUSTOMER_SPENDING_SUBQUERY = """(
    SELECT customer_id, customer_name, sum(total_amount)::DECIMAL(20, 2) AS total_spending
    FROM sales_history JOIN dim_customer USING (customer_id) GROUP BY ALL
)"""

CUSTOMER_SPEND_SQL = f"FROM {_CUSTOMER_SPENDING_SUBQUERY} ORDER BY total_spending DESC"


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer in the sales history."""
    return customers.customer_spend(read_star(spark, data_dir, "sales_history"))


TOP_SPENDERS_SQL = f"FROM {_CUSTOMER_SPENDING_SUBQUERY} ORDER BY total_spending DESC, customer_id, customer_name LIMIT 3"


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers in the sales history by total spend."""
    return customers.top_spenders(read_star(spark, data_dir, "sales_history"), 3)


RANK_CUSTOMERS_SQL = f"""
    SELECT *, rank() OVER (ORDER BY total_spending DESC) AS customer_rank FROM {_CUSTOMER_SPENDING_SUBQUERY} ORDER BY customer_rank
"""


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers in the sales history by total spend."""
    return customers.rank_customers(read_star(spark, data_dir, "sales_history"))


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
    FROM {_CUSTOMER_SPENDING_SUBQUERY} QUALIFY total_spending * count(total_spending) OVER () > sum(total_spending) OVER ()
    ORDER BY total_spending DESC
"""


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total spend exceeds the average for customers in the sales history."""
    return customers.above_average_customers(
        read_star(spark, data_dir, "sales_history")
    )


PURCHASE_FREQUENCY_SQL = """
    SELECT customer_id, customer_name, count(sale_id) AS purchase_frequency
    FROM dim_customer LEFT JOIN sales_history USING (customer_id) GROUP BY ALL ORDER BY purchase_frequency DESC
"""


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per customer, including customers with no purchases."""
    return customers.purchase_frequency(read_star(spark, data_dir, "sales_history"))


CUSTOMER_PURCHASE_TREND_SQL = """
    WITH monthly AS (
        SELECT customer_id, date_trunc('month', sale_date)::DATE AS sales_month, count(sale_id) AS transactions,
               sum(coalesce(total_amount, 0))::DECIMAL(20, 2) AS revenue
        FROM sales_history WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
    )
    SELECT this.*,
           (this.revenue - earlier.revenue * (date_diff('month', earlier.sales_month, this.sales_month) = 1)::INT)
               ::DECIMAL(20, 2) AS revenue_change,
           date_diff('month', earlier.sales_month, this.sales_month)::INT AS months_since_last
    FROM monthly this ASOF LEFT JOIN monthly earlier
        ON this.customer_id = earlier.customer_id AND this.sales_month > earlier.sales_month
"""


def customer_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly purchase trend for each customer."""
    return customers.customer_purchase_trend(
        read_table(spark, data_dir, "sales_history")
    )


CUSTOMER_REVENUE_SQL = """
    SELECT customer_id, customer_name, membership, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM fact_sales JOIN dim_customer USING (customer_id) GROUP BY ALL ORDER BY total_revenue DESC
"""


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer and membership tier."""
    return customers.customer_revenue(read_star(spark, data_dir, "fact_sales"))


CUSTOMER_SALES_SQL = """
    SELECT customer_id, customer_name, membership, sum(quantity)::BIGINT AS total_units_bought,
           sum(total_amount)::DECIMAL(20, 2) AS total_sales
    FROM fact_sales JOIN dim_customer USING (customer_id) GROUP BY ALL ORDER BY total_sales DESC
"""


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per customer."""
    return customers.customer_sales(read_star(spark, data_dir, "fact_sales"))


TOP_TEN_CUSTOMERS_SQL = """
    SELECT customer_id, customer_name, city, membership, sum(total_amount)::DECIMAL(20, 2) AS total_spent
    FROM fact_sales JOIN dim_customer USING (customer_id)
    GROUP BY ALL ORDER BY total_spent DESC, customer_id, customer_name, city, membership LIMIT 10
"""


def top_ten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers who spent the most."""
    return customers.top_customers(read_star(spark, data_dir, "fact_sales"), 10)


TOP_CUSTOMER_NAME_SQL = """
    SELECT customer_name, sum(total_amount)::DECIMAL(20, 2) AS total_spent
    FROM fact_sales JOIN dim_customer USING (customer_id) GROUP BY ALL ORDER BY total_spent DESC, customer_name LIMIT 1
"""


def top_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer name with the highest total spend."""
    return customers.top_customer_name(read_star(spark, data_dir, "fact_sales"))


MEMBERSHIP_SUMMARY_SQL = """
    SELECT membership, count(DISTINCT customer_id) AS total_customers, count(sale_id) AS total_transactions,
           sum(quantity)::BIGINT AS total_items_purchased,
           sum(total_amount)::DOUBLE / nullif(count(total_amount), 0) AS avg_transaction,
           sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM fact_sales JOIN dim_customer USING (customer_id) GROUP BY ALL ORDER BY total_revenue DESC
"""


def membership_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase metrics by membership tier."""
    return customers.membership_summary(read_star(spark, data_dir, "fact_sales"))


AVERAGE_SPENDING_SQL = f"""
    SELECT count(*) AS buyers, sum(total_spending)::DOUBLE / nullif(count(total_spending), 0) AS average_spending
    FROM {_CUSTOMER_SPENDING_SUBQUERY}
"""


def average_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average total spend of customers with at least one purchase."""
    return customers.average_spending(read_star(spark, data_dir, "sales_history"))


CUSTOMER_RETENTION_SQL = """
    WITH bought AS (
        SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM sales_history WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    ), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since_first,
           count(DISTINCT customer_id) AS active_customers, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
           active_customers / any_value(cohort_size) AS retention
    FROM bought JOIN cohorts USING (cohort_month)
    GROUP BY cohort_month, months_since_first ORDER BY cohort_month, months_since_first
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first purchase month."""
    return customers.customer_retention(read_table(spark, data_dir, "sales_history"))
