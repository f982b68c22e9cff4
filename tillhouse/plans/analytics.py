"""Approximate aggregation, data mining and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import accounts, baskets, estimates, forecast, segments
from tillhouse.plans.inputs import read_star, open_warehouse
from tillhouse.sources.tables import read_table


def approx_branch_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice, customer and product counts per branch and for the whole chain."""
    return estimates.branch_reach(read_table(spark, data_dir, "fact_sales"))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the sale amount per category."""
    return estimates.sale_quantiles(read_star(spark, data_dir, "fact_sales"))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find products that account for at least 0.5% of all sales."""
    return estimates.frequent_products(read_table(spark, data_dir, "fact_sales"))


FREQUENT_PRODUCT_SETS_SQL = """
    WITH RECURSIVE held AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, branch_id, date_id) AS basket, product_id
        FROM fact_sales WHERE COLUMNS(['customer_id', 'branch_id', 'date_id', 'product_id']) IS NOT NULL
    ), grown(basket, items, baskets) AS (
        SELECT basket, [product_id], 0::BIGINT FROM held
        UNION ALL
        SELECT basket, list_append(items, product_id), count(*) OVER (PARTITION BY items, product_id) AS holders
        FROM grown JOIN held USING (basket) WHERE product_id > items[-1]
        QUALIFY holders >= 3 AND holders * 50000 >= (SELECT count(DISTINCT basket) FROM held)
    )
    SELECT DISTINCT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size, baskets
    FROM grown WHERE len(items) > 1
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets: sets of products, of any size, that are often bought in the same visit."""
    return baskets.frequent_product_sets(read_table(spark, data_dir, "fact_sales"))


LINKED_CUSTOMER_ACCOUNTS_SQL = """
    WITH RECURSIVE contacts AS (
        SELECT customer_id, 'email ' || email AS contact FROM food_customers WHERE contains(email, '@')
        UNION
        SELECT customer_id, 'phone ' || phone FROM food_customers WHERE regexp_matches(phone, '[0-9]')
    ), spokes AS (
        SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS hub FROM contacts
    ), links(here, there) AS (
        SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
    ), reached(customer_id, origin) AS (
        SELECT customer_id, customer_id FROM food_customers WHERE customer_id IS NOT NULL
        UNION
        SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
    )
    SELECT customer_id, min(origin) AS master_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY customer_id
"""


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each food customer account to a connected component of accounts linked by shared emails or phones."""
    return accounts.link_accounts(read_table(spark, data_dir, "food_customers"))


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model of purchasing behaviour, then assign each customer to one of its five segments."""
    profiles = segments.build_purchase_profiles(
        read_table(spark, data_dir, "sales_history")
    )
    model = segments.train_segment_model(profiles)
    model.save(open_warehouse(spark, output))
    return model.assign(profiles)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily sales per category for the last four weeks."""
    return forecast.backtest_demand(read_star(spark, data_dir, "sales_history"))
