"""Queries that aggregate sales by day, month and quarter."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import MONTH_NAMES
from tillhouse.plans.inputs import read_star
from tillhouse.reports import periods
from tillhouse.sources.tables import read_table

REVENUE_BY_MONTH_SQL = """
    SELECT date_trunc('month', sale_date)::DATE AS sales_month, sum(total_amount)::DECIMAL(20, 2) AS monthly_revenue
    FROM sales_history GROUP BY ALL ORDER BY sales_month
"""


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month from the sales history."""
    return periods.revenue_by_month(read_table(spark, data_dir, "sales_history"))


CALENDAR_REVENUE_SQL = f"""
    SELECT year_no, quarter_name, month_name, sum(total_amount)::DECIMAL(20, 2) AS monthly_revenue
    FROM fact_sales JOIN dim_date USING (date_id)
    GROUP BY year_no, quarter_name, month_name
    ORDER BY year_no, list_position({MONTH_NAMES}, month_name), month_name
"""


def calendar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year, quarter and month using the date dimension."""
    return periods.calendar_revenue(read_star(spark, data_dir, "fact_sales"))


MONTHLY_SALES_SQL = f"""
    SELECT year_no, month_name, sum(quantity)::BIGINT AS total_units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS monthly_revenue
    FROM fact_sales JOIN dim_date USING (date_id)
    GROUP BY year_no, month_name
    ORDER BY year_no, list_position({MONTH_NAMES}, month_name), month_name
"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per month using the date dimension."""
    return periods.monthly_sales(read_star(spark, data_dir, "fact_sales"))


QUARTERLY_SALES_SQL = """
    SELECT year_no, quarter_name, sum(quantity)::BIGINT AS total_units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS quarterly_revenue
    FROM fact_sales JOIN dim_date USING (date_id) GROUP BY ALL ORDER BY year_no, quarter_name
"""


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per quarter."""
    return periods.quarterly_sales(read_star(spark, data_dir, "fact_sales"))


DAILY_TREND_SQL = """
    SELECT calendar_date, month_name, count(sale_id) AS total_transactions, sum(quantity)::BIGINT AS items_sold,
           sum(total_amount)::DECIMAL(20, 2) AS daily_revenue
    FROM fact_sales JOIN dim_date USING (date_id) GROUP BY ALL ORDER BY calendar_date
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction count, units sold and revenue, with the month name."""
    return periods.daily_trend(read_star(spark, data_dir, "fact_sales"))


DAILY_WEEKDAY_TREND_SQL = """
    SELECT calendar_date, day_name, is_weekend, count(sale_id) AS daily_transactions,
           sum(quantity)::BIGINT AS total_units_sold, sum(total_amount)::DECIMAL(20, 2) AS daily_revenue
    FROM fact_sales JOIN dim_date USING (date_id) GROUP BY ALL ORDER BY calendar_date
"""


def daily_weekday_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction count, units sold and revenue, with the day of week and weekend flag."""
    return periods.daily_weekday_trend(read_star(spark, data_dir, "fact_sales"))


REGIONAL_GROWTH_SQL = """
    WITH quarters AS (
        SELECT region, year_no, quarter_name, sum(total_amount)::DECIMAL(20, 2) AS revenue
        FROM fact_sales JOIN dim_branch USING (branch_id) JOIN dim_date USING (date_id) GROUP BY ALL
    )
    SELECT later.*, earlier.revenue AS year_before,
           (later.revenue - earlier.revenue)::DOUBLE / nullif(abs(earlier.revenue), 0)::DOUBLE AS growth
    FROM quarters AS later LEFT JOIN quarters AS earlier
        ON earlier.year_no = later.year_no - 1 AND earlier.region IS NOT DISTINCT FROM later.region
        AND earlier.quarter_name IS NOT DISTINCT FROM later.quarter_name
"""


def regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth by region and quarter."""
    return periods.regional_growth(read_star(spark, data_dir, "fact_sales"))
