"""Queries on branches, states and regions."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import read_star
from tillhouse.reports import branches
from tillhouse.sources.tables import read_table

_BRANCH_SALES_SUBQUERY = """(
    SELECT branch_id, branch_name, sum(total_amount)::DECIMAL(20, 2) AS total_sales
    FROM sales_history JOIN dim_branch USING (branch_id) GROUP BY ALL
)"""

TOP_BRANCH_SQL = f"FROM {_BRANCH_SALES_SUBQUERY} ORDER BY total_sales DESC, branch_id, branch_name LIMIT 1"


def top_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch with the highest total sales in the sales history."""
    return branches.top_branch(read_star(spark, data_dir, "sales_history"))


RANK_BRANCHES_SQL = f"""
    SELECT *, rank() OVER (ORDER BY total_sales DESC) AS branch_rank FROM {_BRANCH_SALES_SUBQUERY} ORDER BY branch_rank
"""


def rank_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all branches in the sales history by total sales."""
    return branches.rank_branches(read_star(spark, data_dir, "sales_history"))


BRANCH_DAILY_TREND_SQL = """
    WITH days AS (
        SELECT branch_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
        FROM sales_history WHERE branch_id IS NOT NULL GROUP BY branch_id
    ), daily AS (
        SELECT branch_id, sale_date, sum(coalesce(total_amount, 0))::DECIMAL(20, 2) AS daily_revenue
        FROM days LEFT JOIN sales_history USING (branch_id, sale_date) GROUP BY ALL
    )
    SELECT *,
           (sum(daily_revenue) OVER (PARTITION BY branch_id ORDER BY sale_date RANGE INTERVAL 6 DAY PRECEDING))
               ::DECIMAL(20, 2) AS revenue_7d,
           (sum(daily_revenue) OVER (PARTITION BY branch_id, year(sale_date) ORDER BY sale_date))
               ::DECIMAL(20, 2) AS revenue_ytd
    FROM daily
"""


def branch_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's daily revenue without gaps, with a trailing week and the year to date."""
    return branches.branch_daily_trend(read_table(spark, data_dir, "sales_history"))


BRANCH_REVENUE_SQL = """
    SELECT branch_id, branch_name, state, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM fact_sales JOIN dim_branch USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC
"""


def branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per branch and state."""
    return branches.branch_revenue(read_star(spark, data_dir, "fact_sales"))


BRANCH_SALES_SQL = """
    SELECT branch_id, branch_name, city, state, sum(quantity)::BIGINT AS total_units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM fact_sales JOIN dim_branch USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC
"""


def branch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per branch."""
    return branches.branch_sales(read_star(spark, data_dir, "fact_sales"))


TOP_TEN_BRANCHES_SQL = """
    SELECT branch_id, branch_name, city, state, manager_name, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM fact_sales JOIN dim_branch USING (branch_id)
    GROUP BY ALL ORDER BY total_revenue DESC, branch_id, branch_name, city, state, manager_name LIMIT 10
"""


def top_ten_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten branches by revenue, with their managers."""
    return branches.top_branches(read_star(spark, data_dir, "fact_sales"), 10)


BRANCH_DASHBOARD_SQL = """
    SELECT region, state, city, branch_name, manager_name, count(DISTINCT sale_id) AS total_invoices,
           sum(quantity)::BIGINT AS items_sold, sum(total_amount)::DECIMAL(20, 2) AS total_branch_revenue
    FROM fact_sales JOIN dim_branch USING (branch_id) GROUP BY ALL ORDER BY total_branch_revenue DESC
"""


def branch_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count, units sold and revenue by region, state, city, branch and manager."""
    return branches.branch_dashboard(read_star(spark, data_dir, "fact_sales"))


STATE_REVENUE_SQL = """
    SELECT state, count(DISTINCT branch_id) AS total_branches, sum(quantity)::BIGINT AS total_units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM fact_sales JOIN dim_branch USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC
"""


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue and the number of branches with sales per state."""
    return branches.state_revenue(read_star(spark, data_dir, "fact_sales"))


REGIONAL_SALES_SQL = """
    SELECT region, count(DISTINCT branch_id) AS branch_count, sum(quantity)::BIGINT AS total_units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS regional_revenue
    FROM fact_sales JOIN dim_branch USING (branch_id) GROUP BY ALL ORDER BY regional_revenue DESC
"""


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue and the number of branches with sales per region."""
    return branches.regional_sales(read_star(spark, data_dir, "fact_sales"))


BRANCH_HIERARCHY_TOTALS_SQL = """
    SELECT (4 - grouping(region) - grouping(state) - grouping(city) - grouping(branch_id))::INT AS depth,
           region, state, city, branch_id,
           sum(quantity)::BIGINT AS units_sold, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM fact_sales JOIN dim_branch USING (branch_id)
    GROUP BY ROLLUP (region, state, city, branch_id) HAVING count(*) > 0
"""


def branch_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rollup subtotals at every level, from the whole chain down to each branch."""
    return branches.branch_hierarchy_totals(read_star(spark, data_dir, "fact_sales"))
