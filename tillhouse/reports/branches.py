"""Sales reports by branch and location. ``state`` always refers to the branch's state, not the customer's."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_range
from tillhouse.functions.measures import (
    money_sum,
    money_sum_or_zero,
    revenue,
    net_units,
)
from tillhouse.operators.ordering import sort_by_measure_desc, top_k
from tillhouse.operators.star import BRANCH, Star
from tillhouse.operators.windows import rank_by
from tillhouse.session import pin

_BRANCH_COLUMNS = ["branch_id", "branch_name"]
_HIERARCHY = ["region", "state", "city", "branch_id"]


def _sales_by_branch(star: Star) -> DataFrame:
    return star.summarize(BRANCH, _BRANCH_COLUMNS, total_sales=revenue())


def top_branch(star: Star) -> DataFrame:
    """Return the branch with the highest revenue."""
    return top_k(_sales_by_branch(star), "total_sales", 1)


def rank_branches(star: Star) -> DataFrame:
    """Rank branches by revenue, excluding those with no sales."""
    return rank_by(pin(_sales_by_branch(star)), "total_sales", "branch_rank")


def branch_revenue(star: Star) -> DataFrame:
    """Return revenue per branch, with its state."""
    return sort_by_measure_desc(
        star.summarize(BRANCH, [*_BRANCH_COLUMNS, "state"], total_revenue=revenue()),
        "total_revenue",
    )


def branch_sales(star: Star) -> DataFrame:
    """Return units sold and revenue per branch, with its city and state."""
    report = star.summarize(
        BRANCH,
        [*_BRANCH_COLUMNS, "city", "state"],
        total_units_sold=net_units(),
        total_revenue=revenue(),
    )
    return sort_by_measure_desc(report, "total_revenue")


def top_branches(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` branches by revenue, with their location and manager."""
    report = star.summarize(
        BRANCH,
        [*_BRANCH_COLUMNS, "city", "state", "manager_name"],
        total_revenue=revenue(),
    )
    return top_k(report, "total_revenue", k)


def branch_dashboard(star: Star) -> DataFrame:
    """Return the distinct invoice count, units sold and revenue by location, branch name and manager."""
    group_cols = ["region", "state", "city", "branch_name", "manager_name"]
    totals = star.summarize(
        BRANCH, group_cols, items_sold=net_units(), total_branch_revenue=revenue()
    )
    invoice_counts = star.count_distinct(
        BRANCH, group_cols, "sale_id", "total_invoices"
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("total_invoices", "items_sold", "total_branch_revenue")
    ]
    report = (
        totals.unionByName(invoice_counts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )
    return sort_by_measure_desc(report, "total_branch_revenue")


def state_revenue(star: Star) -> DataFrame:
    """Return units sold, revenue and the number of branches with sales per state."""
    report = star.summarize(
        BRANCH,
        ["state"],
        total_branches=F.count_distinct("branch_id"),
        total_units_sold=net_units(),
        total_revenue=revenue(),
    )
    return sort_by_measure_desc(report, "total_revenue")


def regional_sales(star: Star) -> DataFrame:
    """Return units sold, revenue and the number of branches with sales per region."""
    report = star.summarize(
        BRANCH,
        ["region"],
        branch_count=F.count_distinct("branch_id"),
        total_units_sold=net_units(),
        regional_revenue=revenue(),
    )
    return sort_by_measure_desc(report, "regional_revenue")


def branch_hierarchy_totals(star: Star) -> DataFrame:
    """Roll up sales by region, state, city and branch. ``depth`` ranges from 0 (grand total) to 4 (branch)."""
    depth = len(_HIERARCHY) - F.bit_count(F.grouping_id())
    return (
        star.summarize(BRANCH, _HIERARCHY, units_sold=net_units(), revenue=revenue())
        .rollup(*_HIERARCHY)
        .agg(
            depth.alias("depth"),
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
        )
        .select("depth", *_HIERARCHY, "units_sold", "revenue")
    )


def branch_daily_trend(sales: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and YTD revenue per branch, zero-filling gaps between its first and last sale."""
    branch_window = Window.partitionBy("branch_id").orderBy("sale_date")
    ytd_window = Window.partitionBy("branch_id", F.year("sale_date")).orderBy(
        "sale_date"
    )
    sale_date = F.col("sale_date")
    fill_end_date = F.col("_until")
    daily_revenue = (
        sales.dropna(subset=["branch_id", "sale_date"])
        .groupBy("branch_id", sale_date)
        .agg(money_sum_or_zero("total_amount").alias("_revenue"))
        .withColumn(
            "_until",
            F.coalesce(F.date_sub(F.lead(sale_date).over(branch_window), 1), sale_date),
        )
        .withColumn("_day", F.explode(date_range(sale_date, fill_end_date)))
        .select(
            "branch_id",
            F.col("_day").alias("sale_date"),
            F.when(F.col("_day") == sale_date, F.col("_revenue"))
            .otherwise(0)
            .alias("daily_revenue"),
        )
    )
    revenue_sum = F.sum("daily_revenue")
    revenue_type = daily_revenue.schema["daily_revenue"].dataType
    return daily_revenue.withColumns(
        {
            "revenue_7d": revenue_sum.over(
                branch_window.rowsBetween(-6, Window.currentRow)
            ).cast(revenue_type),
            "revenue_ytd": revenue_sum.over(ytd_window).cast(revenue_type),
        }
    )
