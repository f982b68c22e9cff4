"""Sales reports by time period. Periods without sales are omitted, and months are sorted in calendar order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.measures import (
    money_sum,
    money_sum_or_zero,
    revenue,
    transactions,
    net_units,
)
from tillhouse.operators.changes import signed_value
from tillhouse.operators.ordering import sort_rows
from tillhouse.operators.star import BRANCH, DATE, Star
from tillhouse.schemas import MONEY_TOTAL


def _sort_by_month(report: DataFrame) -> DataFrame:
    return sort_rows(report, "year_no", month_number(F.col("month_name")), "month_name")


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Return revenue per month based on ``sale_date``, without joining the date dimension."""
    grouped = sales.groupBy(month_start("sale_date").alias("sales_month"))
    return sort_rows(
        grouped.agg(money_sum("total_amount").alias("monthly_revenue")), "sales_month"
    )


def calendar_revenue(star: Star) -> DataFrame:
    """Return revenue by year, quarter and month."""
    return _sort_by_month(
        star.summarize(
            DATE, ["year_no", "quarter_name", "month_name"], monthly_revenue=revenue()
        )
    )


def monthly_sales(star: Star) -> DataFrame:
    """Return units and revenue per month."""
    report = star.summarize(
        DATE,
        ["year_no", "month_name"],
        total_units_sold=net_units(),
        monthly_revenue=revenue(),
    )
    return _sort_by_month(report)


def quarterly_sales(star: Star) -> DataFrame:
    """Return units and revenue per quarter."""
    group_by = ["year_no", "quarter_name"]
    return sort_rows(
        star.summarize(
            DATE, group_by, total_units_sold=net_units(), quarterly_revenue=revenue()
        ),
        *group_by
    )


def daily_trend(star: Star) -> DataFrame:
    """Return transactions, units and revenue per day, with the month name."""
    group_by = ["calendar_date", "month_name"]
    report = star.summarize(
        DATE,
        group_by,
        total_transactions=transactions(),
        items_sold=net_units(),
        daily_revenue=revenue(),
    )
    return sort_rows(report, *group_by)


def daily_weekday_trend(star: Star) -> DataFrame:
    """Return transactions, units and revenue per day, with the weekday name and weekend flag."""
    group_by = ["calendar_date", "day_name", "is_weekend"]
    report = star.summarize(
        DATE,
        group_by,
        daily_transactions=transactions(),
        total_units_sold=net_units(),
        daily_revenue=revenue(),
    )
    return sort_rows(report, *group_by)


def restated_revenue(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return monthly revenue before and after ``changes``, with the difference split into new sales and corrections."""
    signed_amount = signed_value("total_amount")
    deltas = changes.select(
        "sale_date",
        F.when(~F.col("is_update"), signed_amount).alias("new_revenue"),
        F.when(F.col("is_update"), signed_amount).alias("corrections"),
    )
    baseline = sales.select("sale_date", F.col("total_amount").alias("revenue_before"))
    revenue_columns = ["revenue_before", "new_revenue", "corrections"]
    monthly_totals = (
        baseline.unionByName(deltas, allowMissingColumns=True)
        .groupBy(month_start("sale_date").alias("sales_month"))
        .agg(*[money_sum_or_zero(column).alias(column) for column in revenue_columns])
    )
    return sort_rows(
        monthly_totals.withColumn(
            "revenue_after", sum(map(F.col, revenue_columns)).cast(MONEY_TOTAL)
        ),
        "sales_month",
    )


def regional_growth(star: Star) -> DataFrame:
    """Return quarterly revenue per region, with the prior-year value and year-over-year ``growth`` as a fraction."""
    daily_totals = star.sales.groupBy(BRANCH.key, DATE.key).agg(
        F.sum("total_amount").alias("_revenue")
    )
    quarterly_totals = (
        Star(daily_totals, star.read)
        .enrich_weighted({BRANCH: ["region"], DATE: ["year_no", "quarter_name"]})
        .groupBy("region", "year_no", "quarter_name")
        .agg(money_sum(F.col("_revenue") * F.col("_weight")).alias("revenue"))
    )
    yoy_window = Window.partitionBy("region", "quarter_name").orderBy("year_no")
    prev_year_revenue = F.when(
        F.lag("year_no").over(yoy_window) == F.col("year_no") - 1,
        F.lag("revenue").over(yoy_window),
    )
    revenue_change = F.col("revenue") - F.col("year_before")
    baseline = F.abs("year_before")
    report = quarterly_totals.withColumn("year_before", prev_year_revenue)
    report = report.withColumn(
        "growth", F.try_divide(revenue_change.cast("double"), baseline.cast("double"))
    )
    return sort_rows(report, "region", "year_no", "quarter_name")
