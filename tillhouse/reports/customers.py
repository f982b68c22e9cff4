"""Customer reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import (
    mean_amount,
    money_sum_or_zero,
    revenue,
    transactions,
    net_units,
)
from tillhouse.operators.ordering import sort_by_measure_desc, sort_rows, top_k
from tillhouse.operators.star import CUSTOMER, Star
from tillhouse.operators.windows import above_average, rank_by
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.session import pin

_CUSTOMER_COLUMNS = ["customer_id", "customer_name"]


def _spending_by_customer(star: Star) -> DataFrame:
    return star.summarize(CUSTOMER, _CUSTOMER_COLUMNS, total_spending=revenue())


def customer_spend(star: Star) -> DataFrame:
    """Return total spending for each customer with purchases."""
    return sort_by_measure_desc(_spending_by_customer(star), "total_spending")


def top_spenders(star: Star, k: int = 3) -> DataFrame:
    """Return the top ``k`` customers by total spending, with their ID and name."""
    return top_k(_spending_by_customer(star), "total_spending", k)


def rank_customers(star: Star) -> DataFrame:
    """Rank all customers with purchases by total spending."""
    return rank_by(pin(_spending_by_customer(star)), "total_spending", "customer_rank")


def average_spending(star: Star) -> DataFrame:
    """Return the number of customers with purchases and their unrounded average spending."""
    avg_spending = F.try_divide(
        F.sum("total_spending").cast("double"), F.count("total_spending")
    )
    return _spending_by_customer(star).agg(
        F.count("*").alias("buyers"), avg_spending.alias("average_spending")
    )


def above_average_customers(star: Star) -> DataFrame:
    """Return customers whose spending exceeds the average among customers with purchases."""
    return sort_by_measure_desc(
        above_average(_spending_by_customer(star), "total_spending"), "total_spending"
    )


def customer_revenue(star: Star) -> DataFrame:
    """Return revenue and membership tier for each customer with purchases."""
    return sort_by_measure_desc(
        star.summarize(
            CUSTOMER, [*_CUSTOMER_COLUMNS, "membership"], total_revenue=revenue()
        ),
        "total_revenue",
    )


def customer_sales(star: Star) -> DataFrame:
    """Return units, revenue and membership tier for each customer with purchases."""
    report = star.summarize(
        CUSTOMER,
        [*_CUSTOMER_COLUMNS, "membership"],
        total_units_bought=net_units(),
        total_sales=revenue(),
    )
    return sort_by_measure_desc(report, "total_sales")


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total spending, with their city and membership tier."""
    return top_k(
        star.summarize(
            CUSTOMER, [*_CUSTOMER_COLUMNS, "city", "membership"], total_spent=revenue()
        ),
        "total_spent",
        k,
    )


def top_customer_name(star: Star) -> DataFrame:
    """Return the customer name with the highest spending. Customers who share a name are grouped together."""
    return top_k(
        star.summarize(CUSTOMER, ["customer_name"], total_spent=revenue()),
        "total_spent",
        1,
    )


def membership_summary(star: Star) -> DataFrame:
    """Return purchasing customers, transactions, units, average sale amount and revenue per membership tier."""
    report = star.summarize(
        CUSTOMER,
        ["membership"],
        total_customers=F.count_distinct("customer_id"),
        total_transactions=transactions(),
        total_items_purchased=net_units(),
        avg_transaction=mean_amount(),
        total_revenue=revenue(),
    )
    return sort_by_measure_desc(report, "total_revenue")


def purchase_frequency(star: Star) -> DataFrame:
    """Return the purchase count per customer, with 0 for customers without purchases."""
    report = star.summarize(
        CUSTOMER, _CUSTOMER_COLUMNS, how="left", purchase_frequency=transactions()
    )
    return sort_by_measure_desc(report, "purchase_frequency")


def customer_purchase_trend(sales: DataFrame) -> DataFrame:
    """Return each customer's active months, with the revenue change from the previous calendar month."""
    customer_window = Window.partitionBy("customer_id").orderBy("sales_month")
    month_index = _month_index("sales_month")
    month_gap = month_index - F.lag(month_index).over(customer_window)
    prev_month_revenue = F.when(
        month_gap == 1, F.lag("revenue").over(customer_window)
    ).when(month_gap > 1, 0)
    return _customer_months(sales).withColumns(
        {
            "revenue_change": (F.col("revenue") - prev_month_revenue).cast(MONEY_TOTAL),
            "months_since_last": month_gap,
        }
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """Return active customers, revenue and retention rate by monthly cohort and months since first purchase."""
    cohort_month = F.min("sales_month").over(Window.partitionBy("customer_id"))
    months_since_first = _month_index("sales_month") - _month_index("cohort_month")
    cohort_activity = (
        _customer_months(sales)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since_first.alias("months_since_first"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    report = cohort_activity.withColumn(
        "retention", F.col("active_customers") / cohort_size
    )
    return sort_rows(report, "cohort_month", "months_since_first")


def _customer_months(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per customer and active month, to keep per-customer window partitions small."""
    return (
        sales.dropna(subset=["customer_id", "sale_date"])
        .groupBy("customer_id", month_start("sale_date").alias("sales_month"))
        .agg(
            F.count("sale_id").alias("transactions"),
            money_sum_or_zero("total_amount").alias("revenue"),
        )
    )


def _month_index(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column)
