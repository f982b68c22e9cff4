"""Reports on the sales fact table, and reports that span several dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, revenue, net_units
from tillhouse.operators.joins import stack
from tillhouse.operators.ordering import sort_rows, top_k, top_per_group
from tillhouse.operators.star import BRANCH, CUSTOMER, DATE, PRODUCT, Dimension, Star
from tillhouse.operators.windows import number_rows, running_total, with_average

_OVERVIEW_AXES = {
    CUSTOMER: "membership",
    PRODUCT: "category",
    BRANCH: "region",
    DATE: "calendar_date",
}


def total_revenue(sales: DataFrame) -> DataFrame:
    """Return the total revenue of all sales or orders, including those with unmatched dimension keys."""
    return sales.agg(money_sum("total_amount").alias("total_revenue"))


def sale_lookup(sales: DataFrame, sale_id: int) -> DataFrame:
    """Return all rows with the given ``sale_id``."""
    return sales.filter(F.col("sale_id") == sale_id)


def sorted_sales(sales: DataFrame) -> DataFrame:
    """Return all sales sorted by sale ID, with a ``row_no`` column."""
    return number_rows(sales, "row_no")


def running_revenue(sales: DataFrame) -> DataFrame:
    """Return cumulative revenue at each sale, ordered by date, sale ID and amount."""
    cumulative = running_total(
        sales.select("sale_date", "sale_id", "total_amount"),
        "total_amount",
        "running_revenue",
    )
    return cumulative.select("sale_id", "sale_date", "total_amount", "running_revenue")


def sales_with_average(sales: DataFrame) -> DataFrame:
    """Return each sale with the overall average sale amount, sorted by date."""
    amounts = sales.select("sale_id", "sale_date", "total_amount")
    return sort_rows(
        with_average(amounts, "total_amount", "average_sale_amount"), "sale_date"
    )


def sales_detail(star: Star) -> DataFrame:
    """Enrich each sale with its customer, product and branch names. Requires a ``sale_date`` column."""
    enriched = star.enrich(
        {
            BRANCH: ["branch_name"],
            PRODUCT: ["product_name", "category"],
            CUSTOMER: ["customer_name"],
        }
    )
    return enriched.select(
        "sale_id",
        "customer_name",
        "product_name",
        "category",
        "branch_name",
        "quantity",
        "sale_date",
        "total_amount",
    )


def sales_leaders(
    star: Star, num_customers: int = 5, num_products: int = 5, num_branches: int = 1
) -> DataFrame:
    """Return revenue leaderboards of the given sizes for customers, products and branches."""

    def build_leaderboard(dimension: Dimension, k: int) -> DataFrame:
        group_by = [dimension.key, f"{dimension.name}_name"]
        top_members = top_k(
            star.summarize(
                dimension, group_by, quantity_sold=net_units(), revenue=revenue()
            ),
            "revenue",
            k,
        )
        leaderboard = top_members.toDF(
            "member_id", "member_name", "quantity_sold", "revenue"
        )
        return leaderboard.withColumn("board", F.lit(dimension.name))

    leaderboards = stack(
        [
            build_leaderboard(CUSTOMER, num_customers),
            build_leaderboard(PRODUCT, num_products),
            build_leaderboard(BRANCH, num_branches),
        ]
    )
    ranked = top_per_group(
        leaderboards,
        ["board"],
        "revenue",
        max(num_customers, num_products, num_branches),
    )
    return ranked.select(
        "board", "place", "member_id", "member_name", "quantity_sold", "revenue"
    )


def star_overview(star: Star) -> DataFrame:
    """Union summaries by membership tier, category, region and day: dimension members with sales, units and revenue."""
    measures = {"units_sold": net_units(), "revenue": revenue()}
    return stack(
        star.summarize(
            dimension, [attribute], members=F.count_distinct(dimension.key), **measures
        ).select(
            F.lit(attribute).alias("report"),
            F.col(attribute).cast("string").alias("label"),
            "members",
            *measures,
        )
        for dimension, attribute in _OVERVIEW_AXES.items()
    )
