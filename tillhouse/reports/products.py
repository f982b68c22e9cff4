"""Product and category reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, revenue, net_units
from tillhouse.operators.modelling import deduplicate_dimension
from tillhouse.operators.ordering import sort_by_measure_desc, top_k, top_per_group
from tillhouse.operators.star import PRODUCT, Star, key_totals
from tillhouse.operators.windows import running_total
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.session import pin

_PRODUCT_COLUMNS = ["product_id", "product_name"]


def product_revenue(star: Star) -> DataFrame:
    """Return revenue per product."""
    return sort_by_measure_desc(
        star.summarize(PRODUCT, _PRODUCT_COLUMNS, total_revenue=revenue()),
        "total_revenue",
    )


def product_sales(star: Star) -> DataFrame:
    """Return units and revenue per product, with its category and brand."""
    report = star.summarize(
        PRODUCT,
        [*_PRODUCT_COLUMNS, "category", "brand"],
        total_units_sold=net_units(),
        total_revenue=revenue(),
    )
    return sort_by_measure_desc(report, "total_revenue")


def best_sellers(star: Star, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue, with their ID and name."""
    report = star.summarize(
        PRODUCT, _PRODUCT_COLUMNS, quantity_sold=net_units(), revenue=revenue()
    )
    return top_k(report, "revenue", k)


def top_products(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue, with their category."""
    report = star.summarize(
        PRODUCT,
        [*_PRODUCT_COLUMNS, "category"],
        units_sold=net_units(),
        total_revenue=revenue(),
    )
    return top_k(report, "total_revenue", k)


def product_dashboard(star: Star) -> DataFrame:
    """Return units and revenue by category, brand, name and list price. Products matching on all four are combined."""
    report = star.summarize(
        PRODUCT,
        ["category", "brand", "product_name", "price"],
        total=net_units(),
        revenue=revenue(),
    )
    return sort_by_measure_desc(
        report.withColumnRenamed("price", "unit_price"), "revenue"
    )


def category_revenue(star: Star) -> DataFrame:
    """Return revenue per category."""
    return sort_by_measure_desc(
        star.summarize(PRODUCT, ["category"], total_revenue=revenue()), "total_revenue"
    )


def category_summary(star: Star) -> DataFrame:
    """Return the number of distinct products sold, units and revenue per category."""
    report = star.summarize(
        PRODUCT,
        ["category"],
        total_products=F.count_distinct("product_id"),
        total_units_sold=net_units(),
        category_revenue=revenue(),
    )
    return sort_by_measure_desc(report, "category_revenue")


def top_product_per_category(star: Star) -> DataFrame:
    """Return the product name with the highest revenue in each category."""
    revenue_by_name = star.summarize(
        PRODUCT, ["category", "product_name"], total_revenue=revenue()
    )
    return top_per_group(revenue_by_name, ["category"], "total_revenue").drop("place")


def price_variance(star: Star) -> DataFrame:
    """Return list-price revenue, actual revenue and their difference (``discount``) per category.

    Only sales with a non-null quantity, amount and product price are included, and each is counted once.
    """
    totals = key_totals(
        star.sales.dropna(subset=["quantity", "total_amount"]), PRODUCT.key
    )
    products = deduplicate_dimension(
        star.members(PRODUCT).select(PRODUCT.key, "category", "price"), PRODUCT.key
    )
    list_revenue = money_sum(F.col("_units") * F.col("price"))
    report = (
        totals.join(products.dropna(subset="price"), PRODUCT.key)
        .groupBy("category")
        .agg(
            net_units().alias("units_sold"),
            list_revenue.alias("list_revenue"),
            revenue().alias("revenue"),
            (list_revenue - revenue()).cast(MONEY_TOTAL).alias("discount"),
        )
    )
    return sort_by_measure_desc(report, "discount")


def abc_classes(star: Star, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Assign ABC (Pareto) classes to products with positive revenue, in descending order of revenue.

    Class A is the smallest set of products that reaches ``a_percent`` of that revenue, B extends it to ``b_percent``,
    and C is the remainder. Products are identified by ID and included even if missing from the dimension.
    """
    positive_totals = pin(
        star.totals(PRODUCT)
        .select(PRODUCT.key, F.col("_revenue").alias("revenue"))
        .filter("revenue > 0")
    )
    cumulative = running_total(
        positive_totals.select((-F.col("revenue")).alias("_best_first"), "*"),
        "revenue",
        "_running",
    )
    preceding_revenue_x100 = (F.col("_running") - F.col("revenue")) * 100
    grand_total = positive_totals.agg(F.sum("revenue")).scalar()
    abc_class = F.when(preceding_revenue_x100 < grand_total * a_percent, "A").when(
        preceding_revenue_x100 < grand_total * b_percent, "B"
    )
    return cumulative.select(
        PRODUCT.key,
        "revenue",
        F.col("_running").cast(MONEY_TOTAL).alias("running_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )
