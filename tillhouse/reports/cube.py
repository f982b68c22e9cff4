"""Sales cube over year, region, category and membership, with exact distinct buyer counts.

Using ``count_distinct`` in a cube would shuffle each sale's customer ID sixteen times. Instead, sales are
pre-aggregated into *cells*, one per customer, year, region and category. For each grouping set, exactly one cell per
customer is flagged in each group. Summing the flags gives the distinct buyer count, so the cube only runs over a
small aggregated dataset.

Computing the flags sorts the cells three times, so the number of partitions scales with the input size.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum
from tillhouse.operators.joins import find_hot_keys
from tillhouse.operators.star import BRANCH, CUSTOMER, DATE, PRODUCT, Star
from tillhouse.session import get_parallelism

# Target average number of sales and customer rows that each task aggregates and sorts.
ROWS_PER_TASK = 500_000

_SALE_AXES = ["year_no", "region", "category"]
_CELL = ["customer_id", *_SALE_AXES, "_weight"]
# Every subset of the three dimensions is a prefix of one of these sort orders.
_ORDERS = [
    ["year_no", "region", "category"],
    ["region", "category"],
    ["category", "year_no"],
]
_TOTALS = ["_transactions", "_units", "_revenue"]


def sales_cube(star: Star) -> DataFrame:
    """Return buyers, transactions, units and revenue per group. ``rolled_up`` is a bitmask of omitted dimensions."""
    customers = star.members(CUSTOMER)
    row_count = star.sales.count() + customers.count()
    num_partitions = max(
        get_parallelism(customers.sparkSession), math.ceil(row_count / ROWS_PER_TASK)
    )
    flags = _first_occurrence_flags()
    totals = (
        _aggregate_cells(star, num_partitions)
        .withColumns(flags)
        .join(_membership_counts(customers, num_partitions), "customer_id")
        .groupBy(*_SALE_AXES, "membership", "_is_first_tier", "_weight", "_repeats")
        .agg(*[F.sum(name).alias(name) for name in (*flags, *_TOTALS)])
    )

    join_fanout = F.col("_weight") * F.col("_repeats")
    grouping_id = F.grouping_id().cast("int")
    # When membership is rolled up, count customers only in their first tier to avoid double counting.
    buyers = [
        F.sum(flag)
        for name in sorted(flags)
        for flag in (name, F.when(F.col("_is_first_tier"), F.col(name)))
    ]
    cube = totals.cube(*_SALE_AXES, "membership").agg(
        grouping_id.alias("rolled_up"),
        F.get(F.array(*buyers), grouping_id).alias("buyers"),
        F.sum(F.col("_transactions") * join_fanout).alias("transactions"),
        F.sum(F.col("_units") * join_fanout).alias("units_sold"),
        money_sum(F.col("_revenue") * join_fanout).alias("revenue"),
    )
    return cube.select(
        "rolled_up",
        *_SALE_AXES,
        "membership",
        "buyers",
        "transactions",
        "units_sold",
        "revenue",
    )


def _aggregate_cells(star: Star, num_partitions: int) -> DataFrame:
    """Aggregate sales per cell, hash-partitioned by customer into ``num_partitions`` partitions.

    Most cells contain only one or two sales, so map-side aggregation would use a lot of memory and barely reduce the
    shuffle. Only hot customer keys, such as a walk-in account, are pre-aggregated to avoid partition skew.
    """
    sales = (
        star.enrich_weighted(
            {DATE: ["year_no"], BRANCH: ["region"], PRODUCT: ["category"]}
        )
        .filter(F.col("customer_id").isNotNull())
        .select(
            *_CELL,
            F.col("sale_id").isNotNull().cast("long"),
            "quantity",
            "total_amount",
        )
        .toDF(*_CELL, *_TOTALS)
    )
    agg_exprs = [F.sum(name).alias(name) for name in _TOTALS]
    if hot_keys := [
        key
        for key in find_hot_keys(star.sales, F.col("customer_id"))
        if key is not None
    ]:
        is_hot_key = F.col("customer_id").isin(hot_keys)
        sales = sales.filter(~is_hot_key).unionByName(
            sales.filter(is_hot_key).groupBy(*_CELL).agg(*agg_exprs)
        )
    return (
        sales.repartition(num_partitions, "customer_id").groupBy(*_CELL).agg(*agg_exprs)
    )


def _first_occurrence_flags() -> dict[str, Column]:
    """Build one flag column per grouping set: 1 for a customer's first cell in each group, otherwise 0.

    Each column name ends with the bitmask of the rolled-up dimensions. A window partition contains one customer's
    cells, so its size is bounded by dimension cardinality rather than by the number of sales.
    """
    flags = {}
    for sort_cols in _ORDERS:
        window = Window.partitionBy("customer_id").orderBy(*sort_cols)
        is_first = F.row_number().over(window) == 1
        grouping_id = 2 ** len(_SALE_AXES) - 1
        flags.setdefault(f"_mark_{grouping_id}", is_first.cast("int"))
        for col_name in sort_cols:
            is_first |= ~F.lag(col_name).over(window).eqNullSafe(F.col(col_name))
            grouping_id -= 2 ** _SALE_AXES[::-1].index(col_name)
            flags[f"_mark_{grouping_id}"] = is_first.cast("int")
    return flags


def _membership_counts(customers: DataFrame, num_partitions: int) -> DataFrame:
    """Count dimension rows per customer and membership tier, and flag each customer's first tier."""
    window = Window.partitionBy("customer_id").orderBy("membership")
    tiers = customers.groupBy("customer_id", "membership").agg(
        F.count("*").alias("_repeats")
    )
    return tiers.repartition(num_partitions, "customer_id").withColumn(
        "_is_first_tier", F.row_number().over(window) == 1
    )
