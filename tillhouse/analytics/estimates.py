"""Approximate dashboard metrics from mergeable sketches. Sales are scanned once and only sketches are shuffled."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.star import PRODUCT, Star
from tillhouse.session import get_parallelism

# 2^13 registers give a HyperLogLog sketch a standard error of about 1.2%.
HLL_REGISTER_BITS = 13
# Relative rank error is at most 2 / QUANTILE_STEPS: half from the sketch and half from sampling it at fixed steps.
QUANTILE_STEPS = 1_000

_DISTINCT_COUNT_COLUMNS = {
    "invoices": "sale_id",
    "customers": "customer_id",
    "products": "product_id",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def branch_reach(sales: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct invoices, customers and products, per branch and chain-wide.

    The chain-wide row merges the branch sketches, which avoids a second scan.
    """
    sketches = sales.groupBy("branch_id").agg(
        F.count("*").alias("fact_rows"),
        *[
            F.hll_sketch_agg(column, HLL_REGISTER_BITS).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )
    branch_counts = sketches.select(
        F.lit("branch").alias("scope"),
        "branch_id",
        "fact_rows",
        *[F.hll_sketch_estimate(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS],
    )
    chain_counts = sketches.agg(
        F.lit("all").alias("scope"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("fact_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    )
    return branch_counts.unionByName(chain_counts, allowMissingColumns=True)


def sale_quantiles(star: Star) -> DataFrame:
    """Return the count and approximate median, 90th and 99th percentiles of sale amounts per category.

    Each sale is weighted by its number of matching product rows, but sketches do not support weights. One sketch is
    therefore built per weight and sampled at evenly spaced percentiles, and the quantiles come from those samples.
    """
    grid = F.expr(
        f"array({', '.join(f'{step / QUANTILE_STEPS}D' for step in range(1, QUANTILE_STEPS + 1))})"
    )
    sketches = (
        star.enrich_weighted({PRODUCT: ["category"]})
        .filter(F.col("total_amount").isNotNull())
        .groupBy("category", "_weight")
        .agg(
            F.sum("_weight").alias("mass"),
            F.percentile_approx("total_amount", grid, QUANTILE_STEPS).alias("steps"),
        )
    )
    category_window = Window.partitionBy("category")
    amounts = sketches.withColumn("amount", F.explode("steps")).withColumn(
        "share",
        F.sum("mass").over(category_window.orderBy("amount"))
        / F.sum("mass").over(category_window),
    )
    return amounts.groupBy("category").agg(
        F.expr(f"sum(mass) DIV {QUANTILE_STEPS}").alias("amount_count"),
        *[
            F.min(F.when(F.col("share") >= q, F.col("amount"))).alias(name)
            for name, q in _QUANTILES.items()
        ],
    )


def frequent_products(
    sales: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return heavy hitters: all products with at least ``min_share`` of sales, none below ``min_share - tolerance``.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of all rows. It is sized for half
    the tolerance, and the cutoff is midway between the two bounds. A single task merges the sketches, so their number
    scales with the cluster size rather than the table size.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("The tolerance must be positive and below the share")
    cutoff = min_share - tolerance / 2
    top_k = F.call_function(
        "approx_top_k",
        "product_id",
        F.lit(math.ceil(1 / (min_share - tolerance))),
        F.lit(math.ceil(7 / tolerance)),
    )
    return (
        sales.filter(F.col("product_id").isNotNull())
        .coalesce(get_parallelism(sales.sparkSession))
        .agg(top_k.alias("leaders"), F.count("*").alias("total_rows"))
        .select(F.inline("leaders").alias("product_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= cutoff * F.col("total_rows"))
    )
