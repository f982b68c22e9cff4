"""Market basket analysis: frequent itemsets of products bought in the same visit.

Itemsets are mined level by level from (basket, product) rows, without collecting entire baskets or using recursion.
This supports very large baskets, such as when a walk-in account makes a branch's daily sales look like one visit.

Only pair generation can be quadratic in basket size. However, a pair that occurs in ``n`` baskets still occurs in at
least ``n - s`` after excluding each product's ``s`` largest baskets. Pairs are therefore generated without those
baskets, and candidates close enough to the minimum support are then checked against them.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, stack
from tillhouse.session import get_parallelism, pin, create_scratch_dir

BASKET_KEY = ["customer_id", "branch_id", "date_id"]
# Larger baskets are split into chunks of about this many products, and chunk pairs are distributed across tasks.
LARGE_BASKET_SIZE = 500


def frequent_product_sets(
    sales: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 50_000,
    wide_basket: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset must occur in at least ``min_baskets`` baskets and in at least ``1 / support_divisor`` of all baskets.
    """
    purchases = sales.select(*BASKET_KEY, F.col("product_id").alias("product")).dropna()
    min_support = max(
        min_baskets,
        math.ceil(purchases.select(*BASKET_KEY).distinct().count() / support_divisor),
        1,
    )
    with create_scratch_dir(sales.sparkSession, "baskets") as scratch:
        frequent_items = pin(
            purchases.groupBy("product").count().filter(F.col("count") >= min_support),
            scratch,
        )
        # Order items by ascending frequency to limit the candidate extensions of each itemset.
        item = F.struct("count", "product").alias("item")
        items = pin(
            skew_join(purchases, frequent_items, "product")
            .select(*BASKET_KEY, item)
            .distinct(),
            scratch,
        )
        pairs = pin(_frequent_pairs(items, min_support, wide_basket), scratch)

        levels = [pin(pairs.selectExpr("array(item, next) AS items", "baskets"))]
        singleton = F.array("item").alias("items")
        occurrences = _extend_itemsets(
            items.select(*BASKET_KEY, singleton), pairs.select(singleton, "next"), items
        )
        while not (
            candidates := pin(_candidate_extensions(levels[-1], pairs), scratch)
        ).isEmpty():
            occurrences = pin(_extend_itemsets(occurrences, candidates, items), scratch)
            support_counts = occurrences.groupBy("items").agg(
                F.count("*").alias("baskets")
            )
            levels.append(pin(support_counts.filter(F.col("baskets") >= min_support)))

    return stack(levels).select(
        F.array_join(F.sort_array("items.product").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        F.array_size("items").alias("set_size"),
        "baskets",
    )


def _frequent_pairs(items: DataFrame, min_support: int, wide_basket: int) -> DataFrame:
    """Return frequent pairs, with ``item`` less than ``next`` and the support count in ``baskets``."""
    max_excluded = min(min_support - 1, math.ceil(math.sqrt(min_support)))
    basket_sizes = (
        items.groupBy(*BASKET_KEY).agg(F.count("*").alias("width")).filter("width > 1")
    )
    items = skew_join(items, basket_sizes, BASKET_KEY)
    largest_first = Window.partitionBy("item").orderBy(F.desc("width"), *BASKET_KEY)
    excluded = items.withColumn("place", F.row_number().over(largest_first)).filter(
        F.col("place") <= max_excluded
    )
    excluded = excluded.select(*BASKET_KEY, "item")

    pair_counts = _count_pairs(
        items.join(excluded, [*BASKET_KEY, "item"], "left_anti"), wide_basket
    )
    candidates = pair_counts.filter(F.col("baskets") >= min_support - max_excluded)
    directed = candidates.selectExpr(
        "pair", "stack(2, pair[0], pair[1], pair[1], pair[0]) AS (item, other)"
    )
    lookups = skew_join(directed, excluded, "item", keys_like=items).selectExpr(
        "pair", *BASKET_KEY, "other AS item"
    )
    matches = (
        lookups.join(items, [*BASKET_KEY, "item"], "left_semi").drop("item").distinct()
    )
    totals = (
        candidates.union(matches.select("pair", F.lit(1)))
        .groupBy("pair")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return totals.filter(F.col("baskets") >= min_support).selectExpr(
        "pair[0] AS item", "pair[1] AS next", "baskets"
    )


def _count_pairs(items: DataFrame, wide_basket: int) -> DataFrame:
    """Count the ``baskets`` containing each item ``pair``. Counts are partially aggregated before the shuffle."""
    num_chunks = F.ceil(F.col("width") / wide_basket)
    chunks = items.groupBy(
        *BASKET_KEY,
        num_chunks.alias("pieces"),
        F.pmod(F.xxhash64("item"), num_chunks).alias("piece"),
    )
    tiles = (
        chunks.agg(F.collect_list("item").alias("items"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("tile", F.sort_array(F.array("piece", "other")))
        .repartition(get_parallelism(items.sparkSession), *BASKET_KEY, "tile")
        .groupBy(*BASKET_KEY, "tile")
        .agg(F.collect_list("items").alias("sides"))
    )
    pairs = tiles.selectExpr(
        "size(sides) = 2 AS is_mixed",
        "element_at(sides, -1) AS others",
        "explode(sides[0]) AS a",
    )
    pairs = pairs.selectExpr("is_mixed", "a", "explode(others) AS b").filter(
        "is_mixed OR a < b"
    )
    return pairs.groupBy(
        F.array(F.least("a", "b"), F.greatest("a", "b")).alias("pair")
    ).agg(F.expr("count(*) baskets"))


def _candidate_extensions(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each itemset with every ``next`` item that forms a frequent pair with both its first and last items."""
    extensions = skew_join(
        itemsets.selectExpr("items", "element_at(items, -1) AS item"), pairs, "item"
    )
    with_first_item = extensions.selectExpr("items", "next", "items[0] AS item")
    return with_first_item.join(pairs, ["item", "next"], "left_semi").select(
        "items", "next"
    )


def _extend_itemsets(
    occurrences: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Extend each basket's itemsets with the candidate ``next`` items that the basket also contains."""
    joined = skew_join(occurrences, candidates, "items").withColumnRenamed(
        "next", "item"
    )
    return joined.join(items, [*BASKET_KEY, "item"], "left_semi").selectExpr(
        *BASKET_KEY, "array_append(items, item) AS items"
    )
