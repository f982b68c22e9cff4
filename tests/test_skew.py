"""Test that skew-aware joins, row replication and global windows are correct and spread hot keys across partitions."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from tests.support import bag, create_df, money, session_settings
from tillhouse.operators.copies import repeat_rows
from tillhouse.operators.joins import skew_join, skew_join_all
from tillhouse.operators.merge import merge
from tillhouse.operators.ordering import sort_rows, top_k, top_per_group
from tillhouse.operators.star import BRANCH, PRODUCT, Star
from tillhouse.operators.windows import (
    above_average,
    number_rows,
    rank_by,
    running_total,
)
from tillhouse.schemas import BIGINT, MONEY, layout

AMOUNTS_SCHEMA = layout(id=BIGINT, amount=MONEY)


def largest_task_share(df) -> float:
    with session_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = bag(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def hot_rows(spark):
    """Return 3,000 skewed rows: a third have key 7 and a third have a null key."""
    return spark.range(3000, numPartitions=16).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture(
    params=[(5, money(3)), (None, None), (0, None)],
    ids=["copies", "nulls last", "nulls first"],
)
def amounts(spark, request):
    """Return rows with ties, nulls and negative amounts. A third are duplicates of a single row."""
    rng = random.Random(1)
    rows = [
        (rng.choice([None, *range(1, 30)]), money(rng.choice([None, -2, 0, 3, 7.5])))
        for _ in range(400)
    ]
    return create_df(
        spark, rng.sample(rows + [request.param] * 200, 600), AMOUNTS_SCHEMA
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, hot_rows, how):
    lookup = create_df(
        spark,
        [(7, 1), (7, 1), (7, 2), (4, 3), (None, 4), (-1, 5)],
        layout(key=BIGINT, value=BIGINT),
    )
    assert bag(skew_join(hot_rows, lookup, "key", how)) == bag(
        hot_rows.join(lookup, "key", how)
    )


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_large, hot_rows):
    assert (
        skew_join(
            hot_rows, spark.range(7, 8).selectExpr("int(id) AS key"), "key"
        ).count()
        == 1001
    )


def test_salted_join_distributes_hot_and_null_keys(spark, as_if_large, hot_rows):
    lookup = spark.range(3000).selectExpr("id AS key", "id AS value")
    assert largest_task_share(hot_rows.join(lookup, "key", "left")) > 1 / 3
    assert largest_task_share(skew_join(hot_rows, lookup, "key", "left")) < 0.3


@pytest.mark.parametrize("keys", [("key", "other"), ("other", "key")])
def test_skew_join_all_distributes_hot_keys_of_each_join(
    spark, as_if_large, hot_rows, keys
):
    df = hot_rows.selectExpr("*", "if(id % 2 = 0, 11, id) AS other")
    lookups = {
        key: spark.range(3000).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        for key in keys
    }
    joined = skew_join_all(df, lookups, "left")
    assert bag(joined) == bag(
        df.join(lookups[keys[0]], keys[0], "left").join(
            lookups[keys[1]], keys[1], "left"
        )
    )
    assert largest_task_share(joined) < 0.3


def test_salted_join_rejects_full_outer_join(hot_rows):
    with pytest.raises(ValueError, match="join type"):
        skew_join(hot_rows, hot_rows, "key", "full")


def test_duplicate_dimension_rows_increase_weight_without_fan_out(spark, any_size):
    sales = spark.range(10).selectExpr("id % 2 AS product_id", "0L AS branch_id")
    dimension = spark.range(3000).selectExpr(
        "0L AS product_id", "0L AS branch_id", "id % 3 = 0 AS category"
    )
    weighted = Star(sales, lambda _: dimension).enrich_weighted(
        {PRODUCT: ["category"], BRANCH: []}
    )
    assert bag(weighted.select("category", "_weight")) == {
        (True, 1000 * 3000): 5,
        (False, 2000 * 3000): 5,
    }


def test_merge_distributes_hot_key_rows(spark, as_if_large, hot_rows):
    source = create_df(
        spark, [(1, -1, 7), (2, -2, 4)], layout(arrival=BIGINT, id=BIGINT, key=BIGINT)
    )
    merged = merge(hot_rows, source, "key", ["arrival"])
    assert merged.filter("id < 0").count() == 1002
    assert largest_task_share(merged) < 0.1


def test_sort_distributes_equal_keys_and_orders_nulls_last(hot_rows):
    ordered = sort_rows(hot_rows, "key")
    keys = [row.key for row in ordered.collect()]
    assert keys == sorted(keys, key=lambda key: (key is None, key))
    assert largest_task_share(ordered) < 0.25


def test_repeat_rows_produces_exact_counts_and_distributes_copies(spark):
    counts = {1: 1, 2: 10, 3: 11, 4: 2005, 5: 0, 6: -3, 7: None}
    repeated = repeat_rows(
        create_df(spark, counts.items(), layout(id=BIGINT, copies=BIGINT)),
        "copies",
        chunk=10,
    )
    assert bag(repeated) == {(1,): 1, (2,): 10, (3,): 11, (4,): 2005}
    assert largest_task_share(repeated) < 0.25


def test_row_numbers_match_unpartitioned_window(amounts, any_size):
    window = Window.orderBy(F.asc_nulls_last("id"), F.asc_nulls_last("amount"))
    assert (
        number_rows(amounts, "n").collect()
        == amounts.select(F.row_number().over(window), "*").collect()
    )


def test_running_totals_match_unpartitioned_window(amounts, any_size):
    window = Window.orderBy(F.asc_nulls_last("id"), F.asc_nulls_last("amount"))
    expected = amounts.select(
        "*", F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    assert running_total(amounts, "amount", "sum").collect() == expected.collect()


def test_ranks_match_unpartitioned_window(amounts, any_size):
    ranked = rank_by(amounts, "amount", "rank").collect()
    assert bag(ranked) == bag(
        amounts.select("*", F.rank().over(Window.orderBy(F.desc_nulls_last("amount"))))
    )
    assert [row.rank for row in ranked] == sorted(row.rank for row in ranked)


def test_global_windows_distribute_duplicate_rows(amounts, as_if_large):
    assert largest_task_share(running_total(amounts, "amount", "sum")) < 0.25
    assert largest_task_share(number_rows(amounts, "n")) < 0.25


def test_rank_by_distributes_tied_rows(hot_rows, as_if_large):
    assert largest_task_share(rank_by(hot_rows, "key", "rank")) < 0.25


def test_results_are_unchanged_after_lost_shuffle_output_is_recomputed(
    spark, as_if_large, hot_rows
):
    salted = skew_join(hot_rows, spark.range(10).selectExpr("id AS key"), "key", "left")
    results = [salted, number_rows(salted, "n"), rank_by(hot_rows, "key", "rank")]
    expected = list(map(bag, results))
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    map_output_tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert list(map(bag, results)) == expected


def test_number_rows_supports_string_and_timestamp_columns(spark, as_if_large):
    texts = ['a"\\', "～", "\U0001f600", ""]
    rows = [
        (text, datetime(2026, 3, 8, 2, 30, 0, microsecond))
        for text in texts
        for microsecond in range(9)
    ]
    numbered = number_rows(
        create_df(spark, rows * 3, layout(text=StringType(), at=TimestampNTZType())),
        "n",
    )
    assert numbered.collect() == [
        (row_number, *row) for row_number, row in enumerate(sorted(rows * 3), start=1)
    ]


def test_above_average_uses_strict_comparison_with_unrounded_mean(spark):
    def get_ids_above_average(*values):
        df = create_df(
            spark,
            [(row_id, money(value)) for row_id, value in enumerate(values)],
            AMOUNTS_SCHEMA,
        )
        return [row.id for row in above_average(df, "amount").orderBy("id").collect()]

    assert get_ids_above_average("0.01", "0.01", "0.00", None) == [0, 1]
    assert get_ids_above_average(1, 2, 3) == [2]


def test_top_rows_break_ties_by_smaller_key_and_rank_nulls_last(spark):
    df = create_df(
        spark,
        [(None, money(5)), (3, money(5)), (2, money(5)), (1, None), (1, money(-1))],
        AMOUNTS_SCHEMA,
    )
    assert [row.id for row in top_k(df, "amount", 2).collect()] == [2, 3]
    assert (1, money(-1), 1) in top_per_group(df, ["id"], "amount").collect()
