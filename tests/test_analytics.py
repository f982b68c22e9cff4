"""Test approximate aggregations, itemset mining and models against exact brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import bag, create_df, money, table_to_rows, run_sql, sale
from tillhouse.analytics.accounts import link_accounts
from tillhouse.analytics.baskets import frequent_product_sets
from tillhouse.analytics.estimates import frequent_products
from tillhouse.analytics.forecast import backtest_demand
from tillhouse.analytics.segments import (
    SegmentModel,
    train_segment_model,
    build_purchase_profiles,
)
from tillhouse.operators.star import Star
from tillhouse.plans import analytics
from tillhouse.schemas import FACT_SALES, SALES
from tillhouse.sources.tables import get_table_schema


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_branch_reach_approximates_exact_distinct_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT if(grouping(branch_id) = 1, 'all', 'branch'), branch_id, count(*),
               count(DISTINCT sale_id), count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM fact_sales GROUP BY ROLLUP (branch_id)
        """,
    )
    expected = {row[:3]: row[3:] for row in table_to_rows(exact)}
    estimates = {
        row[:3]: row[3:]
        for row in analytics.approx_branch_reach(spark, data_dir).collect()
    }
    assert estimates.keys() == expected.keys()
    for group, counts in expected.items():
        assert estimates[group] == pytest.approx(counts, rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_half_percent_rank_error(spark, data_dir):
    base_sql = "SELECT category, list(total_amount) FROM fact_sales JOIN dim_product USING (product_id)"
    amounts = dict(
        table_to_rows(
            run_sql(data_dir, f"{base_sql} WHERE total_amount IS NOT NULL GROUP BY ALL")
        )
    )
    rows = analytics.approx_sale_quantiles(spark, data_dir).collect()
    assert {row.category: row.amount_count for row in rows} == {
        name: len(values) for name, values in amounts.items()
    }
    for category, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts[category]
            assert (
                sum(amount < estimate for amount in amounts[category]) / count
                <= quantile + 0.005
            )
            assert (
                sum(amount <= estimate for amount in amounts[category]) / count
                >= quantile - 0.005
            )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    # Per 1,000 rows, product 1 has 333, product 2 has 5, product 3 has 3 and one is null; the rest are unique.
    product_expr = "CASE WHEN id % 1000 < 333 THEN 1 WHEN id % 1000 < 338 THEN 2 WHEN id % 1000 < 341 THEN 3"
    sales_df = spark.range(400_000).selectExpr(
        f"{product_expr} WHEN id % 1000 > 341 THEN id END AS product_id"
    )
    actual = {row.product_id: row for row in frequent_products(sales_df).collect()}
    assert actual.keys() == {1, 2}
    assert {row.total_rows for row in actual.values()} == {399_600}
    assert [actual[1].estimated_rows, actual[2].estimated_rows] == pytest.approx(
        [133_200, 2_000], abs=399
    )


def baskets_as_sales(spark, baskets):
    rows = [
        (1, basket_id, product, 1, 1, 1, money(1))
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    null_key_rows = [(1, None, product, 1, 1, 1, money(1)) for product in (1, 2)]
    return create_df(
        spark,
        rows + rows[:20] + null_key_rows + [(1, 0, None, 1, 1, 1, None)],
        FACT_SALES,
    )


def brute_force_itemsets(narrow_baskets, wide_baskets, min_support):
    counts = Counter(
        s
        for basket in narrow_baskets
        for size in range(2, len(basket) + 1)
        for s in combinations(sorted(basket), size)
    )
    totals = {
        s: count + sum(set(s) <= set(basket) for basket in wide_baskets)
        for s, count in counts.items()
    }
    return bag(
        (",".join(map(str, s)), len(s), count)
        for s, count in totals.items()
        if count >= min_support
    )


@pytest.mark.parametrize(
    ("one_basket_in", "threshold", "wide_basket"),
    [(50_000, 3, 100), (10, 9, 100), (10, 9, 4), (10, 9, 8)],
)
def test_frequent_itemsets_match_brute_force(
    spark, one_basket_in, threshold, wide_basket
):
    rng = random.Random(5)
    baskets = [rng.sample(range(-2, 12), rng.randint(1, 8)) for _ in range(81)]
    baskets += [rng.sample(range(-2, 12), 10) for _ in range(4)]
    itemsets_df = frequent_product_sets(
        baskets_as_sales(spark, baskets), 3, one_basket_in, wide_basket
    )
    assert bag(itemsets_df) == brute_force_itemsets(baskets, [], threshold)


def test_multiple_wide_baskets_contribute_to_itemset_support(spark):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(12), size)
        for size in [10, 11, 12] + [rng.randint(1, 7) for _ in range(300)]
    ]
    itemsets_df = frequent_product_sets(
        baskets_as_sales(spark, baskets), min_baskets=21, wide_basket=9
    )
    assert bag(itemsets_df) == brute_force_itemsets(baskets, [], 21)


def test_wide_baskets_do_not_cause_candidate_explosion(spark):
    baskets = [range(50), range(50, 100), range(100, 140), [1, 2], [1, 2]] + [
        [product] for product in range(140)
    ] * 2
    assert frequent_product_sets(
        baskets_as_sales(spark, baskets), wide_basket=45
    ).collect() == [("1,2", 2, 3)]


@pytest.mark.parametrize("wide_basket", [3_500, 10_000])
def test_baskets_with_thousands_of_frequent_products_are_not_truncated(
    spark, wide_basket
):
    narrow_baskets = [[product] for product in range(4000)] * 2 + [
        [1, 2, 3],
        [1, 2, 3],
        [5, 6],
        [7, 3999],
        [7, 3999],
    ]
    wide_baskets = [range(4000), range(3000)]
    itemsets_df = frequent_product_sets(
        baskets_as_sales(spark, narrow_baskets + wide_baskets), wide_basket=wide_basket
    )
    assert bag(itemsets_df) == brute_force_itemsets(narrow_baskets, wide_baskets, 3)


def test_baskets_with_every_product_only_add_support_to_existing_itemsets(spark):
    pairs_df = spark.range(20_000).selectExpr(
        "id DIV 2 AS customer_id", "id AS product_id"
    )
    full_baskets_df = spark.range(40_000).selectExpr("-1 - id DIV 20000", "id % 20000")
    itemsets_df = frequent_product_sets(
        pairs_df.union(full_baskets_df).selectExpr(
            "*", "1L AS branch_id", "1L AS date_id"
        )
    )
    assert bag(itemsets_df) == bag(
        (f"{2 * n},{2 * n + 1}", 2, 3) for n in range(10_000)
    )


def test_links_accounts_in_chain_and_star_components(spark):
    # The contact details are synthetic.
    chain = random.Random(2).sample(range(1, 201), 200)
    rows = [
        (a, None, None, f"{n // 2}@shop.example", f"555-{(n + 1) // 2}", None)
        for n, a in enumerate(chain)
    ]
    rows += [
        (account, None, None, "desk@shop.example", "n/a", None)
        for account in range(500, 600)
    ]
    rows += [
        (700, None, None, "NULL", "n/a", None),
        (701, None, None, "NULL", None, None),
    ] * 2
    rows += [(None, None, None, "desk@shop.example", "555-0", None)]
    expected = (
        [(a, 1, 200) for a in chain]
        + [(a, 500, 100) for a in range(500, 600)]
        + [(700, 700, 1), (701, 701, 1)]
    )
    assert bag(
        link_accounts(create_df(spark, rows, get_table_schema("food_customers")))
    ) == bag(expected)


def assert_valid_segments(rows) -> None:
    rows = sorted(rows, key=lambda row: (row.spend, row.customer_id))
    log_features = np.log1p(
        np.maximum(np.array([row[1:4] for row in rows], dtype=float), 0)
    )
    points = (log_features - log_features.mean(axis=0)) / np.where(
        np.ptp(log_features, axis=0) > 0, log_features.std(axis=0), 1
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(min(5, len(np.unique(points, axis=0)))))

    clusters = [points[segments == segment] for segment in sorted(set(segments))]
    distances = np.array(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95

    def compute_inertia(groups):
        return sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
        )

    assert (
        compute_inertia(clusters) <= compute_inertia(np.array_split(points, 5)) + 1e-9
    )


def test_segment_inertia_does_not_exceed_spend_quintile_baseline(spark, data_dir):
    rows = analytics.customer_segments(spark, data_dir).collect()
    profiles_sql = """
        SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date), count(*), sum(coalesce(total_amount, 0))
        FROM sales_history WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY customer_id
    """
    assert bag(row[:4] for row in rows) == bag(
        table_to_rows(run_sql(data_dir, profiles_sql))
    )
    assert_valid_segments(rows)


@pytest.mark.parametrize(
    "spends",
    [[5] * 60 + [6, 7, 8, 900], [1, 1, 2], [-3, 0, None]],
    ids=["five", "two", "one"],
)
def test_segment_count_matches_distinct_profile_count(spark, spends):
    profiles_df = build_purchase_profiles(
        create_df(
            spark, [sale(n, spend, customer=n) for n, spend in enumerate(spends)], SALES
        )
    )
    assert_valid_segments(
        train_segment_model(profiles_df).assign(profiles_df).collect()
    )


def test_saved_segment_model_assigns_new_customers(spark, warehouse):
    profiles_df = build_purchase_profiles(
        create_df(spark, [sale(n, 3**n, customer=n) for n in range(10)], SALES)
    )
    model = train_segment_model(profiles_df)
    model.save(warehouse)
    assigned_df = SegmentModel.load(warehouse).assign(
        profiles_df.withColumn("customer_id", F.col("customer_id") + 100)
    )
    assert bag(assigned_df.drop("customer_id")) == bag(
        model.assign(profiles_df).drop("customer_id")
    )


@pytest.mark.parametrize(
    ("scale", "worst_ratio"), [("sf0.001", 1.2), ("sf0.01", 1.0), ("sf0.1", 0.6)]
)
def test_forecast_holdout_error_is_bounded_relative_to_mean_baseline(
    spark, data_root, scale, worst_ratio
):
    baseline_sql = """
        WITH used AS (
            FROM sales_history JOIN (SELECT product_id, min(category) AS category FROM dim_product GROUP BY ALL)
            USING (product_id) WHERE sale_date IS NOT NULL AND category IS NOT NULL
        ), span AS (SELECT min(sale_date) AS first_day, max(sale_date) - 27 AS cut FROM used), average AS (
            SELECT category, cut + unnest(range(28))::INT AS sale_date, count(*) / (cut - first_day) AS per_day
            FROM used, span WHERE used.sale_date < cut GROUP BY category, cut, first_day
        )
        SELECT category, sale_date, count(product_id), per_day
        FROM average LEFT JOIN used USING (category, sale_date) GROUP BY ALL
    """
    averages = {
        row[:3]: row[3]
        for row in table_to_rows(run_sql(str(data_root / scale), baseline_sql))
    }
    forecasts = {
        row[:3]: row[3]
        for row in analytics.category_demand_forecast(
            spark, str(data_root / scale)
        ).collect()
    }
    assert forecasts.keys() == averages.keys() and min(forecasts.values()) >= 0

    def sum_squared_errors(predictions):
        return sum(
            (actual - predicted) ** 2
            for (_, _, actual), predicted in predictions.items()
        )

    assert sum_squared_errors(forecasts) <= worst_ratio * sum_squared_errors(averages)


def test_held_out_sales_do_not_leak_into_forecast(spark):
    categories = [(101, "b"), (101, "a"), (102, "new"), (103, None)]
    products_df = create_df(
        spark,
        [(key, None, name, None, None) for key, name in categories],
        get_table_schema("dim_product"),
    )
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(31)]
    base_sales = [sale(1, day=day) for day in [*days, None]] + [
        sale(2, product=103, day=date(2030, 1, 1))
    ]
    holdout_spike = [
        sale(3, product=product, day=days[3]) for product in (101, 102)
    ] * 50

    def backtest(rows):
        return backtest_demand(
            Star(create_df(spark, rows, SALES), lambda _: products_df)
        )

    forecast = bag(backtest(base_sales).drop("actual_sales"))
    assert {row[:2] for row in forecast} == {("a", day) for day in days[3:]}
    assert bag(backtest(base_sales + holdout_spike).drop("actual_sales")) == forecast
    assert backtest(holdout_spike).isEmpty()
