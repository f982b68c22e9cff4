"""Tests for version history: shuffle volume and results on skewed and edge-case rows. All data is synthetic."""

from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    bag,
    count_shuffled_rows,
    sale,
    session_settings,
    write_tables,
)
from tillhouse.operators.versions import customer_versions, sales_by_version
from tillhouse.plans import history
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

JAN = [None, *(date(2026, 1, day) for day in range(1, 8))]
NO_VERSION = (None,) * 6


def make_tier_changes(tiers) -> list[tuple]:
    """Build customer change rows from (customer ID, day of January, tier) tuples, numbered in input order."""
    return [
        (n, customer_id, JAN[day], None, None, None, tier)
        for n, (customer_id, day, tier) in enumerate(tiers)
    ]


def make_two_tiers_per_customer(count: int) -> list[tuple]:
    return [
        (customer_id, day, tier)
        for customer_id in range(count)
        for day, tier in [(2, "Silver"), (4, "Gold")]
    ]


def make_sale_changes(changes) -> dict[str, list[tuple]]:
    """Build the sales change log from (batch, action, sale) tuples."""
    return {
        "sales_changes": [
            (n, batch, action, False, *row)
            for n, (batch, action, row) in enumerate(changes)
        ]
    }


def test_customer_changes_are_shuffled_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"customer_changes": make_tier_changes(make_two_tiers_per_customer(100))},
    )
    assert (
        count_shuffled_rows(
            spark,
            customer_versions(read_table(spark, data_dir, "customer_changes")).collect,
        )
        == 200
    )


def test_skewed_customer_changes_are_reduced_before_shuffle(
    spark, tmp_path, as_if_large
):
    skewed = [(-1, 1 + n % 5, f"Tier {n % 3}") for n in range(2000)]
    data_dir = write_tables(
        tmp_path,
        {
            "customer_changes": make_tier_changes(
                make_two_tiers_per_customer(100) + skewed
            )
        },
    )
    assert (
        count_shuffled_rows(
            spark,
            customer_versions(read_table(spark, data_dir, "customer_changes")).collect,
        )
        < 250
    )
    assert_matches_sql(
        history.customer_history(spark, data_dir).toArrow(),
        data_dir,
        history.CUSTOMER_HISTORY_SQL,
    )


def test_stored_versions_are_not_shuffled_for_sales_join(spark, tmp_path):
    tables = {
        "customer_changes": make_tier_changes(make_two_tiers_per_customer(100)),
        "sales_history": [sale(1, day=JAN[3])] * 500,
    }
    report = history.customer_history(spark, write_tables(tmp_path, tables))
    # Only the final aggregation shuffles the 200 versions; the same-day sales are pre-aggregated into one row.
    assert count_shuffled_rows(spark, report.collect) < 210


@pytest.mark.parametrize("bucket_by", [None, "customer_id"])
@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"spark.sql.shuffle.partitions": "37"},
        {"spark.sql.adaptive.enabled": "false"},
    ],
)
def test_sales_by_version_matches_sql_with_or_without_bucketing(
    spark, awkward_dir, warehouse, bucket_by, settings
):
    versions = customer_versions(read_table(spark, awkward_dir, "customer_changes"))
    warehouse.table("versions").replace(versions, bucket_by=bucket_by)
    with session_settings(spark, settings):
        report = sales_by_version(
            warehouse.read("versions"), read_table(spark, awkward_dir, "sales_history")
        )
        assert_matches_sql(report.toArrow(), awkward_dir, history.CUSTOMER_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["plain", "Ann's 100% a%20b", "tiers [1]{a,b}*"])
def test_each_run_overwrites_stored_versions(
    spark, awkward_dir, sample_dir, tmp_path, folder
):
    output_dir = str(tmp_path / folder)
    history.customer_history(spark, sample_dir, output_dir)
    report = history.customer_history(spark, awkward_dir, output_dir)
    assert_matches_sql(report.toArrow(), awkward_dir, history.CUSTOMER_HISTORY_SQL)
    stored_versions = Warehouse(spark, output_dir).read("customer_versions")
    assert bag(stored_versions) + bag([NO_VERSION]) == bag(
        report.select(*stored_versions.columns)
    )


def test_customer_history_handles_nulls_and_duplicates(spark, tmp_path, any_size):
    tiers = [
        (1, 2, "Gold"),
        (1, 2, None),
        (1, 3, None),
        (1, 4, ""),
        (1, 0, "Gold"),
        (None, 2, "Gold"),
        (2, 3, "Gold"),
    ]
    tied_change = (len(tiers) - 1, 2, JAN[3], None, None, None, "Silver")
    matched = [sale(1, 1, 1, day=JAN[2]), sale(1, None, 1, quantity=None, day=JAN[4])]
    unmatched = [
        sale(2, 2, customer_id, day=JAN[day])
        for customer_id, day in [(1, 1), (1, 0), (None, 2), (None, 0), (9, 2)]
    ]
    tables = {
        "customer_changes": [*make_tier_changes(tiers) * 2, tied_change],
        "sales_history": (matched + unmatched) * 2,
    }
    assert bag(history.customer_history(spark, write_tables(tmp_path, tables))) == bag(
        [
            (1, JAN[2], JAN[4], None, None, None, 2, 2, 2),
            (1, JAN[4], None, None, None, "", 2, None, None),
            (2, JAN[3], None, None, None, "Silver", 0, None, None),
            (*NO_VERSION, 10, 10, 20),
        ]
    )


def test_customer_history_returns_only_unmatched_sales_row_for_empty_tables(
    spark, empty_dir, any_size
):
    assert bag(history.customer_history(spark, empty_dir)) == bag(
        [(*NO_VERSION, 0, None, None)]
    )


def test_sale_changes_are_shuffled_and_sorted_once(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        make_sale_changes((1 + n % 3, "INSERT", sale(n // 2)) for n in range(200)),
    )
    versions = history.sale_versions(spark, data_dir)
    versions.explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan
    assert count_shuffled_rows(spark, versions.collect) == 200


@pytest.mark.parametrize("hot_sale", [sale(7), (None,) * 7], ids=["copies", "nulls"])
def test_skewed_sale_changes_are_aggregated_before_shuffle(
    spark, tmp_path, as_if_large, hot_sale
):
    uniform = [(1, "INSERT", sale(sale_id)) for sale_id in [None, *range(200)]]
    skewed = [
        (1, "INSERT", hot_sale),
        (2, "INSERT", hot_sale),
        (2, "DELETE", hot_sale),
        (3, "DELETE", hot_sale),
    ] * 500
    data_dir = write_tables(tmp_path, make_sale_changes(uniform + skewed))
    versions = history.sale_versions(spark, data_dir)
    assert count_shuffled_rows(spark, versions.collect) < 250
    assert_matches_sql(versions.toArrow(), data_dir, history.SALE_VERSIONS_SQL)


def test_sale_versions_handle_nulls_duplicates_and_offsetting_changes(
    spark, tmp_path, any_size
):
    null_sale = (None,) * 7
    same_id_sale = sale(1, None)
    changes = [
        *[
            (1, "INSERT", sale(1)),
            (2, "DELETE", sale(1)),
            (2, "INSERT", sale(1)),
            (5, "DELETE", sale(1)),
        ],
        *[(3, "insert", sale(1)), (4, None, sale(1)), (1, "TRUNCATE", sale(2))],
        *[
            (1, "DELETE", same_id_sale),
            (2, "INSERT", same_id_sale),
            (3, "INSERT", same_id_sale),
        ],
        *[(batch, "INSERT", null_sale) for batch in (None, None, 1, 1)],
    ]
    assert bag(
        history.sale_versions(spark, write_tables(tmp_path, make_sale_changes(changes)))
    ) == bag(
        [
            (*sale(1), 1, 1, 5),
            (*same_id_sale, 1, 3, None),
            (*null_sale, 2, None, 1),
            (*null_sale, 4, 1, None),
        ]
    )


def test_empty_change_log_has_no_sale_versions(spark, empty_dir, any_size):
    assert history.sale_versions(spark, empty_dir).isEmpty()
