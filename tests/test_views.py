import pytest
from pyspark.sql import functions as F

from tests.support import arrival, bag, create_df, money, sale
from tillhouse.operators.changes import as_changes
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.operators.views import MaterializedTotals, create_view
from tillhouse.reports.views import CustomerTotals
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS, ARRIVALS, SALES
from tillhouse.sources.tables import get_table_schema
from tillhouse.sources.warehouse import Warehouse


def test_view_reflects_table_changes_without_refresh(spark, warehouse):
    numbers = warehouse.table("numbers")
    numbers.create(spark.range(3))
    numbers.expose("numbers")
    create_view(spark, "number_total", "SELECT sum(id) AS total FROM numbers")
    numbers.append(spark.range(10, 11))
    assert spark.table("number_total").first().total == 13


@pytest.mark.parametrize("max_parts", [1, 3])
def test_incremental_refresh_matches_full_recompute(spark, warehouse, max_parts):
    sales = LoggedTable(warehouse, "sales").create(SALES)
    sales.insert(
        create_df(
            spark,
            [sale(1, 10, 1), sale(2, 20, 2), sale(3, 30, 3), sale(4, 5, None)],
            SALES,
        )
    )
    totals = MaterializedTotals(
        warehouse.table("totals"),
        ["customer_id"],
        ["total_amount"],
        max_parts=max_parts,
    )
    totals.rebuild(sales.read())

    updates_df = create_df(
        spark,
        [arrival(1, 0, sale(1, 10, 2)), arrival(2, 0, sale(3, None, 3))],
        ARRIVALS,
    )
    for statement in (
        lambda: sales.merge(updates_df, "sale_id", ARRIVAL_ORDER_COLUMNS),
        lambda: sales.insert(create_df(spark, [sale(5, -5, None)], SALES)),
        lambda: sales.delete(F.col("customer_id") == 2),
    ):
        totals.refresh(statement().changes)
        assert bag(totals.read()) == bag(
            sales.read().groupBy("customer_id").agg(F.count("*"), F.sum("total_amount"))
        )
        assert len(warehouse.table("totals").paths()) <= max_parts
    assert bag(totals.read()) == bag([(3, 1, None), (None, 2, money(0))])


def test_totals_apply_each_logged_statement_exactly_once(spark, warehouse):
    def refresh_totals():
        totals = MaterializedTotals(
            Warehouse(spark, warehouse.url).table("totals"),
            ["customer_id"],
            ["total_amount"],
        )
        totals.follow(sales)
        return bag(totals.read())

    sales = LoggedTable(warehouse, "sales").create(SALES)
    assert refresh_totals() == bag([])
    sales.insert(
        create_df(spark, [sale(1, 10), sale(2, 20), sale(3, 30, customer=2)], SALES)
    )
    sales.delete(F.col("sale_id") == 3)
    assert refresh_totals() == refresh_totals() == bag([(1, 2, money(30))])


def test_delete_arriving_before_its_insert_is_applied(spark, warehouse):
    totals = MaterializedTotals(
        warehouse.table("totals"), ["customer_id"], ["total_amount"]
    )
    for action, row in [
        ("DELETE", sale(1, 10)),
        ("INSERT", sale(2, 25)),
        ("INSERT", sale(1, 10)),
    ]:
        totals.refresh(as_changes(create_df(spark, [row], SALES), action))
    assert bag(totals.read()) == bag([(1, 1, money(25))])


def test_totals_handle_renamed_and_late_arriving_dimension_members(spark, warehouse):
    def refresh_totals(*customers):
        totals = CustomerTotals(
            warehouse, create_df(spark, customers, get_table_schema("dim_customer"))
        )
        totals.follow(sales)
        return bag(totals.read())

    sales = LoggedTable(warehouse, "sales").create(SALES)
    sales.insert(
        create_df(
            spark,
            [sale(1, 100, customer=1), sale(2, 50, customer=2), sale(3, 1, customer=3)],
            SALES,
        )
    )
    assert refresh_totals((1, "Ann"), (3, "Cy")) == bag([(1, "Ann", 100), (3, "Cy", 1)])
    sales.delete(F.col("sale_id") == 1)
    sales.insert(create_df(spark, [sale(4, 7, customer=2)], SALES))
    assert refresh_totals((1, "Anna"), (2, "Bo"), (3, "Cyd")) == bag(
        [(2, "Bo", 57), (3, "Cyd", 1)]
    )
