"""Tests that the sales cube keeps per-task work bounded as the tables grow."""

import re

import pytest

from tests.support import assert_matches_sql, money, write_tables
from tillhouse.plans.inputs import read_star
from tillhouse.plans.sales import SALES_CUBE_SQL
from tillhouse.reports import cube
from tillhouse.sources.tables import get_table_schema


def rows(table: str, **columns: list) -> list[tuple]:
    """Build table rows from the given column values, filling the remaining columns with null."""
    records = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return [tuple(map(row.get, get_table_schema(table).names)) for row in records]


def tables(num_sales: int) -> dict[str, list[tuple]]:
    """Build a skewed star schema with 100 customer rows: a walk-in account and null each get a fifth of the sales."""
    customer_ids = [{0: 0, 1: None}.get(n % 5, n % 97) for n in range(num_sales)]
    return {
        "fact_sales": [
            (
                n % 11 or None,
                customer_id,
                n % 4,
                n % 7 % 2,
                n % 3,
                n % 13 or None,
                money(n % 17 or None),
            )
            for n, customer_id in enumerate(customer_ids)
        ],
        "dim_customer": rows(
            "dim_customer",
            customer_id=[n % 90 for n in range(100)],
            membership=["Gold", "Silver", "Gold", None] * 25,
        ),
        "dim_product": rows(
            "dim_product",
            product_id=[0, 0, 1, 1, 2],
            category=["Tea", "Tea", "Tea", "Jam", None],
        ),
        "dim_branch": rows("dim_branch", branch_id=[0, 1], region=["Upland", None]),
        "dim_date": rows("dim_date", date_id=[0, 1, 2], year_no=[2025, 2026, 2026]),
    }


@pytest.mark.parametrize(("sales", "tasks"), [(400, 10), (1400, 30)])
def test_sort_partition_count_scales_with_sales(
    spark, tmp_path, as_if_large, monkeypatch, capsys, sales, tasks
):
    monkeypatch.setattr(cube, "ROWS_PER_TASK", 50, raising=False)
    data_dir = write_tables(tmp_path, tables(sales))
    cube_df = cube.sales_cube(read_star(spark, data_dir, "fact_sales"))
    cube_df.explain()
    assert set(
        re.findall(
            r"hashpartitioning\(customer_id#\w+, (\d+)\)", capsys.readouterr().out
        )
    ) == {str(tasks)}
    assert_matches_sql(cube_df.toArrow(), data_dir, SALES_CUBE_SQL)
