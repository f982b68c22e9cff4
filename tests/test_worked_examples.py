"""Compare reports on a small dataset with hand-calculated values. All names are fictional."""

from datetime import date

import pytest

from tests.support import arrival, bag, money, sale, write_tables
from tillhouse.plans import (
    branches,
    customers,
    history,
    periods,
    products,
    quality,
    sales,
    statements,
)

DEC_1, DEC_30, DEC_31 = (date(2025, 12, day) for day in (1, 30, 31))
JAN = [None, *(date(2026, 1, day) for day in range(1, 8))]
TABLES = {
    "dim_customer": [
        (1, "Ann", None, None, "Gold"),
        (2, "Bo", None, None, "Gold"),
        (2, "Bo", None, None, "Silver"),
    ],
    "dim_product": [
        (1, "Lamp", "Lighting", None, money(50)),
        (2, "Rake", "Garden", None, money(10)),
    ],
    "dim_branch": [
        (1, "Main", "Oakton", "North", "Upland"),
        (2, "Side", "Elmby", "North", "Upland"),
    ],
    "dim_date": [
        (1, None, None, None, None, None, "Q1", 2025),
        (2, None, None, None, None, None, "Q1", 2026),
    ],
    # Columns: sale, customer, product, branch, date, quantity, amount. Customer 9 and product 3 are orphan keys.
    "fact_sales": [
        (1, 1, 1, 1, 1, 1, money(40)),
        (2, 1, 1, 1, 2, 1, money(45)),
        (3, 2, 2, 2, 2, 2, money(12)),
        (4, 9, 3, 2, 2, 1, money(3)),
    ],
    "sales_history": [
        sale(1, 10, 1, day=DEC_30),
        sale(2, 5, 2, day=DEC_31),
        sale(3, 20, 1, day=JAN[6]),
    ],
    "new_sales": [
        arrival(1, 0, sale(2, 8, day=JAN[1])),
        arrival(2, 0, sale(4, 100, day=JAN[2])),
    ],
    "sales_changes": [
        (1, 1, "INSERT", False, *sale(1, 10)),
        (2, 2, "INSERT", False, *sale(1, 10)),
        *[(change_id, 4, "DELETE", True, *sale(1, 10)) for change_id in (3, 4)],
        *[(change_id, 4, "INSERT", True, *sale(1, 7)) for change_id in (5, 6)],
    ],
}
EXPECTED = {
    history.sale_versions: [
        (*sale(1, 10), 1, 1, 2),
        (*sale(1, 10), 2, 2, 4),
        (*sale(1, 7), 2, 4, None),
    ],
    history.table_growth: [(1, 1, 10, 10), (2, 1, 10, 20), (4, 0, -6, 14)],
    quality.revenue_reconciliation: [
        ("dim_customer", 100, 3, 12, 109),
        ("dim_product", 100, 3, 0, 97),
        ("dim_branch", 100, 0, 0, 100),
        ("dim_date", 100, 0, 0, 100),
    ],
    quality.dimension_conflicts: [("dim_customer", 2, "membership", 2)],
    quality.conformed_customers: [
        (1, "Ann", None, None, "Gold", False),
        (2, "Bo", None, None, "Gold", False),
        (9, None, None, None, None, True),
    ],
    branches.branch_daily_trend: [
        (1, DEC_30, 10, 10, 10),
        (1, DEC_31, 5, 15, 15),
        *[(1, day, 0, 15, 0) for day in JAN[1:6]],
        (1, JAN[6], 20, 25, 20),
    ],
    branches.branch_hierarchy_totals: [
        (0, None, None, None, None, 5, 100),
        (1, "Upland", None, None, None, 5, 100),
        (2, "Upland", "North", None, None, 5, 100),
        (3, "Upland", "North", "Oakton", None, 2, 85),
        (3, "Upland", "North", "Elmby", None, 3, 15),
        (4, "Upland", "North", "Oakton", 1, 2, 85),
        (4, "Upland", "North", "Elmby", 2, 3, 15),
    ],
    periods.regional_growth: [
        ("Upland", 2025, "Q1", 40, None, None),
        ("Upland", 2026, "Q1", 60, 40, 0.5),
    ],
    products.price_variance: [("Lighting", 2, 100, 85, 15), ("Garden", 2, 20, 12, 8)],
    products.product_abc_classes: [
        (1, 85, 85, "A"),
        (2, 12, 97, "B"),
        (3, 3, 100, "C"),
    ],
    customers.customer_retention: [(DEC_1, 0, 2, 15, 1.0), (DEC_1, 1, 1, 20, 0.5)],
    statements.restated_revenue: [(DEC_1, 15, 0, -5, 10), (JAN[1], 20, 100, 8, 128)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, query):
    assert bag(query(spark, data_dir)) == bag(EXPECTED[query])


def test_cube_counts_distinct_customers_per_group(spark, data_dir):
    cube = bag(sales.sales_cube(spark, data_dir))
    assert {row[0] for row in cube} == set(range(16))
    assert bag(row for row in cube.elements() if row[0] in (0, 7, 13, 14, 15)) == bag(
        [
            (0, 2025, "Upland", "Lighting", "Gold", 1, 1, 1, 40),
            (0, 2026, "Upland", "Lighting", "Gold", 1, 1, 1, 45),
            (0, 2026, "Upland", "Garden", "Gold", 1, 1, 2, 12),
            (0, 2026, "Upland", "Garden", "Silver", 1, 1, 2, 12),
            (7, 2025, None, None, None, 1, 1, 1, 40),
            (7, 2026, None, None, None, 2, 3, 5, 69),
            (13, None, None, "Lighting", None, 1, 2, 2, 85),
            (13, None, None, "Garden", None, 1, 2, 4, 24),
            (14, None, None, None, "Gold", 2, 3, 4, 97),
            (14, None, None, None, "Silver", 1, 1, 2, 12),
            (15, None, None, None, None, 2, 4, 6, 109),
        ]
    )


def test_sales_join_to_customer_version_valid_on_sale_date(spark, tmp_path):
    tiers = [
        (JAN[1], "Silver"),
        (JAN[2], "Silver"),
        (JAN[4], "Bronze"),
        (JAN[4], None),
        (JAN[6], "Silver"),
    ]
    tables = {
        "customer_changes": [
            (n, 1, day, f"Name {n}", None, None, tier)
            for n, (day, tier) in enumerate(tiers)
        ],
        "sales_history": [
            sale(1, 1, day=DEC_31),
            sale(2, 2, day=JAN[3]),
            sale(3, 4, day=JAN[4]),
            sale(4, 8, day=None),
        ],
    }
    assert bag(history.customer_history(spark, write_tables(tmp_path, tables))) == bag(
        [
            (1, JAN[1], JAN[4], None, None, "Silver", 1, 1, 2),
            (1, JAN[4], JAN[6], None, None, None, 1, 1, 4),
            (1, JAN[6], None, None, None, "Silver", 0, None, None),
            (*[None] * 6, 2, 2, 9),
        ]
    )
