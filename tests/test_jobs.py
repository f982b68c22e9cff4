"""End-to-end job tests on staged data small enough to verify by hand. Names and bad records are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import bag, csv_line, money, sale, stopping_after_write_to, upload
from tillhouse.jobs import (
    dimensional_model,
    food_orders,
    incremental_warehouse,
    late_dimensions,
    retail_reporting,
    scheduled_load,
    star_schema,
)
from tillhouse.jobs.runs import get_job_runs
from tillhouse.jobs.validation import merge_valid_arrivals
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.plans.inputs import read_star
from tillhouse.sources import feeds
from tillhouse.sources.loader import load_feed
from tillhouse.sources.tables import get_table_path
from tillhouse.sources.warehouse import Warehouse

DAY = date(2026, 7, 1)
HISTORY = [
    sale(1, 100, customer=1),
    sale(2, 50, customer=2),
    sale(3, 30, customer=9),
    sale(3, 30, customer=9),
]


@pytest.fixture
def stage(tmp_path):
    stage_dir = tmp_path / "stage"
    upload(
        stage_dir,
        feeds.CUSTOMERS,
        "a.csv",
        "1,Ann,Oakton,North,Gold",
        "2,Bo,Elmby,South,Silver",
        "3,Cy,,,",
    )
    upload(
        stage_dir,
        feeds.PRODUCTS,
        "a.csv",
        "101,Lamp,Lighting,Glow,20",
        "102,Rake,Garden,Dig,15",
    )
    upload(stage_dir, feeds.BRANCHES, "a.csv", "1,Main,Oakton,North,Upland,Di")
    upload(
        stage_dir,
        feeds.CALENDAR,
        "a.csv",
        "1,2026-07-01,1,Wednesday,27,July,Q3,2026,No",
    )
    upload(stage_dir, feeds.SALES_HISTORY, "a.csv", *map(csv_line, HISTORY))
    upload(
        stage_dir,
        feeds.NEW_SALES,
        "m.csv",
        *map(csv_line, [sale(2, 1, 2), sale(2, 55, 2), sale(4, 5), sale(None, 7)])
    )
    upload(stage_dir, feeds.FACT_SALES, "a.csv", "1,1,101,1,1,2,40", "2,2,102,1,1,1,15")
    upload(
        stage_dir,
        feeds.FACT_SALES,
        "damaged.csv",
        "3,1,101,1,1,1,20",
        "4,1,101,1,1,one,20",
    )
    upload(stage_dir, feeds.FOOD_CUSTOMERS, "a.csv", "1,Ann,Ash,,,", '2,Bo,"",,,')
    upload(stage_dir, feeds.FOOD_ITEMS, "a.csv", "1,Soup,5,Starters,Yes")
    orders = [
        "1,1,1,1,2026-07-12 23:59:59,Delivered,5",
        "2,2,1,2,2026-07-13 00:00:00,Preparing,10",
    ]
    upload(stage_dir, feeds.FOOD_ORDERS, "a.csv", *orders)
    return stage_dir


def read_reports(warehouse) -> dict[str, list[tuple]]:
    names = [name for name in warehouse.tables() if name.startswith("report_")]
    return {
        name.removeprefix("report_"): sorted(
            bag(warehouse.read(name)).elements(), key=repr
        )
        for name in names
    }


def test_food_orders(spark, stage, warehouse):
    report_df = food_orders.run(spark, str(stage), warehouse.url)
    assert report_df.collect() == [(2, "Bo ", 10), (1, "Ann Ash", 5)]
    assert bag(spark.sql("SELECT * FROM customer_sales_report")) == bag(report_df)
    assert read_reports(warehouse) == {
        "refused_files": [],
        "total_revenue": [(15,)],
        "category_revenue": [("Starters", 15)],
        "status_revenue": [("Delivered", 5), ("Preparing", 10)],
        "top_spender": [(2, "Bo ", 10)],
        "top_three_spenders": [(1, "Ann Ash", 5), (2, "Bo ", 10)],
        "orders_per_customer": [(1, "Ann Ash", 1), (2, "Bo ", 1)],
        "delivered_orders": [
            (1, 1, 1, 1, datetime(2026, 7, 12, 23, 59, 59), "Delivered", 5)
        ],
        "orders_since": [(2, "Bo ", datetime(2026, 7, 13), "Preparing", 10)],
    }

    upload(stage, feeds.FOOD_ORDERS, "b.csv", "3,1,1,1,2026-07-14 00:00:00,Delivered,7")
    load_feed(Warehouse(spark, warehouse.url), str(stage), feeds.FOOD_ORDERS)
    assert bag(spark.table("customer_sales_report")) == bag(
        [(1, "Ann Ash", 12), (2, "Bo ", 10)]
    )


def test_retail_reporting(spark, stage, warehouse):
    detail_df = retail_reporting.run(spark, str(stage), warehouse.url)
    names_df = detail_df.select("sale_id", "customer_name", "product_name")
    assert bag(names_df) == bag([(1, "Ann", "Lamp"), (2, "Bo", "Lamp")])
    assert bag(spark.table("top_customers")) == bag([(1, "Ann", 100), (2, "Bo", 50)])
    assert bag(spark.table("sales_report")) == bag(detail_df)
    assert read_reports(warehouse) == {
        "refused_files": [],
        "total_revenue": [(210,)],
        "running_revenue": [
            (1, DAY, 100, 100),
            (2, DAY, 50, 150),
            (3, DAY, 30, 180),
            (3, DAY, 30, 210),
        ],
        "sales_with_average": [
            (1, DAY, 100, 52.5),
            (2, DAY, 50, 52.5),
            (3, DAY, 30, 52.5),
            (3, DAY, 30, 52.5),
        ],
        "customer_ranking": [(1, "Ann", 100, 1), (2, "Bo", 50, 2)],
        "customer_spend": [(1, "Ann", 100), (2, "Bo", 50)],
        "top_customer": [(1, "Ann", 100)],
        "top_three_customers": [(1, "Ann", 100), (2, "Bo", 50)],
        "above_average_customers": [(1, "Ann", 100)],
        "branch_ranking": [(1, "Main", 210, 1)],
        "branch_revenue": [(1, "Main", "North", 210)],
        "top_branch": [(1, "Main", 210)],
        "product_revenue": [(101, "Lamp", 210)],
        "category_revenue": [("Lighting", 210)],
        "top_three_products": [(101, "Lamp", 4, 210)],
        "top_product_per_category": [("Lighting", "Lamp", 210)],
    }

    upload(stage, feeds.CUSTOMERS, "b.csv", "9,Ed,,,")
    load_feed(Warehouse(spark, warehouse.url), str(stage), feeds.CUSTOMERS)
    assert bag(spark.table("sales_report").select("customer_name")) == {
        ("Ann",): 1,
        ("Bo",): 1,
        ("Ed",): 2,
    }
    assert (9, "Ed", 60) in bag(spark.table("top_customers"))


def test_dimensional_model_loads_valid_records_from_file_with_errors(
    spark, stage, warehouse
):
    assert dimensional_model.run(spark, str(stage), warehouse.url).collect() == [
        (date(2026, 7, 1), "July", 3, 4, 75)
    ]
    assert warehouse.read("fact_sales_rejects").collect() == [
        (1, "damaged.csv", 3, "quantity", "4,1,101,1,1,one,20")
    ]
    assert read_reports(warehouse) == {
        "damaged_files": [
            ("retail/fact_sales", "damaged.csv", "PARTIALLY_LOADED", 2, 1, 1, 3)
        ],
        "customer_revenue": [(1, "Ann", "Gold", 60), (2, "Bo", "Silver", 15)],
        "top_customer_name": [("Ann", 60)],
        "top_ten_customers": [
            (1, "Ann", "Oakton", "Gold", 60),
            (2, "Bo", "Elmby", "Silver", 15),
        ],
        "product_sales": [
            (101, "Lamp", "Lighting", "Glow", 3, 60),
            (102, "Rake", "Garden", "Dig", 1, 15),
        ],
        "top_ten_products": [
            (101, "Lamp", "Lighting", 3, 60),
            (102, "Rake", "Garden", 1, 15),
        ],
        "category_summary": [("Garden", 1, 1, 15), ("Lighting", 1, 3, 60)],
        "branch_revenue": [(1, "Main", "North", 75)],
        "branch_sales": [(1, "Main", "Oakton", "North", 4, 75)],
        "state_revenue": [("North", 1, 4, 75)],
        "calendar_revenue": [(2026, "Q3", "July", 75)],
        "daily_trend": [(DAY, "July", 3, 4, 75)],
    }


def test_star_schema_rejects_file_with_errors_and_is_idempotent(
    spark, stage, warehouse
):
    overview = bag(star_schema.run(spark, str(stage), warehouse.url))
    reports = read_reports(warehouse)
    assert ("region", "Upland", 1, 3, money(55)) in overview
    assert reports == {
        "refused_files": [
            ("retail/fact_sales", "damaged.csv", "LOAD_FAILED", 2, 0, 1, 3)
        ],
        "overview": [
            ("calendar_date", "2026-07-01", 1, 3, 55),
            ("category", "Garden", 1, 1, 15),
            ("category", "Lighting", 1, 2, 40),
            ("membership", "Gold", 1, 2, 40),
            ("membership", "Silver", 1, 1, 15),
            ("region", "Upland", 1, 3, 55),
        ],
        "customer_sales": [(1, "Ann", "Gold", 2, 40), (2, "Bo", "Silver", 1, 15)],
        "top_ten_customers": [
            (1, "Ann", "Oakton", "Gold", 40),
            (2, "Bo", "Elmby", "Silver", 15),
        ],
        "membership_summary": [("Gold", 1, 1, 2, 40, 40), ("Silver", 1, 1, 1, 15, 15)],
        "product_sales": [
            (101, "Lamp", "Lighting", "Glow", 2, 40),
            (102, "Rake", "Garden", "Dig", 1, 15),
        ],
        "top_ten_products": [
            (101, "Lamp", "Lighting", 2, 40),
            (102, "Rake", "Garden", 1, 15),
        ],
        "product_dashboard": [
            ("Garden", "Dig", "Rake", 15, 1, 15),
            ("Lighting", "Glow", "Lamp", 20, 2, 40),
        ],
        "category_summary": [("Garden", 1, 1, 15), ("Lighting", 1, 2, 40)],
        "branch_sales": [(1, "Main", "Oakton", "North", 3, 55)],
        "top_ten_branches": [(1, "Main", "Oakton", "North", "Di", 55)],
        "branch_dashboard": [("Upland", "North", "Oakton", "Main", "Di", 2, 3, 55)],
        "state_revenue": [("North", 1, 3, 55)],
        "regional_sales": [("Upland", 1, 3, 55)],
        "monthly_sales": [(2026, "July", 3, 55)],
        "quarterly_sales": [(2026, "Q3", 3, 55)],
        "daily_weekday_trend": [(DAY, "Wednesday", "No", 2, 3, 55)],
    }

    assert bag(star_schema.run(spark, str(stage), warehouse.url)) == overview
    assert read_reports(warehouse) == reports


def test_incremental_warehouse_handles_initial_load_rerun_and_late_files(
    spark, stage, warehouse
):
    def run_job():
        return bag(incremental_warehouse.run(spark, str(stage), warehouse.url))

    expected = [HISTORY[0], sale(2, 55, 2), *HISTORY[2:], sale(4, 5), sale(None, 7)]
    assert run_job() == bag(expected)
    reports = read_reports(warehouse)
    assert reports["audit_trail"] == [(1, 2, 1, 0), (2, 0, 0, 1), (3, 1, 0, 0)]
    assert dict(reports["validation"]) == {
        "sales_rows": 6,
        "duplicate_sale_ids": 1,
        "missing_customers": 2,
        "invalid_products": 0,
        "new_records": 3,
    }
    assert bag(spark.table("sales_test")) == bag(
        [*expected, sale(999, 60000, day=date(2026, 7, 15))]
    )
    assert bag(spark.table("customer_revenue")) == bag(
        [(1, "Ann", "Gold", 112), (2, "Bo", "Silver", 55)]
    )
    assert spark.table("branch_revenue").collect() == [(1, "Main", "North", 227)]

    assert run_job() == bag(expected)
    assert read_reports(warehouse) == reports

    # "a.csv" arrives late but sorts first, so it must not overwrite the version of sale 2 from "m.csv".
    upload(
        stage, feeds.NEW_SALES, "a.csv", csv_line(sale(2, 999, 2)), csv_line(sale(5, 1))
    )
    upload(stage, feeds.NEW_SALES, "z.csv", csv_line(sale(3, 33)))
    upload(
        stage, feeds.SALES_HISTORY, "b.csv", csv_line(sale(4, 4)), csv_line(sale(6, 6))
    )
    corrected_rows = [HISTORY[0], sale(2, 55, 2), sale(3, 33), sale(3, 33), sale(4, 5)]
    assert run_job() == bag([*corrected_rows, sale(5, 1), sale(6, 6), sale(None, 7)])


@pytest.mark.parametrize(
    ("table", "writes"),
    [("sales_staging_files", 1), ("sales_changes", 1), ("sales_changes", 2)],
)
def test_incremental_warehouse_resumes_after_crash(
    spark, stage, warehouse, table, writes
):
    with stopping_after_write_to(table, writes):
        incremental_warehouse.run(spark, str(stage), warehouse.url)
    upload(stage, feeds.NEW_SALES, "z.csv", csv_line(sale(5, 1)))
    expected = [
        HISTORY[0],
        sale(2, 55, 2),
        *HISTORY[2:],
        sale(4, 5),
        sale(None, 7),
        sale(5, 1),
    ]
    assert bag(incremental_warehouse.run(spark, str(stage), warehouse.url)) == bag(
        expected
    )
    assert dict(warehouse.read("report_validation").collect())["new_records"] == 4


def test_late_history_preserves_user_changes_without_copying_table(
    spark, stage, warehouse
):
    with stopping_after_write_to("sales_staging_files"):
        incremental_warehouse.run(spark, str(stage), warehouse.url)
    incremental_warehouse.run(spark, str(stage), warehouse.url)
    sales = LoggedTable(warehouse, "sales")
    sales.delete(F.col("sale_id") == 1)
    sales.insert_values(dict(zip(sales.schema.names, sale(50, 9))))
    upload(
        stage,
        feeds.SALES_HISTORY,
        "b.csv",
        *map(csv_line, [sale(6, 6), sale(2, 1), sale(4, 1), sale(4, 2)])
    )

    expected = [
        *[sale(2, 55, 2), sale(4, 5)] * 2,
        *HISTORY[2:],
        sale(None, 7),
        sale(6, 6),
        sale(50, 9),
    ]
    assert bag(incremental_warehouse.run(spark, str(stage), warehouse.url)) == bag(
        expected
    )
    assert spark.table("sales_test").count() == len(expected) + 1
    assert not warehouse.table("sales_snapshots").exists()
    runs_df = get_job_runs(warehouse, incremental_warehouse.TASK_NAME).select(
        "state", "rows_inserted", "rows_updated"
    )
    assert runs_df.collect() == [
        ("SUCCEEDED", 4, 0),
        ("SUCCEEDED", 2, 1),
        ("FAILED", None, None),
    ]
    expected_reports = {
        "branch_revenue": [(1, "Main", "North", 202)],
        "top_branch": [(1, "Main", 202)],
        "customer_revenue": [(1, "Ann", "Gold", 32), (2, "Bo", "Silver", 110)],
        "customer_ranking": [(1, "Ann", 32, 2), (2, "Bo", 110, 1)],
        "top_five_customers": [(1, "Ann", 32), (2, "Bo", 110)],
        "purchase_frequency": [(1, "Ann", 4), (2, "Bo", 2), (3, "Cy", 0)],
        "product_sales": [(101, "Lamp", "Lighting", "Glow", 9, 202)],
        "top_five_products": [(101, "Lamp", 9, 202)],
        "revenue_by_month": [(DAY, 202)],
    }
    assert {
        name: rows
        for name, rows in read_reports(warehouse).items()
        if name in expected_reports
    } == expected_reports


def test_scheduled_load_resumes_after_crash_at_any_step(spark, stage, warehouse):
    def run_job():
        return scheduled_load.run(spark, str(stage), warehouse.url).collect()

    upload(
        stage,
        feeds.NEW_SALES,
        "2026-07-01 a.csv",
        *map(csv_line, [sale(3, 31), HISTORY[0], sale(None, 2)])
    )
    upload(
        stage, feeds.NEW_SALES, "2026-07-02 damaged.csv", csv_line(sale(1, 0)), "oops"
    )
    for table in (
        "sales_staging",
        "sales_staging_files",
        "sales_changes",
        "branch_totals",
    ):
        with stopping_after_write_to(table):
            run_job()
    expected = [
        ("2026-07-01", 1, 0, 1, 2, 214, 4),
        ("2026-07-02", 0, 1, 0, 0, 214, 5),
        ("m.csv", 1, 0, 2, 1, 231, 5),
    ]
    assert (
        run_job()
        == run_job()
        == [(day, "SUCCEEDED", *metrics) for day, *metrics in expected]
    )
    assert LoggedTable(warehouse, "sales_test").read().count() == 5
    assert bag(get_job_runs(warehouse, scheduled_load.TASK_NAME).select("state")) == {
        ("SUCCEEDED",): 3,
        ("FAILED",): 4,
    }
    assert [row[1] for row in read_reports(warehouse)["refused_files"]] == [
        "2026-07-02 damaged.csv"
    ]


def test_sale_waits_for_late_dimensions_and_loads_exactly_once_across_crashes(
    spark, stage, warehouse
):
    def run_job():
        sales_df = late_dimensions.run(spark, str(stage), warehouse.url)
        return bag(sales_df.select("sale_id", "received_run", "posted_run"))

    upload(stage, feeds.FACT_SALES, "b.csv", "5,7,101,1,1,1,1", "6,7,,1,1,1,1")
    posted_rows = [(1, 1, 1), (2, 1, 1), (3, 1, 1)]
    assert run_job() == bag([*posted_rows, (5, 1, None), (6, 1, None)])
    upload(stage, feeds.CUSTOMERS, "b.csv", "7,Ed,,,", "7,Eddy,,,")
    upload(stage, feeds.FACT_SALES, "c.csv", "7,1,101,1,1,1,1")
    for table in ("fact_sales", "held_sales"):
        with stopping_after_write_to(table):
            run_job()
    assert (
        run_job()
        == run_job()
        == bag([*posted_rows, (5, 1, 2), (6, 1, None), (7, 2, 2)])
    )
    assert warehouse.read("held_sales").first().lacking == ["product_id"]


def test_readme_example_runs(spark, stage, warehouse, pytestconfig):
    example = (
        (pytestconfig.rootpath / "README.md")
        .read_text()
        .split("```python")[1]
        .split("```")[0]
    )
    namespace = {"spark": spark, "stage": str(stage), "output": warehouse.url}
    exec(example, namespace)
    assert namespace["report"].collect() == [("Upland", 6, 227)]


def test_validated_merge_quarantines_each_invalid_record_once(
    spark, awkward_dir, warehouse
):
    warehouse.table("fact_sales").adopt(get_table_path(awkward_dir, "fact_sales"))
    arrivals = read_star(spark, awkward_dir, "new_sales")
    first_result = bag(merge_valid_arrivals(warehouse, arrivals))
    assert bag(merge_valid_arrivals(warehouse, arrivals)) == first_result

    def collect_dimension_keys(table, column, condition="true"):
        return {
            row[column] for row in arrivals.read(table).filter(condition).collect()
        } - {None}

    foreign_key_checks = {
        "unknown_customer": (
            "customer_id",
            collect_dimension_keys("dim_customer", "customer_id"),
        ),
        "unknown_product": (
            "product_id",
            collect_dimension_keys("dim_product", "product_id"),
        ),
        "unknown_branch": (
            "branch_id",
            collect_dimension_keys("dim_branch", "branch_id"),
        ),
        "unknown_date": (
            "sale_date",
            collect_dimension_keys("dim_date", "calendar_date", "date_id IS NOT NULL"),
        ),
    }
    check_results = []
    for row in arrivals.sales.collect():
        failed_checks = [
            check
            for check, (key, valid_keys) in foreign_key_checks.items()
            if row[key] not in valid_keys
        ]
        check_results.append(
            (
                row.arrival_id,
                ["missing_sale_id"] * (row.sale_id is None) + failed_checks,
            )
        )
    quarantine_df = warehouse.read("fact_sales_quarantine").select(
        "arrival_id", "failed_checks"
    )
    assert sorted(quarantine_df.collect()) == sorted(
        result for result in check_results if result[1]
    )
