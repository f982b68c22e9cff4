import pytest

from tests.support import (
    arrival,
    bag,
    csv_line,
    create_df,
    sale,
    upload,
    write_parquet,
    write_tables,
)
from tillhouse.cli import main
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.schemas import ARRIVALS, SALE_COLUMNS, SALES
from tillhouse.sources.feeds import FOOD_CUSTOMERS, FOOD_ORDERS, SALES_HISTORY


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_queries_are_listed_and_run_by_name(run, sample_dir):
    assert "top_ten_customers: The ten customers who spent the most." in run("queries")
    assert "total_revenue" in run("query", "total_revenue", "--data", sample_dir)


def test_query_accepts_options_and_persists_tables(run, warehouse, tmp_path):
    data_args = [
        "--data",
        write_tables(tmp_path / "data", {"sales_history": [sale(1), sale(2)]}),
    ]
    run(
        "query",
        "delete_where",
        *data_args,
        "--option",
        "sale_id=2",
        "--warehouse",
        warehouse.url
    )
    assert bag(LoggedTable(warehouse, "sales").read()) == bag([sale(1)])
    with pytest.raises(SystemExit, match="no options"):
        run("query", "total_revenue", *data_args, "--option", "sale_id=2")


def test_job_views_are_queryable_in_later_session(run, spark, warehouse, tmp_path):
    upload(tmp_path / "stage", FOOD_CUSTOMERS, "a.csv", "1,Ann,Ash,,,")
    upload(tmp_path / "stage", FOOD_ORDERS, "a.csv", "1,1,1,1,,Delivered,5")
    run(
        "job",
        "food-orders",
        "--stage",
        tmp_path / "stage",
        "--warehouse",
        warehouse.url,
    )
    spark.catalog.dropTempView("customer_sales_report")
    statement = "SELECT * FROM customer_sales_report"
    assert "Ann Ash" in run(
        "sql", statement, "--views-of", "food-orders", "--warehouse", warehouse.url
    )


def test_job_accepts_single_file_feeds_with_schema_and_format_overrides(
    run, warehouse, tmp_path
):
    feeds_config = """
        [dim_customer]
        folder = "customers.csv"
        columns = "customer_id bigint, customer_name string"
        [dim_product]
        folder = "products.csv"
        columns = "product_id bigint, product_name varchar(20)"
        header = false
        [dim_branch]
        folder = "branches.csv"
        columns = "branch_id bigint, branch_name varchar(100), city varchar(50)"
        delimiter = ";"
        null_if = ["n/a"]
        [sales_history]
        folder = "sales.csv"
        columns = '''sale_id bigint, customer_id bigint, product_id bigint, branch_id bigint, quantity int,
                     sale_date date, total_amount decimal(12, 2)'''
    """
    files = {
        "feeds.toml": feeds_config,
        "customers.csv": "id,name\r\n1,Ann",
        "products.csv": "101,Lamp",
        "branches.csv": "id;name;city\r\n1;Main;n/a",
        "sales.csv": "header\r\n1,1,101,1,2,2026-07-01,1234567890",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)

    path_args = ["--stage", tmp_path, "--warehouse", warehouse.url]
    assert "Lamp" in run(
        "job", "retail-reporting", *path_args, "--feeds", tmp_path / "feeds.toml"
    )
    assert warehouse.read("dim_branch").collect() == [
        (1, "Main", None, None, None, None)
    ]
    assert warehouse.read("report_branch_revenue").collect() == [
        (1, "Main", None, 1234567890)
    ]


def test_lists_loads_and_shows_feed(run, spark, tmp_path):
    stage_args = ["--stage", tmp_path / "stage"]
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    upload(tmp_path / "stage", SALES_HISTORY, "a.csv", csv_line(sale(1)))
    assert "a.csv" in run("list-stage", *stage_args)
    assert "LOADED" in run("load", "retail/sales_history", *stage_args, *warehouse_args)
    run("show", "sales_history", *warehouse_args, "--save", tmp_path / "export")
    assert bag(spark.read.parquet(str(tmp_path / "export"))) == bag([sale(1)])


@pytest.mark.parametrize("command", ["daily-load", "catch-up"])
def test_daily_load_succeeds_and_supports_time_travel(run, spark, tmp_path, command):
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    history_path = write_parquet(tmp_path / "history.parquet", [sale(1)], SALES)
    write_parquet(
        tmp_path / "inbox" / "0.parquet",
        [arrival(1, -24 * 1000, sale(1, 11))],
        ARRIVALS,
    )
    assert "SUCCEEDED" in run(
        command,
        "--inbox",
        tmp_path / "inbox",
        "--history",
        history_path,
        *warehouse_args
    )
    for batch_no, expected in enumerate([sale(1), sale(1, 11)]):
        run(
            "show",
            "sales",
            *warehouse_args,
            "--as-of",
            batch_no,
            "--save",
            tmp_path / str(batch_no)
        )
        assert bag(
            spark.read.parquet(str(tmp_path / str(batch_no))).select(*SALE_COLUMNS)
        ) == bag([expected])


def test_logged_table_supports_dml_clone_restore_and_sql(run, spark, warehouse):
    warehouse_args = ["--warehouse", warehouse.url]
    LoggedTable(warehouse, "sales").create(SALES).insert(
        create_df(spark, [sale(1, 11)], SALES)
    )
    assert "11.00" in run("delete", "sales", "sale_id = 1", *warehouse_args)
    run(
        "insert",
        "sales",
        "sale_id=2",
        "sale_date=2026-07-15",
        "total_amount=22",
        *warehouse_args
    )
    assert "2026-07-15" in run("new-rows", "sales", "--since", 1, *warehouse_args)
    run("clone", "sales", "sales_test", *warehouse_args)
    run("restore", "sales", 2, *warehouse_args)
    run("snapshot", "sales", *warehouse_args)
    assert "33.00" in run("sql", "SELECT sum(total_amount) FROM SALES", *warehouse_args)
    assert "22.00" in run(
        "sql", "SELECT sum(total_amount) FROM sales_test", *warehouse_args
    )


def test_streams_process_all_available_input_then_stop(run, tmp_path):
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    write_parquet(
        tmp_path / "inbox" / "0.parquet", [arrival(1, 0, sale(1, 11))], ARRIVALS
    )
    assert "11.00" in run(
        "stream", "daily-revenue", "--inbox", tmp_path / "inbox", *warehouse_args
    )
    upload(tmp_path / "stage", SALES_HISTORY, "a.csv", csv_line(sale(1, 12)))
    assert "12.00" in run(
        "stream-files",
        "retail/sales_history",
        "--stage",
        tmp_path / "stage",
        *warehouse_args
    )
