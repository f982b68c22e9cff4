"""Incrementally load staged files into the sales table, with an audit log, validation and a recovery drill."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.literals import literal_row
from tillhouse.jobs.runs import SUCCEEDED, failure_recorded, record_run, utc_now
from tillhouse.jobs.staged_sales import (
    TEST_CLONE,
    insert_late_history,
    merge_staged,
    open_loaded_sales,
    staging_label,
)
from tillhouse.jobs.steps import files_with_errors, load_feeds, write_reports
from tillhouse.jobs.validation import validate_merge
from tillhouse.operators.changes import audit_trail
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.operators.star import BRANCH, CUSTOMER, PRODUCT, Star
from tillhouse.operators.views import MaterializedTotals
from tillhouse.reports import branches, customers, periods, products
from tillhouse.reports.sales import running_revenue, sale_lookup
from tillhouse.reports.views import (
    publish_branch_revenue,
    publish_customer_revenue,
    star_with_stored_totals,
)
from tillhouse.schemas import BIGINT, layout
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.feeds import (
    BRANCHES,
    CUSTOMERS,
    NEW_SALES,
    PRODUCTS,
    SALES_HISTORY,
    Feed,
)
from tillhouse.sources.loader import LoadMode
from tillhouse.sources.warehouse import Warehouse

TASK_NAME = "INCREMENTAL_WAREHOUSE_TASK"
FEEDS = (SALES_HISTORY, NEW_SALES, CUSTOMERS, PRODUCTS, BRANCHES)

# Test record inserted into the clone to verify that it is writable and isolated from the source table.
PROBE_SALE = {
    "sale_id": 999,
    "customer_id": 1,
    "product_id": 101,
    "branch_id": 1,
    "quantity": 1,
    "sale_date": "2026-07-15",
    "total_amount": 60000,
}

# Checkpoint of the last completed run: the total load count across all five tables and the last sales batch number.
_PROGRESS = layout(loads=BIGINT, batch_no=BIGINT)


def run(
    spark: SparkSession, stage: str, output: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Load unprocessed files, merge them into ``sales`` and return that table.

    Only changed rows are written, and aggregate reports are refreshed incrementally from them. If there are no new
    rows, the tables and reports are unchanged except for the rejected files report. An interrupted run is completed
    by the next one. Every run, successful or failed, is recorded in ``run_history``.
    """
    warehouse = Warehouse(spark, output)
    with failure_recorded(warehouse, TASK_NAME, start_time := utc_now()):
        load_results = load_feeds(warehouse, stage, feeds, LoadMode.NEW_FILES)
        write_reports(
            warehouse, {"refused_files": lambda: files_with_errors(load_results)}
        )
        metrics = _process_pending_loads(open_loaded_sales(warehouse))
        record_run(warehouse, TASK_NAME, start_time, SUCCEEDED, **metrics)
    publish_views(warehouse)
    return spark.table("sales")


def run_recovery_drill(sales: LoggedTable, sale_id: int | None) -> None:
    """Delete and restore a sale to detect a corrupt table history before a real recovery depends on it."""
    sales.delete(F.col("sale_id") == sale_id, label=f"drill-{sales.batch_no + 1}")
    _finish_recovery_drill(sales)


def make_test_clone(sales: LoggedTable) -> LoggedTable:
    """Recreate the test clone of the sales table, insert ``PROBE_SALE`` and verify that only the clone changed."""
    clone = sales.clone(TEST_CLONE, replace=True)
    clone.insert_values(PROBE_SALE)
    count_actions = [
        sale_lookup(table.read(), PROBE_SALE["sale_id"]).count
        for table in (sales, clone)
    ]
    source_count, clone_count = run_concurrently(sales.warehouse.spark, count_actions)
    if clone_count != source_count + 1:
        raise RuntimeError(f"{clone.name} is not independent of {sales.name}")
    return clone


def publish_views(warehouse: Warehouse) -> None:
    """Register ``sales``, its clone ``sales_test``, ``customer_revenue`` and ``branch_revenue`` as SQL views."""
    sales = LoggedTable(warehouse, "sales")
    sales.expose("sales")
    publish_customer_revenue(sales)
    publish_branch_revenue(sales)
    if (clone := LoggedTable(warehouse, TEST_CLONE)).exists():
        clone.expose(TEST_CLONE)


def _process_pending_loads(sales: LoggedTable) -> dict[str, int]:
    """Merge, validate and report on all loads since the last checkpoint, and return the changed row counts."""
    warehouse = sales.warehouse
    _finish_recovery_drill(sales)
    checkpoint = warehouse.table("incremental_progress")
    processed_load_count, last_batch_no = (
        checkpoint.read().first() if checkpoint.exists() else (0, 0)
    )
    load_count = sum(warehouse.table(feed.table).version for feed in FEEDS)
    if load_count == processed_load_count:
        return {"rows_inserted": 0, "rows_updated": 0}

    committed_labels = set(sales.labels())
    for load_label in warehouse.table(NEW_SALES.table).labels():
        if staging_label(load_label) not in committed_labels:
            merge_staged(sales, load_label)
    insert_late_history(sales)
    sales.snapshot_if_due("sale_id")
    changes_df = sales.changes(after=last_batch_no)
    star = star_with_stored_totals(sales, CUSTOMER, PRODUCT, BRANCH)
    # The running total and validation both need a full scan, so cache the table to read it only once.
    with cached(star.sales):
        max_sale_id = star.sales.agg(F.max("sale_id")).first()[0]
        steps = [
            lambda: _write_reports(sales, star),
            lambda: validate_merge(warehouse, star, changes_df),
        ]
        run_concurrently(warehouse.spark, steps)
    run_recovery_drill(sales, max_sale_id)
    make_test_clone(sales)
    write_reports(warehouse, {"audit_trail": lambda: audit_trail(sales.changes())})
    checkpoint.replace(
        literal_row(
            warehouse.spark,
            _PROGRESS,
            {"loads": load_count, "batch_no": sales.batch_no},
        )
    )
    agg_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_inserted", "rows_updated")
    ]
    return audit_trail(changes_df).agg(*agg_exprs).first().asDict()


def _finish_recovery_drill(sales: LoggedTable) -> None:
    """Restore the deleted rows if the table's latest batch is a recovery drill's delete."""
    if f"drill-{sales.batch_no}" in sales.labels():
        sales.restore(sales.batch_no)


def _write_reports(sales: LoggedTable, star: Star) -> None:
    daily_totals = MaterializedTotals(
        sales.warehouse.table("day_totals"), ["sale_date"], ["total_amount"]
    )
    daily_totals.follow(sales)
    reports = {
        "running_revenue": lambda: running_revenue(star.sales),
        "customer_ranking": lambda: customers.rank_customers(star),
        "customer_revenue": lambda: customers.customer_revenue(star),
        "branch_revenue": lambda: branches.branch_revenue(star),
        "product_sales": lambda: products.product_sales(star),
        "revenue_by_month": lambda: periods.revenue_by_month(daily_totals.read()),
        "top_five_customers": lambda: customers.top_spenders(star, 5),
        "top_branch": lambda: branches.top_branch(star),
        "top_five_products": lambda: products.best_sellers(star, 5),
        "purchase_frequency": lambda: customers.purchase_frequency(star),
    }
    write_reports(sales.warehouse, reports)
