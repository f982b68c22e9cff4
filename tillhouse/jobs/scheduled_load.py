"""The daily task from staged CSV files to merged sales, with run history, stored branch revenue and a test clone."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.jobs.runs import (
    SUCCEEDED,
    failure_recorded,
    record_run,
    recorded_labels,
    get_job_runs,
    utc_now,
)
from tillhouse.jobs.staged_sales import (
    TEST_CLONE,
    insert_late_history,
    merge_staged,
    open_loaded_sales,
    staging_label,
)
from tillhouse.jobs.steps import load_new_files, write_reports
from tillhouse.operators.changes import audit_trail
from tillhouse.operators.joins import stack
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.reports.views import BranchTotals
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import BRANCHES, NEW_SALES, SALES_HISTORY, Feed
from tillhouse.sources.loader import LOAD_FAILED, load_files, list_pending_files
from tillhouse.sources.warehouse import Warehouse

FEEDS = (NEW_SALES, SALES_HISTORY, BRANCHES)
TASK_NAME = "SCHEDULED_LOAD_TASK"

_SHOWN = [
    "files_loaded",
    "files_refused",
    "rows_inserted",
    "rows_updated",
    "total_revenue",
    "clone_rows",
]
# File names are prefixed with the upload date.
_UPLOAD_DAY = "left(file_name, 10)"


def run(
    spark: SparkSession, stage: str, output: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Run once per upload day with new sales files, oldest first, and return all successful runs.

    Each run loads that day's files, clones the table as ``sales_test``, merges, and incrementally refreshes
    ``branch_totals``. Files containing a bad record are rejected entirely, listed in ``report_refused_files`` and not
    retried. A failed run is recorded and aborts the call; the next call resumes from that run.
    """
    warehouse = Warehouse(spark, output)
    sales_feed, *other_feeds = feeds
    with failure_recorded(warehouse, TASK_NAME, utc_now()):
        load_new_files(warehouse, stage, other_feeds)
        sales = open_loaded_sales(warehouse)
        paths_by_day = defaultdict(list)
        for day, path in (
            list_pending_files(warehouse, stage, sales_feed)
            .selectExpr(_UPLOAD_DAY, "file_path")
            .collect()
        ):
            paths_by_day[day].append(path)

    files_table = warehouse.table(sales_feed.files_table)
    completed_labels = set(recorded_labels(warehouse))
    for load_label in files_table.labels():
        if _run_label(load_label) not in completed_labels:
            with failure_recorded(warehouse, TASK_NAME, start_time := utc_now()):
                _finish_run(sales, load_label, start_time)
    with failure_recorded(warehouse, TASK_NAME, utc_now()):
        insert_late_history(sales)
        _branch_totals(warehouse).follow(sales)
    for day, paths in sorted(paths_by_day.items()):
        with failure_recorded(
            warehouse, TASK_NAME, start_time := utc_now(), {"upload_day": day}
        ):
            load_files(warehouse, paths, sales_feed)
            _finish_run(sales, files_table.labels()[-1], start_time)

    write_reports(
        warehouse, {"refused_files": lambda: _get_rejected_files(warehouse, feeds)}
    )
    succeeded_df = get_job_runs(warehouse, TASK_NAME).filter(
        F.col("state") == SUCCEEDED
    )
    return succeeded_df.orderBy("upload_day", "scheduled_time").select(
        "upload_day", "state", *_SHOWN
    )


def _finish_run(sales: LoggedTable, load_label: str, start_time: datetime) -> None:
    """Run the post-load steps for one day. Each step is safe to retry after an interruption."""
    warehouse = sales.warehouse
    merge_label = staging_label(load_label)
    prev_batch_no = (
        sales.batch(merge_label).number - 1
        if merge_label in sales.labels()
        else sales.batch_no
    )
    clone = sales.clone(TEST_CLONE, prev_batch_no, replace=True)
    totals = _branch_totals(warehouse)
    has_rows = load_label in warehouse.table(NEW_SALES.table).labels()
    changes_df = (
        merge_staged(sales, load_label).changes
        if has_rows
        else sales.changes(after=prev_batch_no)
    )
    totals.follow(sales)
    sales.snapshot_if_due("sale_id")

    files_df = warehouse.table(NEW_SALES.files_table).written(load_label)
    is_rejected = F.col("status") == LOAD_FAILED
    metric_dfs = [
        files_df.agg(
            F.min(F.expr(_UPLOAD_DAY)).alias("upload_day"),
            F.count_if(~is_rejected).alias("files_loaded"),
            F.count_if(is_rejected).alias("files_refused"),
        ),
        audit_trail(changes_df).select("rows_inserted", "rows_updated"),
        totals.read().agg(money_sum_or_zero("total_revenue").alias("total_revenue")),
    ]
    clone_count, *metric_rows = run_concurrently(
        warehouse.spark, [clone.count, *[df.first for df in metric_dfs]]
    )
    metrics = {"rows_inserted": 0, "rows_updated": 0, "clone_rows": clone_count}
    for row in filter(None, metric_rows):
        metrics |= row.asDict()
    record_run(
        warehouse, TASK_NAME, start_time, SUCCEEDED, _run_label(load_label), **metrics
    )


def _run_label(load_label: str) -> str:
    return f"scheduled-{load_label}"


def _branch_totals(warehouse: Warehouse) -> BranchTotals:
    return BranchTotals(warehouse, warehouse.read(BRANCHES.table))


def _get_rejected_files(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    loaded_feeds = [
        feed for feed in feeds if warehouse.table(feed.files_table).exists()
    ]
    files_df = stack(
        warehouse.read(feed.files_table).select(F.lit(feed.folder).alias("folder"), "*")
        for feed in loaded_feeds
    )
    return files_df.filter(F.col("status") == LOAD_FAILED).drop("micro_batch")
