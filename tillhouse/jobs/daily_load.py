"""Daily batch upsert of incoming sales records (arrivals) into the sales table.

:func:`catch_up` backfills from an arrivals table, one scheduled run at a time.
:class:`tillhouse.streaming.sales.DailySalesLoad` is the streaming equivalent. Both track progress in the table's
:class:`~tillhouse.operators.arrivals.ArrivalLedger`, so they can alternate and still process each arrival exactly once.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import next_run_day
from tillhouse.jobs.runs import (
    RUN_SCHEMA,
    SUCCEEDED,
    failure_recorded,
    record_run,
    recorded_labels,
    get_job_runs,
    utc_now,
)
from tillhouse.operators.arrivals import ArrivalLedger
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.operators.merge import merge_changes_by_step
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS, SALES
from tillhouse.session import pin, create_scratch_dir
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.warehouse import Warehouse

TASK_NAME = "DAILY_SALES_LOAD_TASK"
RUN_HOUR_UTC = 1

_RUN_LABEL = "daily-run_"


def open_sales(warehouse: Warehouse, history_path: str | None = None) -> LoggedTable:
    """Return the sales table, initializing it from the Parquet files at ``history_path`` if it does not exist."""
    sales = LoggedTable(warehouse, "sales")
    return (
        sales
        if sales.exists()
        else sales.create(SALES, [history_path] if history_path else [])
    )


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return the run history of the daily load, newest first."""
    return get_job_runs(warehouse, TASK_NAME).select(
        *RUN_SCHEMA.names, "rows_read", "ids_matched", "rows_inserted"
    )


def catch_up(
    sales: LoggedTable, arrivals_df: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Backfill one run per day with unmerged arrivals, oldest first, and return the run history.

    Each arrival is assigned to the first 01:00 UTC run strictly after it; late data triggers an extra run for its
    day. A failed run is recorded and aborts the backfill. The next call resumes from that run, skipping the merge if
    it was already committed. While sales are still arriving, pass the current time as ``until`` to defer runs whose
    day is incomplete.

    Changes for all days are computed together, with one scan of the table and one of the arrivals.
    """
    warehouse = sales.warehouse
    ledger = ArrivalLedger(sales)
    _finish_interrupted_runs(ledger)
    with create_scratch_dir(warehouse.spark, "catch-up") as scratch:
        with failure_recorded(warehouse, TASK_NAME, utc_now()):
            ledger.settle()
            run_days, pending_df, changes_df = _plan_runs(ledger, arrivals_df, scratch)
        for day in (
            day for day in run_days if until is None or _scheduled_time(day) <= until
        ):
            with failure_recorded(warehouse, TASK_NAME, _scheduled_time(day)):
                label, is_run_day = (
                    f"{_RUN_LABEL}{day}_{sales.batch_no + 1}",
                    F.col("run_day") == day,
                )
                merge_arrivals(
                    ledger,
                    pending_df.filter(is_run_day).drop("run_day"),
                    changes_df.filter(is_run_day),
                    label,
                )
                record_run(
                    warehouse,
                    TASK_NAME,
                    _scheduled_time(day),
                    SUCCEEDED,
                    label,
                    **ledger.counts(label),
                )
    sales.snapshot_if_due("sale_id")
    return run_history(warehouse)


def merge_arrivals(
    ledger: ArrivalLedger, unseen: DataFrame, changes_df: DataFrame, label: str
) -> None:
    """Write one run's arrivals to the ledger, then commit the resulting changes to the sales table."""
    ledger.enter(unseen, label)
    ledger.sales.record(changes_df, label)


def _finish_interrupted_runs(ledger: ArrivalLedger) -> None:
    warehouse = ledger.sales.warehouse
    completed_labels = set(recorded_labels(warehouse))
    for label in ledger.labels():
        if label.startswith(_RUN_LABEL) and label not in completed_labels:
            scheduled_time = _scheduled_time(date.fromisoformat(label.split("_")[1]))
            with failure_recorded(warehouse, TASK_NAME, scheduled_time):
                ledger.settle()
                record_run(
                    warehouse,
                    TASK_NAME,
                    scheduled_time,
                    SUCCEEDED,
                    label,
                    **ledger.counts(label),
                )


def _plan_runs(
    ledger: ArrivalLedger, arrivals_df: DataFrame, scratch: TemporaryFolder
) -> tuple[list[date], DataFrame, DataFrame]:
    """Return the pending run days, plus their arrivals and changes, materialized and partitioned by ``run_day``."""
    dated_df = ledger.unseen(arrivals_df).withColumn(
        "run_day", next_run_day(F.col("arrived_at"), RUN_HOUR_UTC)
    )
    pending_df = pin(dated_df, scratch, partition_by="run_day")
    effective_df = pending_df.filter("NOT is_superseded")
    matched_df = pin(ledger.sales.rows_with(effective_df.select("sale_id")), scratch)
    changes_df = merge_changes_by_step(
        matched_df, effective_df, "sale_id", ARRIVAL_ORDER_COLUMNS, "run_day"
    )
    run_days = sorted(
        day for (day,) in pending_df.select("run_day").distinct().collect()
    )
    return run_days, pending_df, pin(changes_df, scratch, partition_by="run_day")


def _scheduled_time(day: date) -> datetime:
    return datetime.combine(day, time(RUN_HOUR_UTC))
