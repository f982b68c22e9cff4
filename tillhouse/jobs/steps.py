"""Steps shared by all load jobs."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import stack
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import Feed
from tillhouse.sources.loader import (
    LoadResult,
    LoadMode,
    OnError,
    load_feed,
    load_files,
    list_pending_files,
)
from tillhouse.sources.warehouse import Warehouse


def load_feeds(
    warehouse: Warehouse,
    stage: str,
    feeds: Iterable[Feed],
    mode: LoadMode,
    on_error: OnError = OnError.SKIP_FILE,
) -> list[LoadResult]:
    """Load multiple feeds concurrently."""
    return run_concurrently(
        warehouse.spark,
        [partial(load_feed, warehouse, stage, feed, mode, on_error) for feed in feeds],
    )


def load_new_files(
    warehouse: Warehouse,
    stage: str,
    feeds: Iterable[Feed],
    on_error: OnError = OnError.SKIP_FILE,
) -> None:
    """Append unprocessed files to each feed's tables, creating the tables if they do not exist."""

    def load_pending_files(feed: Feed) -> None:
        if not warehouse.table(feed.files_table).exists():
            load_feed(warehouse, stage, feed, on_error=on_error)
        elif paths := [
            row.file_path
            for row in list_pending_files(warehouse, stage, feed).collect()
        ]:
            load_files(warehouse, paths, feed, on_error)

    run_concurrently(
        warehouse.spark, [partial(load_pending_files, feed) for feed in feeds]
    )


def get_file_statuses(load_results: Iterable[LoadResult]) -> DataFrame:
    """Return the load status and source ``folder`` of every file in the given loads."""
    return stack(
        result.files.select(F.lit(result.feed.folder).alias("folder"), "*")
        for result in load_results
    )


def files_with_errors(load_results: Iterable[LoadResult]) -> DataFrame:
    """Return the files with at least one load error."""
    return get_file_statuses(load_results).filter(F.col("errors_seen") > 0)


def write_reports(
    warehouse: Warehouse, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Compute the reports concurrently, overwriting each one's ``report_<name>`` table."""

    def write_report(name: str) -> None:
        warehouse.table(f"report_{name}").replace(reports[name]())

    run_concurrently(warehouse.spark, [partial(write_report, name) for name in reports])
