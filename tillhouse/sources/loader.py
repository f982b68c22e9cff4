"""Load staged CSV files into typed warehouse tables.

A load into table ``t`` also writes rejected records to ``t_rejects``, then commits by writing each file's status to
``t_files``. A load interrupted before the commit is retried with the same load number and supersedes its partial
output, so no file is lost or loaded twice.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import typed_literal, empty_df
from tillhouse.session import run_concurrently, create_scratch_dir
from tillhouse.sources.csv import MaterializedLines, parse_lines, read_lines
from tillhouse.sources.feeds import Feed
from tillhouse.sources.stage import get_feed_paths, list_files
from tillhouse.sources.warehouse import Table, Warehouse

LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
SKIPPED = "SKIPPED"
# These columns identify a record's source and also define the upload order.
LINEAGE_COLUMNS = ["file_name", "line_no"]

_LOAD_ID_COLUMNS = ["load_no", "micro_batch"]


class OnError(Enum):
    """How to handle a bad record: abort the load, skip its file, or skip only that record."""

    ABORT = "abort"
    SKIP_FILE = "skip_file"
    CONTINUE = "continue"


class LoadMode(Enum):
    """Which files to load and how to write them to the target table."""

    NEW_FILES = (
        "new_files"  # append files that have not been loaded yet, matched by name
    )
    FORCE = "force"  # append all files, even if that creates duplicate rows
    CREATE = "create"  # load all files into a new table, failing if it exists
    REPLACE = "replace"  # load all files, replacing the table's rows


class BadRecordsError(ValueError):
    """Raised when a load with ``OnError.ABORT`` encounters a bad record."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: the stored ``rows``, and one status row per file in ``files``."""

    feed: Feed
    rows: DataFrame
    files: DataFrame


def load_feed(
    warehouse: Warehouse,
    stage: str,
    feed: Feed,
    mode: LoadMode = LoadMode.NEW_FILES,
    on_error: OnError = OnError.SKIP_FILE,
) -> LoadResult:
    """Load a feed's staged files into its table."""
    spark = warehouse.spark
    paths = get_feed_paths(spark, stage, feed.folder)
    if mode is LoadMode.CREATE:
        warehouse.table(feed.table).require_unused()
    if mode is not LoadMode.NEW_FILES or not warehouse.table(feed.files_table).exists():
        with _materialize_lines(read_lines(spark, paths), feed) as materialized:
            return _write_load(
                warehouse,
                feed,
                materialized,
                on_error,
                replace=mode is LoadMode.REPLACE,
            )

    staged_files = list_files(spark, paths)
    loaded_files = _get_loaded_files(warehouse, feed)
    # Collect only the new file paths, which the driver needs anyway to plan the scan.
    new_paths = [
        file.file_path
        for file in staged_files.join(loaded_files, "file_name", "left_anti").collect()
    ]
    if new_paths:
        result = load_files(warehouse, new_paths, feed, on_error)
    else:
        result = LoadResult(
            feed,
            warehouse.read(feed.table).limit(0),
            loaded_files.drop(*_LOAD_ID_COLUMNS).limit(0),
        )
    skipped_files = (
        staged_files.join(loaded_files, "file_name", "left_semi")
        .select("file_name")
        .distinct()
    )
    skipped_files = skipped_files.withColumns(
        {"status": F.lit(SKIPPED), "rows_loaded": F.lit(0)}
    )
    return LoadResult(
        feed,
        result.rows,
        result.files.unionByName(skipped_files, allowMissingColumns=True),
    )


def load_files(
    warehouse: Warehouse,
    paths: Sequence[str],
    feed: Feed,
    on_error: OnError = OnError.SKIP_FILE,
) -> LoadResult:
    """Append the given files to the feed's table."""
    with _materialize_lines(read_lines(warehouse.spark, paths), feed) as materialized:
        return _write_load(warehouse, feed, materialized, on_error)


def list_pending_files(warehouse: Warehouse, stage: str, feed: Feed) -> DataFrame:
    """Return ``file_name`` and ``file_path`` for staged files that have been neither loaded nor rejected."""
    staged_files = list_files(
        warehouse.spark, get_feed_paths(warehouse.spark, stage, feed.folder)
    )
    load_history = warehouse.table(feed.files_table)
    return (
        staged_files.join(load_history.read(), "file_name", "left_anti")
        if load_history.exists()
        else staged_files
    )


def load_micro_batch(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, label: str
) -> None:
    """Idempotently load a micro-batch's valid records, excluding files already ingested by a batch load."""
    load_history = warehouse.table(feed.files_table)
    if label not in load_history.labels():
        loaded_files = (
            [_get_loaded_files(warehouse, feed).filter("micro_batch IS NULL")]
            if load_history.exists()
            else []
        )
        with _materialize_lines(lines, feed) as materialized:
            _write_load(
                warehouse,
                feed,
                materialized,
                OnError.CONTINUE,
                except_files=loaded_files,
                micro_batch=label,
            )


def _get_loaded_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return warehouse.read(feed.files_table).filter(F.col("status") != LOAD_FAILED)


@contextmanager
def _materialize_lines(lines: DataFrame, feed: Feed) -> Iterator[MaterializedLines]:
    """Parse and materialize the lines once so that all writes in a load can reuse them."""
    with create_scratch_dir(lines.sparkSession, "landing") as scratch_dir:
        yield MaterializedLines(parse_lines(lines, feed), feed.format, scratch_dir)


def _write_load(
    warehouse: Warehouse,
    feed: Feed,
    materialized: MaterializedLines,
    on_error: OnError,
    *,
    replace: bool = False,
    except_files: Sequence[DataFrame] = (),
    micro_batch: str | None = None,
) -> LoadResult:
    """Write the valid and rejected records, then record each file's status in the load history."""
    table, rejects_table, load_history = map(
        warehouse.table, (feed.table, feed.rejects_table, feed.files_table)
    )
    load_no = load_history.version + 1
    label = f"load-{load_no}"

    parsed_df = materialized.read(*except_files)
    rejected_df = parsed_df.filter("is_record AND reject_reason IS NOT NULL")
    rejected_df = rejected_df.select(
        F.lit(load_no).alias("load_no"), *LINEAGE_COLUMNS, "reject_reason", "raw_line"
    )
    if on_error is OnError.ABORT and (
        first_reject := rejected_df.orderBy(*LINEAGE_COLUMNS).first()
    ):
        raise BadRecordsError(
            f"{feed.folder}/{first_reject.file_name} has a bad record in line {first_reject.line_no}"
        )
    accepted_df = (
        materialized.read(*except_files, rejected_df)
        if on_error is OnError.SKIP_FILE
        else parsed_df
    )
    valid_df = accepted_df.filter("is_record AND reject_reason IS NULL")
    null_columns = [
        typed_literal(None, field.dataType).alias(field.name) for field in feed.absent
    ]
    valid_df = valid_df.select(
        *(LINEAGE_COLUMNS if feed.keep_origin else []), *feed.columns, *null_columns
    )

    write = Table.replace if replace else Table.append

    def write_valid_rows() -> DataFrame:
        # Skip empty appends so that the version stays the same and downstream steps can tell the table is unchanged.
        can_skip = not replace and table.exists() and label not in table.labels()
        return (
            empty_df(warehouse.spark, valid_df.schema)
            if can_skip and valid_df.isEmpty()
            else write(table, valid_df, label)
        )

    loaded_df, _ = run_concurrently(
        warehouse.spark,
        [write_valid_rows, partial(write, rejects_table, rejected_df, label)],
    )
    file_results = _summarize_file_results(parsed_df, on_error).withColumns(
        {"load_no": F.lit(load_no), "micro_batch": F.lit(micro_batch).cast("string")}
    )
    return LoadResult(
        feed,
        loaded_df,
        write(load_history, file_results, micro_batch or label).drop(*_LOAD_ID_COLUMNS),
    )


def _summarize_file_results(parsed_df: DataFrame, on_error: OnError) -> DataFrame:
    counts = parsed_df.groupBy("file_name").agg(
        F.expr("count_if(is_record) AS rows_parsed"),
        F.expr("count(reject_reason) FILTER (WHERE is_record) AS errors_seen"),
        F.expr(
            "min(line_no) FILTER (WHERE is_record AND reject_reason IS NOT NULL) AS first_error_line"
        ),
    )
    status, rows_loaded = (
        (PARTIALLY_LOADED, "rows_parsed - errors_seen")
        if on_error is OnError.CONTINUE
        else (LOAD_FAILED, 0)
    )
    return counts.selectExpr(
        "file_name",
        f"if(errors_seen = 0, '{LOADED}', '{status}') AS status",
        "rows_parsed",
        f"if(errors_seen = 0, rows_parsed, {rows_loaded}) AS rows_loaded",
        "errors_seen",
        "first_error_line",
    )
