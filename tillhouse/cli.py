"""Run Tillhouse jobs, streams and queries from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
import re
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.jobs import (
    daily_load,
    dimensional_model,
    food_orders,
    incremental_warehouse,
    late_dimensions,
    retail_reporting,
    scheduled_load,
    star_schema,
)
from tillhouse.jobs.runs import utc_now
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.plans.catalog import named_queries
from tillhouse.session import build_session
from tillhouse.sources.feeds import ALL_FEEDS, configure_feeds
from tillhouse.sources.loader import LoadMode, OnError, load_feed
from tillhouse.sources.stage import list_stage
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.changes import BranchRevenue, SalesReplica
from tillhouse.streaming.files import FileLoad
from tillhouse.streaming.intake import HourlyArrivals
from tillhouse.streaming.job import read_parquet_stream
from tillhouse.streaming.orders import HourlyOrders
from tillhouse.streaming.sales import ArrivalValidator, DailyRevenue, DailySalesLoad
from tillhouse.streaming.tiers import TierRevenue

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

JOBS = {
    "food-orders": food_orders,
    "retail-reporting": retail_reporting,
    "incremental-warehouse": incremental_warehouse,
    "dimensional-model": dimensional_model,
    "star-schema": star_schema,
    "scheduled-load": scheduled_load,
    "late-dimensions": late_dimensions,
}
FEEDS = {feed.folder: feed for feed in ALL_FEEDS}
# Input schema and job factory for each stream. Jobs read any dimensions they need from the given warehouse.
STREAMS = {
    "arrival-checks": (
        schemas.ARRIVALS,
        lambda warehouse: ArrivalValidator(warehouse, warehouse.read),
    ),
    "daily-revenue": (schemas.ARRIVALS, DailyRevenue),
    "hourly-intake": (schemas.ARRIVALS, HourlyArrivals),
    "sales-replica": (schemas.SALES_CHANGES, SalesReplica),
    "branch-revenue": (
        schemas.SALES_CHANGES,
        lambda warehouse: BranchRevenue(warehouse, warehouse.read("dim_branch")),
    ),
    "hourly-orders": (schemas.without_length_limits(schemas.FOOD_ORDERS), HourlyOrders),
}


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a stage into a warehouse and write a set of reports."""
    job = JOBS[args.name]
    return job.run(
        spark, args.stage, args.warehouse, configure_feeds(job.FEEDS, args.feeds)
    )


def _list_stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the staged files with their sizes and checksums."""
    return list_stage(spark, args.stage).orderBy("folder", "file_name")


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one feed and show the outcome per file."""
    (feed,) = configure_feeds([FEEDS[args.name]], args.feeds)
    result = load_feed(
        Warehouse(spark, args.warehouse),
        args.stage,
        feed,
        LoadMode(args.mode),
        OnError(args.on_error),
    )
    return result.files.orderBy("file_name")


def _stream_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream a feed's pending files into its table, quarantining invalid records."""
    (feed,) = configure_feeds([FEEDS[args.name]], args.feeds)
    job = FileLoad(Warehouse(spark, args.warehouse), args.stage, feed)
    return job.run(job.lines()).result()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the pending Parquet files in an inbox."""
    schema, job_factory = STREAMS[args.name]
    return (
        job_factory(Warehouse(spark, args.warehouse))
        .run(read_parquet_stream(spark, args.inbox, schema))
        .result()
    )


def _stream_tiers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update revenue per membership tier from the sales and customer change streams."""
    sales = read_parquet_stream(spark, args.sales, schemas.SALES_CHANGES)
    customers = read_parquet_stream(spark, args.customers, schemas.CUSTOMER_CHANGES)
    return (
        TierRevenue(Warehouse(spark, args.warehouse))
        .run(TierRevenue.events(sales, customers))
        .result()
    )


def _run_daily_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge pending sales from an inbox and show the run history."""
    warehouse = Warehouse(spark, args.warehouse)
    DailySalesLoad(warehouse, args.history).run(
        read_parquet_stream(spark, args.inbox, schemas.ARRIVALS)
    )
    return daily_load.run_history(warehouse)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the daily 01:00 UTC runs that are due and have not succeeded, and show the run history."""
    sales = daily_load.open_sales(Warehouse(spark, args.warehouse), args.history)
    return daily_load.catch_up(
        sales, spark.read.schema(schemas.ARRIVALS).parquet(args.inbox), utc_now()
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the current or an earlier version of a warehouse table."""
    warehouse = Warehouse(spark, args.warehouse)
    logged_table = LoggedTable(warehouse, args.table)
    return (
        logged_table.read(args.as_of)
        if logged_table.exists()
        else warehouse.table(args.table).read(args.as_of)
    )


def _open_logged_table(spark: SparkSession, args: argparse.Namespace) -> LoggedTable:
    return LoggedTable(Warehouse(spark, args.warehouse), args.table)


def _insert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Insert one row into a logged table and show it with its batch number."""
    return (
        _open_logged_table(spark, args)
        .insert_values(dict(value.split("=", 1) for value in args.values))
        .changes
    )


def _delete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete rows matching a SQL condition from a logged table and show them with their batch number."""
    return _open_logged_table(spark, args).delete(F.expr(args.condition)).changes


def _show_new_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the rows inserted into a logged table since a batch, including new versions of updated rows."""
    return _open_logged_table(spark, args).changes_since(args.since, args.key).inserts()


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore and show the rows that a batch removed from a logged table."""
    return _open_logged_table(spark, args).restore(args.batch).changes


def _clone(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create and show a writable zero-copy clone of a logged table."""
    return (
        _open_logged_table(spark, args)
        .clone(args.clone, args.as_of, args.replace)
        .read()
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a snapshot of a logged table so that reads do not replay earlier changes."""
    return _open_logged_table(spark, args).snapshot(args.bucket_by, args.sort_by)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the tables of a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    for token in set(re.findall(r"\w+", args.statement.lower())):
        for table in (LoggedTable(warehouse, token), warehouse.table(token)):
            if table.exists():
                table.expose(token)
    if args.views_of:
        JOBS[args.views_of].publish_views(warehouse)
    return spark.sql(args.statement)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    query = named_queries()[args.name]
    options = dict(args.option) | ({"output": args.warehouse} if args.warehouse else {})
    valid_options = inspect.getfullargspec(query).args[2:]
    if unknown_options := sorted(set(options) - set(valid_options)):
        raise SystemExit(
            f"{args.name} has no options {unknown_options}; it has {valid_options}"
        )
    return query(spark, args.data, **options)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _read_toml(path: str) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the named queries.")

    def add_command(
        name: str, run: Command, folders: Sequence[str], choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if choices:
            command.add_argument(
                "name", choices=choices, metavar="NAME", help="one of %(choices)s"
            )
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder instead",
        )
        return command

    def add_load_command(
        name: str, run: Command, choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        command = add_command(name, run, ["stage", "warehouse"], choices)
        command.add_argument(
            "--feeds",
            type=_read_toml,
            default={},
            metavar="FILE",
            help="how the staged files differ",
        )
        return command

    def add_table_command(name: str, run: Command) -> argparse.ArgumentParser:
        command = add_command(name, run, ["warehouse"])
        command.add_argument("table")
        return command

    add_command("list-stage", _list_stage, ["stage"])
    add_load_command("job", _run_job, list(JOBS))
    load = add_load_command("load", _load, list(FEEDS))
    load.add_argument(
        "--mode",
        choices=[mode.value for mode in LoadMode],
        default=LoadMode.NEW_FILES.value,
    )
    load.add_argument(
        "--on-error",
        choices=[policy.value for policy in OnError],
        default=OnError.SKIP_FILE.value,
    )

    add_load_command("stream-files", _stream_files, list(FEEDS))
    add_command("stream", _run_stream, ["inbox", "warehouse"], list(STREAMS))
    add_command("stream-tiers", _stream_tiers, ["sales", "customers", "warehouse"])
    for name, run in (("daily-load", _run_daily_load), ("catch-up", _backfill)):
        daily = add_command(name, run, ["inbox", "warehouse"])
        daily.add_argument(
            "--history",
            metavar="FOLDER",
            help="the Parquet files that the sales table starts as",
        )

    show = add_table_command("show", _show)
    show.add_argument(
        "--as-of", type=int, help="a batch of a logged table, or a version of any other"
    )
    new_rows = add_table_command("new-rows", _show_new_rows)
    new_rows.add_argument("--since", type=int, default=0, metavar="BATCH")
    new_rows.add_argument(
        "--key", default="sale_id", help="the column by which an update is recognised"
    )
    add_table_command("insert", _insert).add_argument(
        "values", nargs="+", metavar="COLUMN=VALUE"
    )
    add_table_command("delete", _delete).add_argument("condition")
    add_table_command("restore", _restore).add_argument("batch", type=int)
    clone = add_table_command("clone", _clone)
    clone.add_argument("clone")
    clone.add_argument(
        "--as-of", type=int, help="the batch after which to clone; by default the last"
    )
    clone.add_argument(
        "--replace",
        action="store_true",
        help="start an existing clone of that name afresh",
    )
    snapshot = add_table_command("snapshot", _snapshot)
    snapshot.add_argument(
        "--bucket-by",
        metavar="COLUMN",
        help="the key of later merges, which then do not shuffle it",
    )
    snapshot.add_argument(
        "--sort-by",
        metavar="COLUMN",
        help="the key of later merges, which then skip most files",
    )

    sql = add_command("sql", _run_sql, ["warehouse"])
    sql.add_argument("statement")
    jobs_with_views = [
        name for name, job in JOBS.items() if hasattr(job, "publish_views")
    ]
    sql.add_argument(
        "--views-of",
        choices=jobs_with_views,
        help="the job whose views the query reads",
    )
    query = add_command("query", _run_query, ["data"], list(named_queries()))
    query.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="a new folder in which to keep the tables that it stores",
    )
    query.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        help="a parameter, such as sale_id=7",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print the first rows of its result or save the full result as Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)
