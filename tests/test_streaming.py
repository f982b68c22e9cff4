"""Test that streaming jobs match batch results regardless of micro-batch boundaries, input order and restarts."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests import awkward
from tests.support import (
    assert_matches_sql,
    bag,
    csv_line,
    sale,
    stopping_after_write_to,
    upload,
    write_parquet,
)
from tillhouse.jobs.daily_load import run_history
from tillhouse.plans import streams
from tillhouse.schemas import ARRIVALS, SALES_CHANGES
from tillhouse.sources.feeds import NEW_SALES
from tillhouse.sources.loader import load_feed
from tillhouse.sources.tables import read_table, get_table_path, get_table_schema
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.changes import BranchRevenue, SalesReplica
from tillhouse.streaming.files import FileLoad
from tillhouse.streaming.intake import HourlyArrivals
from tillhouse.streaming.job import read_parquet_stream
from tillhouse.streaming.orders import HourlyOrders
from tillhouse.streaming.sales import ArrivalValidator, DailyRevenue, DailySalesLoad
from tillhouse.streaming.tiers import TierRevenue


@pytest.mark.parametrize(
    ("name", "table", "written", "sql"),
    [
        ("daily load", "new_sales", ["sales_changes"], streams.DAILY_SALES_LOAD_SQL),
        (
            "arrival checks",
            "new_sales",
            ["arrival_findings"],
            streams.STREAM_ARRIVAL_CHECKS_SQL,
        ),
        (
            "daily revenue",
            "new_sales",
            ["latest_arrivals_changes", "daily_revenue"],
            streams.STREAM_DAILY_REVENUE_SQL,
        ),
        (
            "hourly intake",
            "new_sales",
            ["hourly_intake"],
            streams.STREAM_HOURLY_INTAKE_SQL,
        ),
        (
            "replica",
            "sales_changes",
            ["sales_replica"],
            streams.STREAM_SALES_REPLICA_SQL,
        ),
        (
            "branch revenue",
            "sales_changes",
            ["branch_totals"],
            streams.STREAM_BRANCH_REVENUE_SQL,
        ),
        (
            "hourly orders",
            "food_orders",
            ["counted_orders", "hourly_orders"],
            streams.STREAM_HOURLY_ORDERS_SQL,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) and len(value) < 20 else "",
)
def test_out_of_order_stream_with_restarts_matches_batch(
    spark, awkward_dir, tmp_path, name, table, written, sql
):
    def read_dimension(dimension):
        return read_table(spark, awkward_dir, dimension)

    def create_job():
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        return {
            "daily load": lambda: DailySalesLoad(
                warehouse, get_table_path(awkward_dir, "sales_history")
            ),
            "arrival checks": lambda: ArrivalValidator(warehouse, read_dimension),
            "daily revenue": lambda: DailyRevenue(warehouse),
            "hourly intake": lambda: HourlyArrivals(warehouse),
            "replica": lambda: SalesReplica(warehouse),
            "branch revenue": lambda: BranchRevenue(
                warehouse, read_dimension("dim_branch")
            ),
            "hourly orders": lambda: HourlyOrders(warehouse),
        }[name]()

    rows = awkward.tables()[table]
    schema = get_table_schema(table)
    input_dir = tmp_path / "inbox"
    random.Random(3).shuffle(rows)
    for part in (0, 1):
        write_parquet(input_dir / f"{part}.parquet", rows[part::3], schema)
    stream = read_parquet_stream(spark, str(input_dir), schema, files_per_batch=1)

    # Fail the first micro-batch after each of its writes in turn, so Spark replays it on every restart.
    for table_name in written:
        with stopping_after_write_to(table_name):
            create_job().run(stream)
    create_job().run(stream)
    write_parquet(input_dir / "2.parquet", rows[2::3], schema)
    create_job().run(stream)
    job = create_job().run(stream)

    assert_matches_sql(job.result().toArrow(), awkward_dir, sql)
    if name == "daily load":
        runs = run_history(job.warehouse).collect()
        assert [run.state for run in runs] == ["SUCCEEDED"] * 3 + ["FAILED"]
        assert [run.rows_read for run in runs] == [
            0,
            len(rows[2::3]),
            len(rows[1::3]) + len(rows[::3]),
            0,
        ]
        assert "stopped" in runs[-1].error_message


def test_hourly_window_closes_but_still_counts_late_arrivals(
    spark, warehouse, tmp_path
):
    # The windows span the DST transition where the session time zone skips from 02:00 to 03:00.
    midnight = datetime(2026, 3, 8)

    def ingest(file_name: str, *hours: float):
        rows = [
            (n, midnight + timedelta(hours=hour), *sale(n, day=date(2026, 3, 7 + n)))
            for n, hour in enumerate(hours)
        ]
        write_parquet(tmp_path / "inbox" / file_name, rows, ARRIVALS)
        job = HourlyArrivals(Warehouse(spark, warehouse.url), grace_hours=1)
        return bag(
            job.run(
                read_parquet_stream(spark, str(tmp_path / "inbox"), ARRIVALS)
            ).result()
        )

    hour_2, hour_3, hour_4 = (midnight + timedelta(hours=hour) for hour in (2, 3, 4))
    assert ingest("a", 2, 3.9) == bag(
        [(hour_2, 1, 1, 1, 10, False), (hour_3, 1, 1, 0, 10, False)]
    )
    assert (hour_2, 1, 1, 1, 10, True) in ingest("b", 4)
    assert ingest("c", 2.9) == bag(
        [
            (hour_2, 1, 2, 2, 20, True),
            (hour_3, 1, 1, 0, 10, False),
            (hour_4, 1, 1, 1, 10, False),
        ]
    )


def test_tier_revenue_is_independent_of_stream_interleaving(
    spark, awkward_dir, tmp_path
):
    tables = {
        name: awkward.tables()[name] for name in ("sales_changes", "customer_changes")
    }

    def ingest(**parts: int):
        for name, part in parts.items():
            write_parquet(
                tmp_path / name / f"{part}.parquet",
                tables[name][part::2],
                get_table_schema(name),
            )
        events = TierRevenue.events(
            *[
                read_parquet_stream(spark, tmp_path / name, get_table_schema(name))
                for name in tables
            ]
        )
        return (
            TierRevenue(Warehouse(spark, str(tmp_path / "warehouse")))
            .run(events)
            .result()
        )

    with stopping_after_write_to("customer_standings_changes"):
        ingest(sales_changes=1, customer_changes=1)
    with stopping_after_write_to("tier_revenue", writes=2):
        ingest(sales_changes=0)
    assert_matches_sql(
        ingest(customer_changes=0).toArrow(),
        awkward_dir,
        streams.STREAM_TIER_REVENUE_SQL,
    )


def test_file_stream_loads_exactly_once_and_quarantines_malformed_records(
    spark, warehouse, tmp_path
):
    stream = FileLoad(warehouse, str(tmp_path), NEW_SALES).lines(files_per_batch=1)
    assert FileLoad(warehouse, str(tmp_path), NEW_SALES).run(stream).result().isEmpty()

    # The unclosed quote deliberately makes the first record malformed.
    upload(tmp_path, NEW_SALES, "a.csv", '2,"1', csv_line(sale(1)))
    for table_name in ("sales_staging", "sales_staging_files"):
        with stopping_after_write_to(table_name):
            FileLoad(warehouse, str(tmp_path), NEW_SALES).run(stream)
    upload(tmp_path, NEW_SALES, "b.csv", csv_line(sale(1)))
    loaded = (
        FileLoad(Warehouse(spark, warehouse.url), str(tmp_path), NEW_SALES)
        .run(stream)
        .result()
    )

    assert bag(loaded.drop("line_no")) == bag(
        [("a.csv", *sale(1)), ("b.csv", *sale(1))]
    )
    assert bag(warehouse.read("sales_staging_rejects").drop("load_no")) == bag(
        [("a.csv", 2, "malformed", '2,"1')]
    )


def test_streaming_and_batch_loads_skip_each_others_files(spark, warehouse, tmp_path):
    upload(tmp_path, NEW_SALES, "a.csv", csv_line(sale(1)))
    load_feed(warehouse, str(tmp_path), NEW_SALES)
    upload(tmp_path, NEW_SALES, "b.csv", csv_line(sale(2)))
    streaming_job = FileLoad(warehouse, str(tmp_path), NEW_SALES)
    streaming_job.run(streaming_job.lines())
    load_feed(warehouse, str(tmp_path), NEW_SALES)
    assert bag(warehouse.read("sales_staging").select("sale_id")) == bag([(1,), (2,)])


def test_glob_characters_in_file_name_do_not_cause_duplicate_reads(
    spark, warehouse, tmp_path
):
    for index, name in enumerate(["plain", "resent [1]"]):
        write_parquet(
            tmp_path / "inbox" / name,
            [(index, 1, "INSERT", False, *sale(index))],
            SALES_CHANGES,
        )
    replica = SalesReplica(warehouse).run(
        read_parquet_stream(spark, str(tmp_path / "inbox"), SALES_CHANGES)
    )
    assert bag(replica.result()) == bag([sale(0), sale(1)])


def test_job_stays_active_with_processing_time_trigger(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    replica = SalesReplica(warehouse)
    write_parquet(
        input_dir / "0.parquet", [(1, 1, "INSERT", False, *sale(1))], SALES_CHANGES
    )
    query = replica.start(
        read_parquet_stream(spark, str(input_dir), SALES_CHANGES),
        processingTime="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert query.isActive and bag(replica.result()) == bag([sale(1)])
    finally:
        query.stop()
