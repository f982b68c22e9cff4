from datetime import datetime, time, timedelta
from itertools import count

import pytest

from tests import awkward
from tests.support import (
    arrival,
    bag,
    create_df,
    reference_merge,
    rows_read,
    sale,
    stopping_after_write_to,
    write_parquet,
)
from tillhouse.jobs import daily_load
from tillhouse.jobs.runs import utc_now
from tillhouse.operators import logged_table
from tillhouse.operators.arrivals import ArrivalLedger
from tillhouse.plans.jobs import daily_load_history
from tillhouse.schemas import ARRIVALS, SALE_COLUMNS, SALES
from tillhouse.streaming.job import read_parquet_stream
from tillhouse.streaming.sales import DailySalesLoad

HISTORY = [sale(1), sale(2)]
INCOMING_SALES = [
    arrival(1, 0.5, sale(1, 11)),
    arrival(2, 1, sale(3)),
    arrival(3, 2, sale(None)),
    arrival(4, 30, sale(3, 33)),
    arrival(5, 31, sale(2)),
]


@pytest.fixture
def sales(warehouse, tmp_path):
    return daily_load.open_sales(
        warehouse, write_parquet(tmp_path / "history.parquet", HISTORY, SALES)
    )


def collect_run_states(history_df) -> list[tuple]:
    return [(run.scheduled_time.day, run.state) for run in history_df.collect()]


def test_run_history_matches_reference_daily_counts(spark, awkward_dir):
    tables = awkward.tables()
    sale_ids_by_run: dict[datetime, list] = {}
    for _, arrived_at, sale_id, *_ in tables["new_sales"]:
        run_at = datetime.combine(arrived_at.date(), time(1))
        sale_ids_by_run.setdefault(
            run_at if run_at > arrived_at else run_at + timedelta(days=1), []
        ).append(sale_id)
    existing_ids = {row[0] for row in tables["sales_history"]}
    expected = []
    for run_at, sale_ids in sorted(sale_ids_by_run.items()):
        distinct_ids = set(sale_ids) - {None}
        counts = (
            len(sale_ids),
            len(distinct_ids & existing_ids),
            len(distinct_ids - existing_ids) + sale_ids.count(None),
        )
        expected.insert(
            0, ("DAILY_SALES_LOAD_TASK", "SUCCEEDED", run_at, None, *counts)
        )
        existing_ids |= distinct_ids

    started_at = utc_now()
    history_df = daily_load_history(spark, awkward_dir)
    assert history_df.drop("completed_time").collect() == expected
    assert all(
        started_at <= run.completed_time <= utc_now() for run in history_df.collect()
    )


@pytest.mark.parametrize(("step", "merged"), [("merge_arrivals", 1), ("record_run", 3)])
def test_failed_run_is_recorded_and_retried_first(
    spark, sales, any_size, monkeypatch, step, merged
):
    arrivals_df = create_df(spark, INCOMING_SALES, ARRIVALS)
    original_step = getattr(daily_load, step)
    call_counter = count(1)

    def fail_on_second_call(*args, **kwargs):
        if next(call_counter) == 2:
            raise OSError("disk full")
        return original_step(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(daily_load, step, fail_on_second_call)
        daily_load.catch_up(sales, arrivals_df)
    assert (
        daily_load.run_history(sales.warehouse).first().error_message
        == "OSError: disk full"
    )
    assert bag(sales.read().select(*SALE_COLUMNS)) == bag(
        reference_merge(HISTORY, INCOMING_SALES[:merged])
    )

    history_df = daily_load.catch_up(sales, arrivals_df)
    assert collect_run_states(history_df) == [
        (3, "SUCCEEDED"),
        (2, "SUCCEEDED"),
        (2, "FAILED"),
        (1, "SUCCEEDED"),
    ]
    assert bag(sales.read().select(*SALE_COLUMNS)) == bag(
        reference_merge(HISTORY, INCOMING_SALES)
    )
    assert [run[-3:] for run in history_df.filter("state = 'SUCCEEDED'").collect()] == [
        (2, 2, 0),
        (2, 0, 2),
        (1, 1, 0),
    ]

    assert daily_load.catch_up(sales, arrivals_df).collect() == history_df.collect()
    assert sales.batch_no == 3


def test_catch_up_defers_run_with_incomplete_interval(spark, sales):
    history_df = daily_load.catch_up(
        sales,
        create_df(spark, INCOMING_SALES, ARRIVALS),
        until=datetime(2026, 7, 2, 0, 59),
    )
    assert collect_run_states(history_df) == [(1, "SUCCEEDED")]


def test_multi_day_catch_up_matches_sequential_merges(
    spark, awkward_dir, warehouse, as_if_large
):
    daily_load_history(spark, awkward_dir, warehouse.url)
    tables = awkward.tables()
    expected = reference_merge(tables["sales_history"], tables["new_sales"])
    assert bag(daily_load.open_sales(warehouse).read()) == bag(expected)


@pytest.mark.parametrize("stream_first", [True, False])
def test_arrivals_are_merged_exactly_once_across_stream_and_catch_up(
    spark, sales, tmp_path, stream_first
):
    def run_stream(arrivals):
        write_parquet(
            tmp_path / "inbox" / f"{len(arrivals)}.parquet", arrivals, ARRIVALS
        )
        DailySalesLoad(sales.warehouse).run(
            read_parquet_stream(spark, str(tmp_path / "inbox"), ARRIVALS)
        )

    def run_catch_up(arrivals):
        daily_load.catch_up(sales, create_df(spark, arrivals, ARRIVALS))

    run_first, run_second = (
        (run_stream, run_catch_up) if stream_first else (run_catch_up, run_stream)
    )
    with stopping_after_write_to("sales_arrivals"):
        run_first(INCOMING_SALES[2:4])
    run_second(INCOMING_SALES)
    assert bag(sales.read()) == bag(reference_merge(HISTORY, INCOMING_SALES))
    assert bag(sales.warehouse.read("sales_arrivals").select(ARRIVALS.names)) == bag(
        INCOMING_SALES
    )


def test_unchanged_resend_logs_no_changes_and_supersedes_older_arrival(spark, sales):
    ledger = ArrivalLedger(sales)
    assert ledger.merge(
        create_df(spark, [arrival(2, 5, sale(1))], ARRIVALS), "resend"
    ).changes.isEmpty()
    assert ledger.merge(
        create_df(spark, [arrival(1, 4, sale(1, 99))], ARRIVALS), "straggler"
    ).changes.isEmpty()


@pytest.fixture
def many_files(warehouse, tmp_path):
    """Return a sales table with 10,000 rows across ten Parquet files."""
    for part in range(10):
        write_parquet(
            tmp_path / "many" / f"{part}.parquet",
            [sale(1000 * part + n) for n in range(1000)],
            SALES,
        )
    return daily_load.open_sales(warehouse, str(tmp_path / "many"))


def test_small_run_skips_most_files_and_catch_up_runs_share_one_scan(spark, many_files):
    small_batch_df = create_df(
        spark, [arrival(1, 0, sale(5, 11)), arrival(2, 0, sale(20_000))], ARRIVALS
    )
    assert (
        1000
        <= rows_read(
            spark, lambda: ArrivalLedger(many_files).merge(small_batch_df, "few")
        )
        < 1100
    )

    multi_day_df = create_df(
        spark,
        [arrival(10 + n, 24 * (n % 4), sale(1000 * n, 12)) for n in range(10)],
        ARRIVALS,
    )
    assert (
        10_000
        <= rows_read(spark, lambda: daily_load.catch_up(many_files, multi_day_df))
        < 11_000
    )


def test_rows_read_stay_bounded_across_runs(spark, many_files, monkeypatch):
    monkeypatch.setattr(logged_table, "BATCHES_BETWEEN_SNAPSHOTS", 2)

    def measure_merge_reads(day: int) -> int:
        df = create_df(
            spark,
            [arrival(day * 10**6 + n, day, sale(n, day)) for n in range(0, 10_000, 3)],
            ARRIVALS,
        )
        return rows_read(
            spark, lambda: ArrivalLedger(many_files).merge(df, f"day-{day}")
        )

    rows_read_per_run = [measure_merge_reads(day) for day in range(1, 6)]
    assert rows_read_per_run[4] < 1.1 * rows_read_per_run[0]
