"""Tests for loading staged files into tables. The bad records are synthetic test data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import DateType

from tests.support import (
    bag,
    create_df,
    session_settings,
    stopping_after_write_to,
    upload,
)
from tillhouse.schemas import BIGINT, STAGE_LINES, layout
from tillhouse.sources.feeds import Feed
from tillhouse.sources.loader import BadRecordsError, LoadMode, OnError, load_feed
from tillhouse.sources.stage import write_lines_to_stage
from tillhouse.sources.warehouse import TableExistsError, Warehouse

FEED = Feed("counts", "counts", layout(id=BIGINT, amount=BIGINT))


@pytest.fixture
def stage(tmp_path):
    upload(tmp_path / "stage", FEED, "good.csv", "1,10", "", "2,")
    upload(tmp_path / "stage", FEED, "bad.csv", "3,30", "", "4,many", "5")
    return tmp_path / "stage"


def collect_file_statuses(load_result) -> dict[str, str]:
    return dict(load_result.files.select("file_name", "status").collect())


def test_bad_record_rejects_entire_file(warehouse, stage):
    result = load_feed(warehouse, str(stage), FEED)
    assert bag(warehouse.read("counts")) == bag([(1, 10), (2, None)])
    assert bag(result.files) == bag(
        [("good.csv", "LOADED", 2, 2, 0, None), ("bad.csv", "LOAD_FAILED", 3, 0, 2, 4)]
    )


def test_on_error_continue_rejects_only_bad_records(warehouse, stage):
    result = load_feed(warehouse, str(stage), FEED, on_error=OnError.CONTINUE)
    assert bag(result.rows) == bag([(1, 10), (2, None), (3, 30)])
    assert collect_file_statuses(result) == {
        "good.csv": "LOADED",
        "bad.csv": "PARTIALLY_LOADED",
    }
    expected_rejects = [
        (1, "bad.csv", 4, "amount", "4,many"),
        (1, "bad.csv", 5, "malformed", "5"),
    ]
    assert bag(warehouse.read("counts_rejects")) == bag(expected_rejects)

    rerun_result = load_feed(warehouse, str(stage), FEED, on_error=OnError.CONTINUE)
    assert set(collect_file_statuses(rerun_result).values()) == {"SKIPPED"}
    assert warehouse.read("counts").count() == 3


def test_on_error_abort_reports_first_error_and_writes_nothing(warehouse, stage):
    with pytest.raises(
        BadRecordsError, match=r"counts/bad\.csv has a bad record in line 4"
    ):
        load_feed(warehouse, str(stage), FEED, on_error=OnError.ABORT)
    assert warehouse.tables() == []


def test_restart_skips_loaded_files_and_retries_failed_files(spark, warehouse, stage):
    load_feed(warehouse, str(stage), FEED)
    upload(stage, FEED, "bad.csv", "3,30")
    upload(stage, FEED, "resent [1] *.csv", "1,10")
    result = load_feed(Warehouse(spark, warehouse.url), str(stage), FEED)
    assert collect_file_statuses(result) == {
        "good.csv": "SKIPPED",
        "bad.csv": "LOADED",
        "resent [1] *.csv": "LOADED",
    }
    assert bag(warehouse.read("counts")) == bag([(1, 10), (2, None), (3, 30), (1, 10)])


@pytest.mark.parametrize("last_written", ["counts", "counts_rejects", "counts_files"])
def test_files_load_exactly_once_after_crash(spark, warehouse, stage, last_written):
    with stopping_after_write_to(last_written):
        load_feed(warehouse, str(stage), FEED, on_error=OnError.CONTINUE)
    upload(stage, FEED, "later.csv", "6,60")
    load_feed(
        Warehouse(spark, warehouse.url), str(stage), FEED, on_error=OnError.CONTINUE
    )
    assert bag(warehouse.read("counts")) == bag([(1, 10), (2, None), (3, 30), (6, 60)])
    assert warehouse.read("counts_rejects").count() == 2


def test_multipart_upload_loads_as_single_file(spark, warehouse, tmp_path):
    lines = [
        ("counts", name, n, f"{n},1")
        for name in ("good.csv", "bad.csv")
        for n in range(1, 25)
    ]
    write_lines_to_stage(
        create_df(spark, [*lines, ("counts", "bad.csv", 25, "x")], STAGE_LINES),
        str(tmp_path),
        lines_per_part=10,
    )
    assert len(list((tmp_path / "counts").glob("~good.csv~parts/~good.csv~*"))) == 3

    result = load_feed(warehouse, str(tmp_path), FEED)
    assert bag(result.files) == bag(
        [
            ("good.csv", "LOADED", 23, 23, 0, None),
            ("bad.csv", "LOAD_FAILED", 24, 0, 1, 25),
        ]
    )
    rerun_status_df = load_feed(warehouse, str(tmp_path), FEED).files.select(
        "file_name", "status"
    )
    assert bag(rerun_status_df) == bag(
        [("good.csv", "SKIPPED"), ("bad.csv", "LOAD_FAILED")]
    )
    assert bag(warehouse.read("counts")) == bag((n, 1) for n in range(2, 25))


def test_force_appends_duplicates_replace_overwrites_and_create_fails_if_exists(
    warehouse, stage
):
    load_feed(warehouse, str(stage), FEED, LoadMode.CREATE)
    load_feed(warehouse, str(stage), FEED, LoadMode.FORCE)
    with pytest.raises(TableExistsError):
        load_feed(warehouse, str(stage), FEED, LoadMode.CREATE)
    assert bag(warehouse.read("counts")) == bag([(1, 10), (2, None)] * 2)
    load_feed(warehouse, str(stage), FEED, LoadMode.REPLACE)
    assert bag(warehouse.read("counts")) == bag([(1, 10), (2, None)])


def test_line_numbers_are_correct_across_input_splits(spark, warehouse, tmp_path):
    bad_line_numbers = {1500, 2999}
    upload(
        tmp_path,
        FEED,
        "long.csv",
        *[f"{n},oops" if n in bad_line_numbers else f"{n},1" for n in range(2, 3000)],
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        result = load_feed(warehouse, str(tmp_path), FEED, on_error=OnError.CONTINUE)
    assert bag(result.files) == bag(
        [("long.csv", "PARTIALLY_LOADED", 2998, 2996, 2, 1500)]
    )
    assert {
        row.line_no for row in warehouse.read("counts_rejects").collect()
    } == bad_line_numbers
    assert {row.id for row in result.rows.collect()} == set(
        range(2, 3000)
    ) - bad_line_numbers


def test_loads_min_and_max_sentinel_dates(warehouse, tmp_path):
    feed = Feed("days", "days", layout(id=BIGINT, day=DateType()))
    upload(tmp_path, feed, "a.csv", "1,0001-01-01", "2,9999-12-31")
    assert bag(load_feed(warehouse, str(tmp_path), feed).rows) == bag(
        [(1, date.min), (2, date.max)]
    )


def test_load_cleans_up_checkpoint_dir_and_preserves_staged_files(
    spark, warehouse, stage
):
    def list_files():
        return {
            *Path(spark.conf.get("spark.checkpoint.dir")).iterdir(),
            *stage.rglob("*"),
        }

    files_before = list_files()
    assert load_feed(warehouse, str(stage), FEED).rows.count() == 2
    assert load_feed(warehouse, str(stage), FEED).rows.count() == 0
    assert list_files() == files_before


def test_empty_feed_is_allowed_but_missing_stage_raises(warehouse, tmp_path):
    assert load_feed(warehouse, str(tmp_path), FEED).rows.count() == 0
    with pytest.raises(FileNotFoundError):
        load_feed(warehouse, str(tmp_path / "mistyped"), FEED, LoadMode.REPLACE)
