"""Helpers for building small inputs and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.tables import TABLE_NAMES, get_table_path, get_table_schema
from tillhouse.sources.warehouse import Table


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def sale(
    sale_id,
    amount=10,
    customer=1,
    product=101,
    branch=1,
    quantity=1,
    day=date(2026, 7, 1),
) -> tuple:
    return sale_id, customer, product, branch, quantity, day, money(amount)


def arrival(arrival_id: int, offset_hours: float, row: tuple) -> tuple:
    """Build an arrival record for a sale, timestamped `offset_hours` after 2026-07-01 00:00."""
    return arrival_id, datetime(2026, 7, 1) + timedelta(hours=offset_hours), *row


def create_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows, schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet and return the directory path. Unspecified tables are written empty."""
    for name in TABLE_NAMES:
        write_parquet(
            Path(get_table_path(str(data_dir), name)),
            rows_by_table.get(name, []),
            get_table_schema(name),
        )
    return str(data_dir)


def upload(
    stage_dir: Path, feed, file_name: str, *records: str, header: str = "header"
) -> None:
    feed_dir = stage_dir / feed.folder
    feed_dir.mkdir(parents=True, exist_ok=True)
    (feed_dir / file_name).write_bytes(
        "".join(f"{line}\r\n" for line in (header, *records)).encode()
    )


def csv_line(row: tuple) -> str:
    return ",".join("" if value is None else str(value) for value in row)


def bag(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def reference_merge(target: list[tuple], arrivals: list[tuple]) -> list[tuple]:
    """Return the target rows after upserting each arrival by sale ID, in arrival order."""
    rows = list(target)
    for _, _, *source_row in sorted(arrivals, key=lambda row: (row[1], row[0])):
        if source_row[0] is not None and any(row[0] == source_row[0] for row in rows):
            rows = [
                tuple(source_row) if row[0] == source_row[0] else row for row in rows
            ]
        else:
            rows.append(tuple(source_row))
    return rows


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_matches_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the query's, as does the first sort key's order for a final ORDER BY."""
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert bag(table_to_rows(result)) == bag(table_to_rows(expected))
    if order_by := re.search(r"ORDER BY (\w+)(?:[^()]|\([^()]*\))*$", sql):
        assert result[order_by[1]].to_pylist() == expected[order_by[1]].to_pylist()


@contextmanager
def stopping_after_write_to(table_name: str, writes: int = 1):
    """Inject a failure right after `writes` completed writes to the table and assert that the block raises."""
    original_write = Table._write
    completed_writes = []

    def write_then_fail(table, *args):
        result = original_write(table, *args)
        if table.folder.url.endswith(f"/{table_name}"):
            completed_writes.append(result)
            if len(completed_writes) == writes:
                raise OSError("stopped")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        yield


def rows_read(spark, action) -> int:
    """Return the number of records Spark tasks read from files while running `action`."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_shuffled_rows(spark, action) -> int:
    """Return the number of shuffle records Spark tasks write while running `action`."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark, action) -> list:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_stage_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(range(jvm_context.dagScheduler().nextStageId()))

    previous_ids = get_stage_ids()
    action()
    # In a long session Spark evicts stages from the status store: skipped ones (no input) first, then the oldest.
    retained_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, get_stage_ids() - previous_ids
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_ids
    ]


@contextmanager
def session_settings(spark, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
