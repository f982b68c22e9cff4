from pathlib import Path
from urllib.parse import urlparse

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import write_parquet
from tillhouse.schemas import BIGINT, layout
from tillhouse.sources.warehouse import (
    MissingWriteError,
    Table,
    TableExistsError,
    Warehouse,
)

ID_SCHEMA = layout(id=BIGINT)


@pytest.fixture
def numbers(spark, warehouse) -> Table:
    table = warehouse.table("numbers")
    table.create(spark.range(2))
    return table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replacing_table_from_itself_preserves_old_versions(spark, warehouse, numbers):
    numbers.append(spark.range(2, 3))
    numbers.replace(numbers.read().filter("id > 0"))
    reopened = Warehouse(spark, warehouse.url).table("numbers")
    assert [ids(reopened.read(version)) for version in (1, 2, None)] == [
        [0, 1],
        [0, 1, 2],
        [1, 2],
    ]


def test_table_is_readable_as_plain_parquet(spark, numbers):
    numbers.append(spark.range(2, 3))
    assert ids(spark.read.parquet(*numbers.paths())) == [0, 1, 2]


def test_create_raises_if_table_exists(spark, numbers):
    with pytest.raises(TableExistsError):
        numbers.create(spark.range(5))


def test_append_rejects_missing_columns(spark, numbers):
    with pytest.raises(AnalysisException):
        numbers.append(spark.range(2).toDF("other"))


def test_failed_write_leaves_tables_unchanged(spark, warehouse, numbers):
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "broken").isNull()
    )
    for write in (numbers.replace, numbers.append, warehouse.table("other").create):
        with pytest.raises(Exception, match="broken"):
            write(failing_df)
    for reader in (warehouse, Warehouse(spark, warehouse.url)):
        assert (reader.tables(), ids(reader.read("numbers"))) == (["numbers"], [0, 1])


def test_files_from_interrupted_commit_are_ignored(spark, numbers):
    write_parquet(
        Path(urlparse(numbers.folder.url).path)
        / "000002.added.monday.0"
        / "part-0.parquet",
        [(7,)],
        ID_SCHEMA,
    )
    assert (ids(numbers.read()), numbers.labels()) == ([0, 1], [])
    numbers.append(spark.range(7, 9), "monday")
    assert (ids(numbers.read()), numbers.version) == ([0, 1, 7, 8], 2)


def test_last_write_wins_for_same_label(spark, numbers):
    numbers.replace(spark.range(7, 8), "monday")
    numbers.append(spark.range(8, 9), "monday")
    assert (ids(numbers.read()), ids(numbers.written("monday")), numbers.labels()) == (
        [0, 1, 8],
        [8],
        ["monday"],
    )


def test_append_rejects_path_traversal_in_label(spark, numbers):
    with pytest.raises(ValueError, match="label"):
        numbers.append(spark.range(1), "../other")


def test_committed_write_is_immediately_visible_to_other_readers(spark, warehouse):
    reader = Warehouse(spark, warehouse.url)
    with pytest.raises(KeyError):
        reader.read("numbers")
    warehouse.table("numbers").create(spark.range(2))
    assert ids(reader.read("numbers")) == [0, 1]


def test_registered_external_files_are_not_copied_or_modified(
    spark, warehouse, tmp_path
):
    source_path = tmp_path / "source.parquet"
    numbers = warehouse.table("numbers").adopt(
        write_parquet(source_path, [(7,)], ID_SCHEMA)
    )
    assert list(tmp_path.rglob("*.parquet")) == [source_path]
    original_bytes = source_path.read_bytes()
    numbers.append(spark.range(1))
    assert ids(numbers.read()) == [0, 7]
    numbers.replace(spark.range(1))
    assert source_path.read_bytes() == original_bytes


def test_reading_version_with_missing_write_raises(spark, warehouse, tmp_path):
    numbers = warehouse.table("numbers")
    numbers.append(spark.range(1))
    numbers.append(spark.range(2))
    numbers.replace(spark.range(3))
    shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("000001.*"),
    )
    incomplete_table = Warehouse(spark, str(tmp_path / "copy")).table("numbers")
    assert incomplete_table.read().count() == 3
    with pytest.raises(MissingWriteError):
        incomplete_table.read(2)
