"""Helpers that prepare the tables in a data directory as inputs for reports, jobs and streams."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.logged_table import LoggedTable
from tillhouse.operators.star import Star
from tillhouse.schemas import SALES
from tillhouse.session import create_scratch_dir
from tillhouse.sources.feeds import Feed
from tillhouse.sources.stage import write_lines_to_stage
from tillhouse.sources.tables import read_table, get_table_path, get_table_schema
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import read_parquet_stream


def read_star(spark: SparkSession, data_dir: str, sales_table: str) -> Star:
    """Read a sales fact table and its dimensions as a star schema."""
    return Star(
        read_table(spark, data_dir, sales_table), partial(read_table, spark, data_dir)
    )


def read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream directly from its source path."""
    return read_parquet_stream(
        spark, get_table_path(data_dir, table), get_table_schema(table)
    )


def open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Open the warehouse at ``output``, defaulting to an empty temporary one scoped to the Spark application."""
    return Warehouse(spark, output or create_scratch_dir(spark, "warehouse").url)


def init_sales_from_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> LoggedTable:
    """Create a writable sales table seeded from ``sales_history``."""
    return LoggedTable(open_warehouse(spark, output), "sales").create(
        SALES, [get_table_path(data_dir, "sales_history")]
    )


def init_sales_from_change_log(
    spark: SparkSession, data_dir: str, output: str | None
) -> LoggedTable:
    """Create a writable sales table with ``sales_changes`` as its initial change log."""
    return LoggedTable(open_warehouse(spark, output), "sales").continue_log(
        SALES, get_table_path(data_dir, "sales_changes")
    )


def read_uploads(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed]
) -> DataFrame:
    """Read the raw uploaded lines for the given feeds."""
    return read_table(spark, data_dir, "stage_lines").filter(
        F.col("folder").isin([feed.folder for feed in feeds])
    )


def create_stage(uploads_df: DataFrame) -> str:
    """Write ``uploads_df`` as files in a new staging directory and return its URL."""
    stage_url = create_scratch_dir(uploads_df.sparkSession, "stage").url
    write_lines_to_stage(uploads_df, stage_url)
    return stage_url
