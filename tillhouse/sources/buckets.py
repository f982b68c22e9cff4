"""Parquet directories bucketed by a key, to avoid a shuffle in joins and aggregations on that key.

Spark stores bucketing metadata only in its catalog, so the directory is registered as an external table just long
enough to write it or plan a read. Dropping the external table leaves its files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import sql_string
from tillhouse.session import get_parallelism
from tillhouse.sources.files import Folder

_BUCKET_SPEC_FILE = "_BUCKETS"
# Unless this option is false, Spark treats the table location as a glob pattern and misses paths like "sales [1]".
_GLOB_PATHS = "__globPaths__"


def write_bucketed(rows: DataFrame, path: str, key: str, **options: object) -> None:
    """Write a new bucketed directory with one sorted file per parallel task. The key must not be skewed."""
    spark = rows.sparkSession
    num_buckets = get_parallelism(spark)
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temporary_catalog_table(spark) as table_name:
        writer.option(_GLOB_PATHS, False).saveAsTable(
            table_name, "parquet", path=path, **options
        )
    Folder(spark, path).create_text(_BUCKET_SPEC_FILE, f"{num_buckets} {key}")


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_bucketed` has finished writing to ``path``."""
    return Folder(spark, path).exists(_BUCKET_SPEC_FILE)


def read_bucketed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a bucketed directory, making its bucket spec available to the query planner."""
    num_buckets, key = Folder(spark, path).read_text(_BUCKET_SPEC_FILE).split(" ", 1)
    bucket_clause = (
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {int(num_buckets)} BUCKETS"
    )
    location_clause = f"OPTIONS ('{_GLOB_PATHS}' = 'false') LOCATION {sql_string(path)}"
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} {location_clause}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
