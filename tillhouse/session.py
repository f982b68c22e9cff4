"""Spark session setup and job utilities: shared scratch space and concurrent actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TemporaryFolder, escape_glob

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
# These settings do not affect results, so the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs have more stages than fit in Spark's default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, deferring to spark-submit for the master and resource settings unless specified."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for wide transformations."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. It is negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can reach.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create an empty scratch directory under the shared directory."""
    return TemporaryFolder(spark, get_shared_dir(spark), prefix)


def pin(
    rows: DataFrame,
    scratch: TemporaryFolder | None = None,
    options: dict[str, str] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read the result back.

    This truncates the lineage in a way that survives executor loss and gives Spark accurate size statistics,
    so downstream joins broadcast the data only if it is small. The files are kept for the lifetime of the
    application, or of ``scratch`` if given. ``options`` and ``partition_by`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = (
        f"{scratch.url}/{uuid.uuid4().hex}"
        if scratch
        else create_scratch_dir(spark, "pinned").url
    )
    rows.write.options(**options or {}).mode("append").parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that short ones do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
