"""Shared streaming utilities: file sources and exactly-once micro-batch writes to the warehouse.

These jobs accept arbitrarily late data, so a watermark cannot bound the state store. State is kept in warehouse
tables instead, where it is columnar, queryable and partially aggregated before the shuffle.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.literals import empty_df
from tillhouse.sources.files import GLOB_CHARACTERS, Folder, escape_glob
from tillhouse.sources.warehouse import NoSuchTableError, Warehouse

# Split a large backlog into micro-batches of this size so that a failure replays only one of them.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file once, regardless of its age."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def has_glob_file_names(folder: Folder) -> bool:
    """Return whether any file name in the folder contains a glob character such as ``[`` or ``*``.

    For each such name in a micro-batch, Spark 4.1 rereads all the other files in that batch.
    """
    return bool(folder.glob(f"*[{escape_glob(GLOB_CHARACTERS)}]*"))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming Parquet files, as a stream."""
    if has_glob_file_names(Folder(spark, path)):
        files_per_batch = 1
    parent, separator, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    # Spark streams from a folder or glob but not a single file, so use a glob that matches the name in either case.
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


class StreamJob(ABC):
    """Base class for jobs that write a stream to warehouse tables and checkpoint it in the same warehouse.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are labelled with that ID,
    so committed writes are not repeated. The checkpoint and tables must therefore stay in sync: to start over,
    use a new warehouse.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def take(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent for a given ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def run(self, stream: DataFrame) -> Self:
        """Process all available data, then stop. Suitable for scheduled runs."""
        self.start(stream, availableNow=True).awaitTermination()
        try:
            self.result()
        except NoSuchTableError:
            # No data has arrived yet. Write an empty batch so that the table exists for readers.
            self.take(
                empty_df(self.warehouse.spark, stream.schema), f"{self.name}-empty"
            )
        return self

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job in the background with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = stream.writeStream.foreachBatch(
            lambda batch, batch_id: self.take(batch, f"{self.name}-{batch_id}")
        )
        writer = writer.option(
            "checkpointLocation", f"{self.warehouse.url}/_checkpoints/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()
