"""Load a feed's CSV files as they are uploaded."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillhouse.sources.csv import add_split_metadata, read_lines
from tillhouse.sources.feeds import Feed
from tillhouse.sources.files import Folder
from tillhouse.sources.loader import load_micro_batch
from tillhouse.sources.stage import get_relative_path, build_uploads_glob
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import (
    StreamJob,
    create_file_stream_reader,
    has_glob_file_names,
)


class FileLoad(StreamJob):
    """Append valid records from a feed's uploads to its table, and bad records to its rejects table."""

    def __init__(self, warehouse: Warehouse, stage: str, feed: Feed):
        super().__init__(warehouse)
        self.name, self._feed = f"load_{feed.table}", feed
        self._uploads = Folder(warehouse.spark, f"{stage}/{feed.folder}")

    def lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Return this job's input stream, creating the feed's folder if it does not exist."""
        self._uploads.make()
        return add_split_metadata(
            create_file_stream_reader(self.warehouse.spark, files_per_batch).text(
                build_uploads_glob(self._uploads)
            )
        )

    def take(self, batch: DataFrame, label: str) -> None:
        if has_glob_file_names(self._uploads):
            # User-chosen names with glob characters can arrive at any time, so check every batch. Collects one row per file.
            stored_names = batch.select("stored_name").distinct().collect()
            paths = [
                f"{self._uploads.url}/{get_relative_path(unquote(name))}"
                for (name,) in stored_names
            ]
            batch = read_lines(self.warehouse.spark, paths)
        load_micro_batch(self.warehouse, self._feed, batch, label)

    def result(self) -> DataFrame:
        return self.warehouse.read(self._feed.table)
