"""A warehouse of versioned Parquet tables backed by immutable files.

Each write goes to a new numbered subfolder of its table and is committed once Spark writes its ``_SUCCESS`` marker.
A table consists of its latest *full* write plus any later *added* writes. As a result, failed writes are harmless,
a job can replace a table it is reading, and earlier versions stay readable. A table supports one writer at a time.

Jobs make their writes idempotent by giving them a *label*. A retry either skips a write whose label is already
committed, or repeats it and supersedes the earlier attempt.
"""

import logging
import re
import time
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.literals import cast_to_schema
from tillhouse.sources.buckets import is_bucketed, read_bucketed, write_bucketed
from tillhouse.sources.files import Folder, escape_glob

_FULL, _ADDED = "full", "added"
_ADOPTED = "_ADOPTED"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
_COMMITTED_WRITE_PATTERN = re.compile(
    rf"((\d+)\.({_FULL}|{_ADDED})\.([\w-]*)\.\w+)/_SUCCESS"
)

_log = logging.getLogger(__name__)
# Temp views per session: view name -> (table URL, function that builds the view's DataFrame).
_registered_views: WeakKeyDictionary[
    SparkSession, dict[str, tuple[str, Callable[[], DataFrame]]]
] = WeakKeyDictionary()


class TableExistsError(ValueError):
    """Raised when creating a table that already exists."""


class NoSuchTableError(KeyError):
    """Raised when reading a table or write that does not exist."""


class MissingWriteError(OSError):
    """Raised when one of a table's required data folders has been deleted."""


class _Write(NamedTuple):
    version: int
    kind: str
    label: str
    path: str


class Table:
    """A versioned Parquet table, which exists once its first write is committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._spark = spark
        self._finished: list[_Write] = []
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        return bool(self._writes())

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return max((write.version for write in self._writes()), default=0)

    def labels(self) -> list[str]:
        """Return the non-empty labels of committed writes, oldest first."""
        return [write.label for write in self._writes() if write.label]

    def version_of(self, label: str) -> int:
        """Return the version created by the write with this label."""
        return next(write.version for write in self._writes() if write.label == label)

    def paths(self, version: int | None = None) -> list[str]:
        """Return the data folders of the current or given version. Any Parquet reader can read them."""
        writes = [
            write
            for write in self._writes()
            if version is None or write.version <= version
        ]
        base_version = max(
            (write.version for write in writes if write.kind == _FULL), default=1
        )
        return self.paths_added(base_version - 1, writes[-1].version) if writes else []

    def paths_added(self, after: int, up_to: int) -> list[str]:
        """Return the data folders for versions in ``(after, up_to]``, raising if any is missing."""
        writes = self._writes()
        if missing_versions := sorted(
            set(range(max(after, 0) + 1, up_to + 1))
            - {write.version for write in self._finished}
        ):
            raise MissingWriteError(
                f"The writes {missing_versions} to {self.folder.url} are needed but have been removed"
            )
        return [write.path for write in writes if after < write.version <= up_to]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or time travel to an earlier ``version``."""
        return self._scan(self.paths(version))

    def written(self, label: str) -> DataFrame:
        """Read the rows of the write with this label."""
        return self._scan(
            [write.path for write in self._writes() if write.label == label]
        )

    def create(self, rows: DataFrame) -> DataFrame:
        """Create the table from ``rows`` and return them as stored. Raise if the table already exists."""
        self.require_unused()
        return self.replace(rows)

    def adopt(self, path: str) -> "Table":
        """Initialize the table from external Parquet files, which are read in place and never modified."""
        self.require_unused()
        self.folder.create_text(_ADOPTED, Folder(self._spark, path).url)
        return self

    def replace(
        self, rows: DataFrame, label: str = "", bucket_by: str | None = None
    ) -> DataFrame:
        """Create or replace the table with ``rows`` and return them as stored."""
        return self._write(rows, _FULL, label, bucket_by)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows``, creating the table if needed, and return the appended rows as stored."""
        if paths := self.paths():
            rows = cast_to_schema(rows, self._schema_of(paths[0]))
        return self._write(rows, _ADDED, label)

    def require_unused(self) -> None:
        """Raise if the table exists."""
        if self.exists():
            raise TableExistsError(f"There is a table at {self.folder.url} already")

    def expose(
        self, view_name: str | None = None, rows: Callable[[], DataFrame] | None = None
    ) -> str:
        """Register the table, or ``rows()``, as a temp view that is refreshed when this session writes to the table.

        Return the view name. The default includes a hash of the table URL to avoid collisions across warehouses.
        """
        url, rows = self.folder.url, rows or self.read
        view_name = view_name or re.sub(
            r"\W", "_", f"{url.rpartition('/')[2]}_{zlib.crc32(url.encode()):08x}"
        )
        _registered_views.setdefault(self._spark, {})[view_name] = url, rows
        rows().createOrReplaceTempView(view_name)
        return view_name

    def _write(
        self, rows: DataFrame, kind: str, label: str, bucket_by: str | None = None
    ) -> DataFrame:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-', unlike {label!r}"
            )
        version = self.version + 1
        # The random suffix keeps a retry from colliding with the output of a failed attempt.
        path = f"{self.folder.url}/{version:06d}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
        start_time = time.monotonic()
        if bucket_by:
            write_bucketed(rows, path, bucket_by, **_SUCCESS_MARKER_OPTIONS)
        else:
            rows.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
        _log.info("Wrote %s in %.1f s", path, time.monotonic() - start_time)
        self._schemas[path] = rows.schema
        self._finished.append(_Write(version, kind, label, path))
        for view_name, (url, build_view_df) in list(
            _registered_views.get(self._spark, {}).items()
        ):
            if url == self.folder.url:
                build_view_df().createOrReplaceTempView(view_name)
        return self._scan([path])

    def _writes(self) -> list[_Write]:
        """Return the committed writes, oldest first, keeping only the latest write for each label."""
        if not self._finished or self.folder.glob(
            f"{self._finished[-1].version + 1:06d}.*/_SUCCESS"
        ):
            self._finished = sorted(self._list_finished())
        return sorted(
            {write.label or write.path: write for write in self._finished}.values()
        )

    def _list_finished(self) -> Iterator[_Write]:
        if self.folder.exists(_ADOPTED):
            yield _Write(0, _FULL, "", self.folder.read_text(_ADOPTED))
        for marker in filter(
            None,
            map(_COMMITTED_WRITE_PATTERN.fullmatch, self.folder.glob("*/_SUCCESS")),
        ):
            name, version, kind, label = marker.groups()
            yield _Write(int(version), kind, label, f"{self.folder.url}/{name}")

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise NoSuchTableError(
                f"No such rows have been written to {self.folder.url}"
            )
        schema = self._schema_of(paths[0])
        if len(paths) == 1 and is_bucketed(self._spark, paths[0]):
            return read_bucketed(self._spark, paths[0], schema)
        return self._spark.read.schema(schema).parquet(*map(escape_glob, paths))

    def _schema_of(self, path: str) -> StructType:
        if path not in self._schemas:
            self._schemas[path] = self._spark.read.parquet(escape_glob(path)).schema
        return self._schemas[path]


class Warehouse:
    """A collection of tables under one root folder, each in a subfolder named after the table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._tables: dict[str, Table] = {}

    @property
    def url(self) -> str:
        return self._folder.url

    def tables(self) -> list[str]:
        """Return the names of all existing tables."""
        return sorted(
            name for name in self._folder.glob("[^_]*") if self.table(name).exists()
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self._tables.get(name) or self._tables.setdefault(
            name, Table(self.spark, f"{self.url}/{name}")
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()
