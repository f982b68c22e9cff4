"""A table that logs the row changes of every statement, for auditing, time travel, recovery and cloning.

It consists of its initial rows plus an ordinary append-only table, ``<name>_changes``. Each statement appends only
the rows it changes, as the next numbered batch, so a daily merge or a single-row delete never rewrites the table.
Any version of the table can be reconstructed from those two parts; snapshots reduce how much log must be replayed.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from tillhouse.functions.literals import validated_row, empty_df, cast_to_schema
from tillhouse.operators.changes import (
    DELETE,
    INSERT,
    NetChanges,
    apply_change_log,
    as_changes,
    change_sign,
    contains_all_rows,
    diff_snapshots,
    replay_changes,
    replay_in_two_phases,
)
from tillhouse.operators.joins import find_hot_keys
from tillhouse.operators.merge import merge_matched_changes
from tillhouse.operators.ordering import sort_rows
from tillhouse.operators.sieve import in_key_ranges, prefilter_by_keys
from tillhouse.schemas import BIGINT, layout
from tillhouse.session import estimate_size_in_bytes, pin, create_scratch_dir
from tillhouse.sources.files import Folder, escape_glob
from tillhouse.sources.warehouse import (
    NoSuchTableError,
    Table,
    TableExistsError,
    Warehouse,
)

# A snapshot is due once the log since the last one reaches this many batches and this fraction of its size. This
# bounds snapshot cost to a fixed multiple of the change volume, and reads never scan much more than the table.
BATCHES_BETWEEN_SNAPSHOTS = 8
MAX_LOG_SHARE = 0.2

# Metadata file, written once next to the change log, that records the source of the table's initial rows.
_ORIGIN = "_ORIGIN.json"

RowFilter = Callable[[DataFrame], DataFrame]


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows


class Batch(NamedTuple):
    """The batch number and logged changes of one statement."""

    number: int
    changes: DataFrame


class Snapshot(NamedTuple):
    """The table's rows as of a batch."""

    batch_no: int
    rows: DataFrame


class RecoveryError(RuntimeError):
    """Raised when rows are still missing from the table after a recovery."""


class LoggedTable:
    """A warehouse table backed by a change log. Statements with a ``label`` are idempotent."""

    def __init__(self, warehouse: Warehouse, name: str, edition: int | None = None):
        self.warehouse, self.name = warehouse, name
        # Replacing a clone starts a new edition in a subfolder, so readers of earlier editions are unaffected.
        editions = warehouse.table(f"{name}_changes").folder.glob(
            f"_edition-*/{_ORIGIN}"
        )
        self._edition = len(editions) if edition is None else edition
        self._log, self._snapshots = self._part("changes"), self._part("snapshots")

    def exists(self) -> bool:
        return self._log.folder.exists(_ORIGIN)

    def create(self, schema: StructType, paths: Sequence[str] = ()) -> "LoggedTable":
        """Create the table at batch 0, either empty or from Parquet files that are read in place."""
        return self._start(
            schema, 0, rows=[Folder(self.warehouse.spark, path).url for path in paths]
        )

    def continue_log(self, schema: StructType, path: str) -> "LoggedTable":
        """Create the table at the last batch of an external change log, which is read in place."""
        last_batch_no = (
            self._scan([path], layout(batch_no=BIGINT))
            .agg(F.max("batch_no"))
            .first()[0]
        )
        return self._start(
            schema, last_batch_no or 0, log=[Folder(self.warehouse.spark, path).url]
        )

    def clone(
        self, name: str, batch_no: int | None = None, replace: bool = False
    ) -> "LoggedTable":
        """Create a writable zero-copy clone of the table as of a batch (default: the latest).

        The clone references that version and keeps its own change log, so later writes to either table never
        affect the other. ``replace`` can replace an existing clone, but no other kind of table.
        """
        clone = LoggedTable(self.warehouse, name)
        if replace and clone.exists() and "clone_of" in clone._origin:
            clone = LoggedTable(self.warehouse, name, clone._edition + 1)
        return clone._start(
            self.schema,
            self._at_most_last(batch_no),
            clone_of=self.name,
            edition=self._edition,
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._origin["schema"])

    @property
    def batch_no(self) -> int:
        """The latest batch number."""
        return self._origin["batch_no"] + self._log.version

    def started_with(self, path: str) -> bool:
        """Check whether ``path`` is one of the paths the table was created from."""
        return Folder(self.warehouse.spark, path).url in self._origin.get("rows", [])

    def labels(self) -> list[str]:
        """Return the labels of the committed statements."""
        return self._log.labels()

    def batch(self, label: str) -> Batch:
        """Return the batch committed under ``label``."""
        return Batch(
            self._origin["batch_no"] + self._log.version_of(label),
            self._log.written(label),
        )

    def changes(self, after: int = 0, up_to: int | None = None) -> DataFrame:
        """Read the table's own change log: ``batch_no``, the data columns, ``change_action`` and ``is_update``."""
        offset = self._origin["batch_no"]
        return self._scan(
            self._log.paths_added(after - offset, self._at_most_last(up_to) - offset),
            self._log_schema,
        )

    def changes_since(self, batch_no: int, key: str) -> NetChanges:
        """Return the net changes after a batch without consuming them."""
        return NetChanges(self.changes(batch_no), self.schema.names, key)

    def read(self, batch_no: int | None = None) -> DataFrame:
        """Read the table as of a batch (default: the latest)."""
        return self._read(self._at_most_last(batch_no))

    def before(self, batch_no: int) -> DataFrame:
        """Read the table as it was just before a batch."""
        return self.read(batch_no - 1)

    def expose(self, view_name: str) -> None:
        """Register the table as a Spark SQL view that reflects this session's writes."""
        self._log.expose(view_name, self.read)

    def signed_rows(self) -> DataFrame:
        """Return rows with a ``sign`` of 1 or -1 that net to the table, for computing sums and counts without a join."""
        base = self._nearest_state(self.batch_no)
        changes = self.changes(base.batch_no).select(*self.schema.names, change_sign())
        return base.rows.withColumn("sign", F.lit(1)).union(changes)

    def expose_signed_rows(self) -> str:
        """Register :meth:`signed_rows` as a Spark SQL view that reflects this session's writes, and return its name."""
        return self._log.expose(rows=self.signed_rows)

    def count(self) -> int:
        return self.signed_rows().agg(F.sum("sign")).first()[0] or 0

    def rows_with(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys`` from one scan of their ranges. May include false positives."""
        in_ranges = in_key_ranges(keys)

        def prefilter(rows: DataFrame) -> DataFrame:
            return prefilter_by_keys(rows.filter(in_ranges), keys)

        base = self._nearest_state(self.batch_no, prefilter)
        if base.batch_no == self.batch_no:
            return base.rows
        changes = prefilter(self.changes(base.batch_no)).drop("batch_no")
        return replay_changes(
            as_changes(base.rows, INSERT).unionByName(changes), self.schema.names
        )

    def insert(self, rows: DataFrame, label: str = "") -> Batch:
        """Insert rows without checking for duplicate keys."""
        return self.record(as_changes(rows, INSERT), label)

    def insert_values(self, values: Mapping[str, object], label: str = "") -> Batch:
        """Insert one row of literal values, validated against the schema by the same rules as a file load."""
        return self.insert(
            validated_row(self.warehouse.spark, self.schema, values), label
        )

    def delete(self, condition: Column, label: str = "") -> Batch:
        """Delete the rows where ``condition`` is true. Rows where it is null are kept."""
        return self.record(as_changes(self.read().filter(condition), DELETE), label)

    def overwrite(self, rows: DataFrame, label: str = "") -> Batch:
        """Overwrite the table with ``rows``, logging only the rows that differ."""
        return self.record(
            diff_snapshots(self.read(), cast_to_schema(rows, self.schema)), label
        )

    def merge(
        self, source: DataFrame, key: str, order: Sequence[str], label: str = ""
    ) -> Batch:
        """Upsert ``source`` as described in :mod:`tillhouse.operators.merge`, reading only the rows for its keys."""
        if label in self.labels():
            return self.batch(label)
        with create_scratch_dir(self.warehouse.spark, "matches") as scratch_dir:
            matched = pin(self.rows_with(source.select(key)), scratch_dir)
            return self.record(
                merge_matched_changes(
                    matched, source, key, order, find_hot_keys(matched, F.col(key))
                ),
                label,
            )

    def restore(self, batch_no: int, condition: Column | None = None) -> Batch:
        """Restore the rows deleted by a batch using :meth:`recover`, optionally filtered by ``condition``.

        Restoring a whole batch is idempotent.
        """
        if not self._origin["batch_no"] < batch_no <= self.batch_no:
            raise ValueError(f"Batch {batch_no} is not a statement of {self.name}")
        deleted = self.changes(batch_no - 1, batch_no).filter(
            F.col("change_action") == DELETE
        )
        return (
            self.recover(deleted, f"restore-{batch_no}")
            if condition is None
            else self.recover(deleted.filter(condition))
        )

    def recover(self, missing_rows: DataFrame, label: str = "") -> Batch:
        """Reinsert missing rows as a new batch, keeping later changes, and verify that every occurrence is restored."""
        with create_scratch_dir(self.warehouse.spark, "lost") as scratch_dir:
            missing_rows = pin(cast_to_schema(missing_rows, self.schema), scratch_dir)
            batch = self.insert(missing_rows, label)
            inserted_rows = replay_changes(
                self.changes(batch.number - 1, batch.number), self.schema.names
            )
            if not contains_all_rows(inserted_rows, missing_rows):
                raise RecoveryError(
                    f"Batch {batch.number} has not brought all lost rows back to {self.name}"
                )
        return batch

    def snapshot(
        self, bucket_by: str | None = None, sort_by: str | None = None
    ) -> DataFrame:
        """Write the current rows to ``<name>_snapshots`` and return them, so reads become a plain scan.

        Sorting by the merge key lets small merges skip most files. Bucketing by it avoids the shuffle for merges of
        any size, but is skipped if there is a hot key, since one task would have to read all of that key's rows.
        """
        label, rows = str(self.batch_no), self.read()
        if bucket_by and not find_hot_keys(rows, F.col(bucket_by)):
            return self._snapshots.replace(rows, label, bucket_by)
        if label in self._snapshots.labels():
            return rows
        return self._snapshots.replace(
            sort_rows(rows, sort_by) if sort_by else rows, label
        )

    def snapshot_if_due(self, sort_by: str) -> None:
        """Take a sorted :meth:`snapshot` if the log is large enough. Recurring jobs call this after their merges."""
        base_batch_no = max(
            map(int, self._snapshots.labels()), default=self._origin["batch_no"]
        )
        if self.batch_no - base_batch_no >= BATCHES_BETWEEN_SNAPSHOTS:
            if estimate_size_in_bytes(
                self.changes(base_batch_no)
            ) > MAX_LOG_SHARE * estimate_size_in_bytes(self.read(base_batch_no)):
                self.snapshot(sort_by=sort_by)

    def record(self, changes: DataFrame, label: str = "") -> Batch:
        """Commit row changes, computed against the table's current state, as the next batch."""
        if label in self.labels():
            return self.batch(label)
        next_batch_no = self.batch_no + 1
        log_rows = cast_to_schema(
            changes.withColumn("batch_no", F.lit(next_batch_no)), self._log_schema
        )
        return Batch(next_batch_no, self._log.append(log_rows, label))

    def _read(self, as_of: int, row_filter: RowFilter = _all_rows) -> DataFrame:
        """Read the table as of a batch, applying ``row_filter`` to the stored rows before replaying changes."""
        base = self._nearest_state(as_of, row_filter)
        if base.batch_no == as_of:
            return base.rows
        changes = row_filter(self.changes(base.batch_no, as_of))
        if "log" in self._origin and str(base.batch_no) not in self._snapshots.labels():
            return replay_in_two_phases(
                row_filter(self._imported_log(base.batch_no)),
                changes,
                self.schema.names,
            )
        return apply_change_log(base.rows, changes)

    def _nearest_state(self, as_of: int, row_filter: RowFilter = _all_rows) -> Snapshot:
        """Return the latest snapshot at or before batch ``as_of``, falling back to the table's origin."""
        snapshot_batches = [
            batch_no
            for batch_no in map(int, self._snapshots.labels())
            if batch_no <= as_of
        ]
        if snapshot_batches:
            return Snapshot(
                max(snapshot_batches),
                row_filter(self._snapshots.written(str(max(snapshot_batches)))),
            )
        origin = self._origin
        base_batch_no = min(origin["batch_no"], as_of)
        if "clone_of" in origin:
            source_table = LoggedTable(
                self.warehouse, origin["clone_of"], origin.get("edition", 0)
            )
            return Snapshot(
                base_batch_no, source_table._read(base_batch_no, row_filter)
            )
        if "log" in origin:
            return Snapshot(
                base_batch_no,
                replay_changes(
                    row_filter(self._imported_log(base_batch_no)), self.schema.names
                ),
            )
        return Snapshot(
            base_batch_no, row_filter(self._scan(origin["rows"], self.schema))
        )

    def _imported_log(self, as_of: int) -> DataFrame:
        return self._scan(self._origin["log"], self._log_schema).filter(
            F.col("batch_no") <= as_of
        )

    def _part(self, kind: str) -> Table:
        return self.warehouse.table(
            f"{self.name}_{kind}"
            + (f"/_edition-{self._edition}" if self._edition else "")
        )

    def _at_most_last(self, batch_no: int | None) -> int:
        return self.batch_no if batch_no is None else min(batch_no, self.batch_no)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.warehouse.spark
        return (
            spark.read.schema(schema).parquet(*map(escape_glob, paths))
            if paths
            else empty_df(spark, schema)
        )

    @property
    def _log_schema(self) -> StructType:
        metadata = layout(change_action=StringType(), is_update=BooleanType())
        return StructType([*layout(batch_no=BIGINT), *self.schema, *metadata])

    @cached_property
    def _origin(self) -> dict:
        if not self.exists():
            raise NoSuchTableError(f"No table {self.name!r} in {self.warehouse.url}")
        return json.loads(self._log.folder.read_text(_ORIGIN))

    def _start(
        self, schema: StructType, batch_no: int, **source: object
    ) -> "LoggedTable":
        if self.exists():
            raise TableExistsError(
                f"Table {self.name!r} exists already in {self.warehouse.url}"
            )
        origin = {"schema": schema.jsonValue(), "batch_no": batch_no, **source}
        self._log.folder.create_text(_ORIGIN, json.dumps(origin))
        return self
