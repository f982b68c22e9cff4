"""Temporary SQL views, and materialized aggregates that are refreshed incrementally from row-level changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.changes import INSERT, as_changes, change_sign, signed_value
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.sources.warehouse import Table


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a session-scoped temporary view from a SQL query.

    Spark stores the SQL text and resolves its tables on every read, so the view stays current with tables
    registered by name. A view created from a DataFrame would keep reading its original files.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")


class MaterializedTotals:
    """A materialized ``GROUP BY`` with ``row_count`` and column sums, maintained incrementally from changes.

    Inserts add to a group and deletes subtract, so a refresh never scans the source table. Changes may arrive out
    of order: a delete that precedes its insert is stored as a negative count. For each column in ``counts``,
    ``<column>_values`` holds the number of non-null values.

    Each refresh appends a delta until there are ``max_parts`` parts, after which they are compacted. The default
    suits small aggregates; allow more parts if the aggregate is about as large as the source table.
    """

    def __init__(
        self,
        table: Table,
        by: Sequence[str],
        sums: Sequence[str] = (),
        counts: Sequence[str] = (),
        max_parts: int = 1,
    ):
        self._table, self._max_parts = table, max_parts
        self._by = list(by)
        self._sums = list(sums)
        self._counts = list(counts)
        self._counted = list(dict.fromkeys([*sums, *counts]))
        self._counters = [
            "row_count",
            *self._sums,
            *map(_value_count_name, self._counted),
        ]

    def rebuild(self, df: DataFrame, label: str = "") -> None:
        """Recompute the totals from a full table and overwrite the stored ones."""
        self._table.replace(self._signed_totals(as_changes(df, INSERT)), label)

    def follow(self, source: LoggedTable) -> None:
        """Sync the totals with ``source``: a full rebuild the first time, then incremental refreshes."""
        batch_no = source.batch_no
        if applied_batches := [
            int(label) for label in self._table.labels() if label.isdigit()
        ]:
            self.refresh(source.changes(applied_batches[-1], batch_no), str(batch_no))
        else:
            self.rebuild(source.read(batch_no), str(batch_no))

    def refresh(self, changes: DataFrame, label: str = "") -> None:
        """Apply ``changes`` to the stored totals, unless a batch with this ``label`` has already been applied."""
        if label in self._table.labels():
            return
        delta = self._signed_totals(changes)
        if len(self._table.paths()) < self._max_parts:
            self._table.append(delta, label)
        else:
            self._table.replace(
                self._add_up(self._table.read().unionByName(delta)), label
            )

    def read(self) -> DataFrame:
        """Return the totals of non-empty groups. A sum is null if all remaining values in its group are null."""
        totals = self._table.read()
        if len(self._table.paths()) > 1:
            totals = self._add_up(totals)
        sums = [
            F.when(F.col(_value_count_name(name)) > 0, F.col(name)).alias(name)
            for name in self._sums
        ]
        return totals.filter("row_count > 0").select(
            *self._by, "row_count", *sums, *map(_value_count_name, self._counts)
        )

    def _signed_totals(self, changes: DataFrame) -> DataFrame:
        sign = change_sign()
        sums = [F.sum(signed_value(name)).alias(name) for name in self._sums]
        counts = [
            F.sum(F.when(F.col(name).isNotNull(), sign)).alias(_value_count_name(name))
            for name in self._counted
        ]
        totals = changes.groupBy(*self._by).agg(
            F.sum(sign).alias("row_count"), *sums, *counts
        )
        return self._without_empty_groups(totals)

    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).cast(partial_totals.schema[name].dataType).alias(name)
            for name in self._counters
        ]
        return self._without_empty_groups(partial_totals.groupBy(*self._by).agg(*sums))

    def _without_empty_groups(self, totals: DataFrame) -> DataFrame:
        return totals.filter(
            F.greatest(F.lit(False), *[F.col(name) != 0 for name in self._counters])
        )


def _value_count_name(name: str) -> str:
    return f"{name}_values"
