"""Merge incoming sales into a table exactly once, regardless of arrival order or ingestion path."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import hours_since_epoch
from tillhouse.operators.joins import skew_join
from tillhouse.operators.logged_table import Batch, LoggedTable
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS, ARRIVALS
from tillhouse.session import run_concurrently


class ArrivalLedger:
    """A write-ahead log of the arrivals ingested by a sales table, stored in ``<table>_arrivals``.

    Arrivals are appended here before being merged, so a failure between the two steps loses no data. The sales table
    holds only the sales, so a redelivery with identical values logs no change.
    """

    def __init__(self, sales: LoggedTable):
        self.sales = sales
        self._entries = sales.warehouse.table(f"{sales.name}_arrivals")

    def labels(self) -> list[str]:
        """Return the labels of the batches recorded so far."""
        return self._entries.labels()

    def merge(self, arrivals: DataFrame, label: str) -> Batch:
        """Merge the ``arrivals`` that are not yet in the ledger. Idempotent per ``label``."""
        if label not in self.labels():
            self.enter(self.unseen(arrivals), label)
        self.settle()
        return self.sales.batch(label)

    def unseen(self, arrivals: DataFrame) -> DataFrame:
        """Return arrivals not in the ledger, flagged ``is_superseded`` if it has a later arrival for the same sale.

        Only entries from the earliest arrival's hour onwards are needed, so an on-time batch scans very few.
        """
        if not self._entries.exists():
            return arrivals.select(*ARRIVALS.names, F.lit(False).alias("is_superseded"))
        min_hour = arrivals.agg(F.min(hours_since_epoch(F.col("arrived_at")))).first()[
            0
        ]
        entries = self._entries.read().filter(F.col("hour_no") >= min_hour)
        latest = entries.groupBy("sale_id").agg(
            F.max(F.struct(*ARRIVAL_ORDER_COLUMNS)).alias("_latest")
        )
        new_rows = arrivals.join(entries, "arrival_id", "left_anti")
        is_superseded = (
            (F.struct(*ARRIVAL_ORDER_COLUMNS) < F.col("_latest"))
            .eqNullSafe(True)
            .alias("is_superseded")
        )
        return skew_join(
            new_rows, latest, "sale_id", "left", keys_like=arrivals
        ).select(*ARRIVALS.names, is_superseded)

    def enter(self, new_rows: DataFrame, label: str) -> None:
        """Append :meth:`unseen` arrivals to the ledger, to be merged later under the same label."""
        self._entries.append(
            new_rows.withColumn("hour_no", hours_since_epoch(F.col("arrived_at"))),
            label,
        )

    def settle(self) -> None:
        """Merge all pending ledger batches into the sales table, oldest first."""
        merged_labels = set(self.sales.labels())
        for label in self.labels():
            if label not in merged_labels:
                upserts = (
                    self._entries.written(label)
                    .filter("NOT is_superseded")
                    .drop("is_superseded")
                )
                self.sales.merge(upserts, "sale_id", ARRIVAL_ORDER_COLUMNS, label)
        self.sales.snapshot_if_due("sale_id")

    def counts(self, label: str) -> Counter:
        """Return metrics for a merged batch: arrivals read, existing ids matched and rows inserted."""
        entries = self._entries.written(label)
        stats = entries.selectExpr(
            "count(*)", "count(DISTINCT sale_id) + count_if(sale_id IS NULL)"
        )
        inserts = self.sales.batch(label).changes.filter("NOT is_update")
        (rows_read, n_upserts), n_inserted = run_concurrently(
            self.sales.warehouse.spark, [stats.first, inserts.count]
        )
        return Counter(
            rows_read=rows_read,
            ids_matched=n_upserts - n_inserted,
            rows_inserted=n_inserted,
        )
