"""Streaming jobs for the sales change feed. Changes are additive, so they can arrive in any order."""

from pyspark.sql import DataFrame

from tillhouse.operators.copies import repeat_rows
from tillhouse.operators.views import MaterializedTotals
from tillhouse.reports.views import BranchTotals
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

BATCHES_BETWEEN_COMPACTIONS = 30


class SalesReplica(StreamJob):
    """Maintain a replica of the sales table, stored as distinct rows with their counts."""

    name = "sales_replica"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        table = warehouse.table(self.name)
        self._copies = MaterializedTotals(
            table, SALE_COLUMNS, max_parts=BATCHES_BETWEEN_COMPACTIONS
        )

    def take(self, batch: DataFrame, label: str) -> None:
        self._copies.refresh(batch, label)

    def result(self) -> DataFrame:
        return repeat_rows(self._copies.read(), "row_count")


class BranchRevenue(StreamJob):
    """Incrementally maintain revenue totals per branch."""

    name = "branch_revenue"

    def __init__(self, warehouse: Warehouse, branches: DataFrame):
        super().__init__(warehouse)
        self._totals = BranchTotals(warehouse, branches)

    def take(self, batch: DataFrame, label: str) -> None:
        self._totals.refresh(batch, label)

    def result(self) -> DataFrame:
        return self._totals.read()
