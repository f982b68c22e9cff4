"""Streaming jobs for sales arrivals, where a later record for a sale supersedes the earlier ones."""

from collections import Counter
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.daily_load import TASK_NAME, open_sales
from tillhouse.jobs.runs import SUCCEEDED, failure_recorded, record_run, utc_now
from tillhouse.operators.arrivals import ArrivalLedger
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.operators.quality import ARRIVAL_FLAGS, flag_arrivals
from tillhouse.operators.star import Star
from tillhouse.operators.views import MaterializedTotals
from tillhouse.schemas import SALES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob


class DailySalesLoad(StreamJob):
    """Upsert unprocessed arrivals into the sales table and record each run in the run history."""

    name = "daily_sales_load"

    def __init__(self, warehouse: Warehouse, history_path: str | None = None):
        super().__init__(warehouse)
        self._sales = open_sales(warehouse, history_path)
        self._counts = Counter()

    def run(self, stream_df: DataFrame) -> Self:
        started_at = utc_now()
        self._counts = Counter(rows_read=0, ids_matched=0, rows_inserted=0)
        with failure_recorded(self.warehouse, TASK_NAME, started_at, self._counts):
            super().run(stream_df)
        record_run(self.warehouse, TASK_NAME, started_at, SUCCEEDED, **self._counts)
        return self

    def take(self, batch_df: DataFrame, batch_label: str) -> None:
        ledger = ArrivalLedger(self._sales)
        ledger.merge(batch_df, batch_label)
        self._counts.update(ledger.counts(batch_label))

    def result(self) -> DataFrame:
        return self._sales.read()


class ArrivalValidator(StreamJob):
    """Append each arrival with a missing id or an unknown customer, product or branch to ``arrival_findings``."""

    name = "arrival_checks"

    def __init__(
        self, warehouse: Warehouse, read_dimension: Callable[[str], DataFrame]
    ):
        super().__init__(warehouse)
        self._read_dimension = read_dimension
        self._findings = warehouse.table("arrival_findings")

    def take(self, batch_df: DataFrame, batch_label: str) -> None:
        if batch_label not in self._findings.labels():
            keys_df = batch_df.select(
                "arrival_id", "sale_id", "customer_id", "product_id", "branch_id"
            )
            findings_df = flag_arrivals(Star(keys_df, self._read_dimension)).filter(
                F.greatest(*ARRIVAL_FLAGS)
            )
            self._findings.append(
                findings_df.select("arrival_id", "sale_id", *ARRIVAL_FLAGS), batch_label
            )

    def result(self) -> DataFrame:
        return self._findings.read()


class DailyRevenue(StreamJob):
    """Maintain sale count, units and revenue per date and branch, using only the latest version of each sale.

    Each batch is upserted into the latest-version table, and the resulting row changes update the totals
    incrementally. A corrected sale is therefore retracted from its previous group and added to its new one.
    """

    name = "daily_revenue"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._latest = LoggedTable(warehouse, "latest_arrivals")
        group_cols = ["sale_date", "branch_id"]
        sum_cols = ["quantity", "total_amount"]
        self._totals = MaterializedTotals(
            warehouse.table(self.name), group_cols, sum_cols
        )

    def take(self, batch_df: DataFrame, batch_label: str) -> None:
        if not self._latest.exists():
            self._latest.create(SALES)
        self._totals.refresh(
            ArrivalLedger(self._latest).merge(batch_df, batch_label).changes,
            batch_label,
        )

    def result(self) -> DataFrame:
        return self._totals.read().toDF(
            "sale_date", "branch_id", "sale_count", "units_sold", "revenue"
        )
