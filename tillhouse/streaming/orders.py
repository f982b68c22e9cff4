"""Streaming jobs for food orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import hours_since_epoch, hour_start
from tillhouse.operators.changes import INSERT, as_changes, filter_candidate_rows
from tillhouse.operators.views import MaterializedTotals
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob


class HourlyOrders(StreamJob):
    """Maintain order counts and revenue per hour and status, deduplicating resent rows however late they arrive."""

    name = "hourly_orders"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._counted = warehouse.table("counted_orders")
        self._totals = MaterializedTotals(
            warehouse.table(self.name), ["hour_start", "status"], ["total_amount"]
        )

    def take(self, batch: DataFrame, label: str) -> None:
        if label not in self._counted.labels():
            orders = batch.dropna(subset="order_date").distinct()
            if self._counted.exists():
                orders = orders.subtract(
                    filter_candidate_rows(self._counted_around(batch), batch)
                )
            self._counted.append(
                orders.withColumn("hour_no", hours_since_epoch(F.col("order_date"))),
                label,
            )
        new_orders = self._counted.written(label).withColumn(
            "hour_start", hour_start(F.col("order_date"))
        )
        self._totals.refresh(as_changes(new_orders, INSERT), label)

    def result(self) -> DataFrame:
        return self._totals.read().toDF(
            "hour_start", "status", "order_count", "revenue"
        )

    def _counted_around(self, batch: DataFrame) -> DataFrame:
        """Read previously counted orders in the batch's hour range. Parquet statistics let the scan skip the rest."""
        order_hour = hours_since_epoch(F.col("order_date"))
        min_hour, max_hour = batch.agg(F.min(order_hour), F.max(order_hour)).first()
        return (
            self._counted.read()
            .filter(F.col("hour_no").between(min_hour, max_hour))
            .drop("hour_no")
        )
