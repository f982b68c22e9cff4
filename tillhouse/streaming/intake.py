"""Monitor hourly arrivals per branch to detect missing data and backlogs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import hour_start
from tillhouse.operators.changes import INSERT, as_changes
from tillhouse.operators.views import MaterializedTotals
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

GRACE_PERIOD_HOURS = 2


class HourlyArrivals(StreamJob):
    """Maintain totals per branch and arrival hour. Late data is always counted.

    An hour is marked ``is_closed`` once arrivals at least ``grace_hours`` past its end have been seen. The flag is
    advisory: it only indicates that the totals are unlikely to grow.
    """

    name = "hourly_intake"

    def __init__(self, warehouse: Warehouse, grace_hours: int = GRACE_PERIOD_HOURS):
        super().__init__(warehouse)
        group_keys = ["hour_start", "branch_id"]
        sum_columns = ["backdated", "total_amount"]
        self._totals = MaterializedTotals(
            warehouse.table(self.name), group_keys, sum_columns
        )
        self._grace_hours = grace_hours

    def take(self, batch: DataFrame, label: str) -> None:
        backdated = F.when(F.col("sale_date") < F.to_date("arrived_at"), 1).otherwise(0)
        arrivals = batch.withColumns(
            {"hour_start": hour_start(F.col("arrived_at")), "backdated": backdated}
        )
        self._totals.refresh(as_changes(arrivals, INSERT), label)

    def result(self) -> DataFrame:
        hourly_totals = self._totals.read().withColumnRenamed("row_count", "arrivals")
        closes_at = F.col("hour_start") + F.make_dt_interval(
            hours=F.lit(1 + self._grace_hours)
        )
        return hourly_totals.withColumn(
            "is_closed", closes_at <= hourly_totals.agg(F.max("hour_start")).scalar()
        )
