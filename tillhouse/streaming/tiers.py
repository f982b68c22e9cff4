"""Revenue per membership tier, maintained incrementally from the sales and customer change streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tillhouse.functions.literals import cast_to_schema
from tillhouse.operators.changes import change_sign, diff_snapshots, signed_value
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.operators.views import MaterializedTotals
from tillhouse.schemas import BIGINT, MONEY_TOTAL, layout
from tillhouse.session import pin, create_scratch_dir
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

# A customer's latest change and running totals: sale count, count of non-null amounts, and revenue.
_CUSTOMER_STATE_SCHEMA = layout(
    customer_id=BIGINT,
    effective_date=DateType(),
    change_id=BIGINT,
    membership=StringType(),
    sales=BIGINT,
    amounts=BIGINT,
    revenue=MONEY_TOTAL,
)
_LATEST = _CUSTOMER_STATE_SCHEMA.names[1:4]
_BALANCES = _CUSTOMER_STATE_SCHEMA.names[4:]


class TierRevenue(StreamJob):
    """Maintain buyer count, sale count and revenue per tier, attributing all sales to the customer's latest tier.

    ``customer_standings`` holds one state row per customer. Each batch updates the affected rows, and those row
    changes refresh the totals, so a tier change reassigns a customer's revenue without rescanning their sales.
    """

    name = "tier_revenue"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._standings = LoggedTable(warehouse, "customer_standings")
        self._totals = MaterializedTotals(
            warehouse.table(self.name), ["membership"], _BALANCES
        )

    @staticmethod
    def events(
        sales_changes_df: DataFrame, customer_changes_df: DataFrame
    ) -> DataFrame:
        """Build this job's input by unioning both change streams into one stream of customer state updates."""
        sign = change_sign()
        delta_cols = [
            sign,
            F.when(F.col("total_amount").isNotNull(), sign),
            signed_value("total_amount"),
        ]
        sales_df = sales_changes_df.select("customer_id", *delta_cols).toDF(
            "customer_id", *_BALANCES
        )
        tiers_df = customer_changes_df.dropna(subset="effective_date").select(
            "customer_id", *_LATEST
        )
        return tiers_df.unionByName(sales_df, allowMissingColumns=True).dropna(
            subset="customer_id"
        )

    def take(self, batch_df: DataFrame, batch_label: str) -> None:
        if not self._standings.exists():
            self._standings.create(_CUSTOMER_STATE_SCHEMA)
        if batch_label not in self._standings.labels():
            with create_scratch_dir(self.warehouse.spark, "standings") as scratch_dir:
                updates_df = pin(_merge_customer_states(batch_df), scratch_dir)
                before_df = pin(
                    self._standings.rows_with(updates_df.select("customer_id")),
                    scratch_dir,
                )
                self._standings.record(
                    diff_snapshots(
                        before_df,
                        _merge_customer_states(before_df.unionByName(updates_df)),
                    ),
                    batch_label,
                )
        buyer_changes_df = self._standings.batch(batch_label).changes.filter(
            "effective_date IS NOT NULL AND sales > 0"
        )
        self._totals.refresh(buyer_changes_df, batch_label)
        self._standings.snapshot_if_due("customer_id")

    def result(self) -> DataFrame:
        revenue = F.when(F.col("amounts") > 0, F.col("revenue")).cast(MONEY_TOTAL)
        tiers_df = self._totals.read().select(
            "membership", "row_count", "sales", revenue
        )
        return tiers_df.toDF(
            "membership", "total_customers", "sale_count", "total_revenue"
        )


def _merge_customer_states(states_df: DataFrame) -> DataFrame:
    """Return one row per customer with their latest change and summed totals, regardless of input row order."""
    sum_exprs = [F.sum(col_name).alias(col_name) for col_name in _BALANCES]
    merged_df = states_df.groupBy("customer_id").agg(
        F.max(F.struct(*_LATEST)).alias("latest"), *sum_exprs
    )
    return cast_to_schema(merged_df.select("*", "latest.*"), _CUSTOMER_STATE_SCHEMA)
