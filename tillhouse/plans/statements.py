"""DML queries on the sales table, and the views and aggregates that reflect those changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.incremental_warehouse import PROBE_SALE
from tillhouse.operators.merge import merge, merge_changes
from tillhouse.operators.ordering import sort_by_measure_desc
from tillhouse.plans.inputs import init_sales_from_history, open_warehouse
from tillhouse.reports import periods
from tillhouse.reports.views import (
    BranchTotals,
    CustomerTotals,
    publish_customer_revenue,
)
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.sources.tables import read_table, get_table_path


def merged_sql(
    target: str, source: str, order_by: str = "arrived_at DESC, arrival_id DESC"
) -> str:
    """Build SQL for the result of an upsert on ``sale_id``, including columns from both target and source."""
    return f"""
        WITH target AS (FROM {target}), source AS (FROM {source}), latest AS (
            FROM source WHERE sale_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {order_by}) = 1
        )
        SELECT * FROM target ANTI JOIN latest USING (sale_id)
        UNION ALL BY NAME SELECT latest.* FROM latest LEFT JOIN target USING (sale_id)
        UNION ALL BY NAME SELECT * FROM source WHERE sale_id IS NULL
    """


MERGE_UPSERT_SQL = f"SELECT * EXCLUDE (arrival_id, arrived_at) FROM ({merged_sql('sales_history', 'new_sales')})"


def merge_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected sales, rewriting the full sales table."""
    sales = (
        open_warehouse(spark, output)
        .table("sales")
        .adopt(get_table_path(data_dir, "sales_history"))
    )
    return sales.replace(
        merge(
            sales.read(),
            read_table(spark, data_dir, "new_sales"),
            "sale_id",
            ARRIVAL_ORDER_COLUMNS,
        )
    )


INSERT_SELECT_SQL = """
    FROM sales_history UNION ALL SELECT * EXCLUDE (arrival_id, arrived_at) FROM new_sales WHERE sale_id = 10
"""


def insert_select(
    spark: SparkSession, data_dir: str, output: str | None = None, sale_id: int = 10
) -> DataFrame:
    """Append all incoming rows for ``sale_id`` without checking for duplicate keys, and return the sales table."""
    sales = init_sales_from_history(spark, data_dir, output)
    sales.insert(
        read_table(spark, data_dir, "new_sales").filter(F.col("sale_id") == sale_id)
    )
    return sales.read()


INSERT_VALUES_SQL = "FROM sales_history UNION ALL SELECT 999, 1, 101, 1, 1, DATE '2026-07-15', 60000::DECIMAL(10, 2)"


def insert_values(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    values: Mapping[str, object] = PROBE_SALE,
) -> DataFrame:
    """Insert one row of literal values, cast to the column types, and return the sales table."""
    sales = init_sales_from_history(spark, data_dir, output)
    sales.insert_values(values)
    return sales.read()


DELETE_WHERE_SQL = "FROM sales_history WHERE sale_id IS DISTINCT FROM 10"


def delete_where(
    spark: SparkSession, data_dir: str, output: str | None = None, sale_id: int = 10
) -> DataFrame:
    """Delete all rows for ``sale_id`` and return the sales table. Deleted rows remain recoverable."""
    sales = init_sales_from_history(spark, data_dir, output)
    sales.delete(F.col("sale_id") == sale_id)
    return sales.read()


CHANGE_FEED_SQL = f"""
    WITH merged AS ({MERGE_UPSERT_SQL}), changes AS (
        SELECT *, 'INSERT' AS change_action FROM (FROM merged EXCEPT ALL FROM sales_history)
        UNION ALL
        SELECT *, 'DELETE' FROM (FROM sales_history EXCEPT ALL FROM merged)
    )
    SELECT *, sale_id IS NOT NULL AND count(DISTINCT change_action) OVER (PARTITION BY sale_id) = 2 AS is_update
    FROM changes
"""


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row-level changes from merging the new sales into the sales table."""
    sales, new_sales = (
        read_table(spark, data_dir, name) for name in ("sales_history", "new_sales")
    )
    return merge_changes(sales, new_sales, "sale_id", ARRIVAL_ORDER_COLUMNS)


RESTATED_REVENUE_SQL = f"""
    SELECT date_trunc('month', sale_date)::DATE AS sales_month,
           coalesce(sum(earlier), 0)::DECIMAL(20, 2) AS revenue_before,
           coalesce(sum(added), 0)::DECIMAL(20, 2) AS new_revenue,
           (coalesce(sum(later), 0) - revenue_before - new_revenue)::DECIMAL(20, 2) AS corrections,
           coalesce(sum(later), 0)::DECIMAL(20, 2) AS revenue_after
    FROM (
        SELECT sale_date, total_amount AS earlier FROM sales_history
        UNION ALL BY NAME SELECT sale_date, total_amount AS later FROM ({MERGE_UPSERT_SQL})
        UNION ALL BY NAME
        SELECT sale_date, total_amount AS added
        FROM (FROM ({MERGE_UPSERT_SQL}) EXCEPT ALL FROM sales_history) ANTI JOIN sales_history USING (sale_id)
    )
    GROUP BY sales_month ORDER BY sales_month
"""


def restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue before and after merging the new sales, with the change due to corrections."""
    return periods.restated_revenue(
        read_table(spark, data_dir, "sales_history"), change_feed(spark, data_dir)
    )


CUSTOMER_REVENUE_VIEW_SQL = f"""
    SELECT customer_id, customer_name, membership, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM ({MERGE_UPSERT_SQL}) JOIN dim_customer USING (customer_id)
    GROUP BY ALL ORDER BY total_revenue DESC
"""


def customer_revenue_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the customer revenue view, merge the new sales, then query the view by name."""
    sales = init_sales_from_history(spark, data_dir, output)
    sales.warehouse.table("dim_customer").adopt(
        get_table_path(data_dir, "dim_customer")
    )
    publish_customer_revenue(sales, "live_customer_revenue")
    sales.merge(
        read_table(spark, data_dir, "new_sales"), "sale_id", ARRIVAL_ORDER_COLUMNS
    )
    return sort_by_measure_desc(spark.table("live_customer_revenue"), "total_revenue")


MATERIALIZED_CUSTOMER_TOTALS_SQL = f"""
    SELECT customer_id, customer_name, sum(total_amount)::DECIMAL(20, 2) AS total_spending
    FROM ({MERGE_UPSERT_SQL}) JOIN dim_customer USING (customer_id) GROUP BY ALL
"""


def materialized_customer_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize spending per customer and refresh it incrementally after merging the new sales."""
    return _merge_and_refresh_totals(
        CustomerTotals, "dim_customer", spark, data_dir, output
    )


MATERIALIZED_BRANCH_REVENUE_SQL = f"""
    SELECT branch_id, branch_name, state, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM ({MERGE_UPSERT_SQL}) JOIN dim_branch USING (branch_id) GROUP BY ALL
"""


def materialized_branch_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize revenue per branch and refresh it incrementally after merging the new sales."""
    return _merge_and_refresh_totals(
        BranchTotals, "dim_branch", spark, data_dir, output
    )


def _merge_and_refresh_totals(
    view_cls: type[CustomerTotals | BranchTotals],
    dim_table: str,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    sales = init_sales_from_history(spark, data_dir, output)
    view = view_cls(sales.warehouse, read_table(spark, data_dir, dim_table))
    view.follow(sales)
    sales.merge(
        read_table(spark, data_dir, "new_sales"), "sale_id", ARRIVAL_ORDER_COLUMNS
    )
    view.follow(sales)
    return view.read()
