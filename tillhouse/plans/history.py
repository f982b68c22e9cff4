"""Sales and customer history queries: change data capture, time travel, recovery, cloning and auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.incremental_warehouse import PROBE_SALE
from tillhouse.operators import changes
from tillhouse.operators.joins import stack
from tillhouse.operators.versions import customer_versions, sales_by_version
from tillhouse.plans.inputs import init_sales_from_change_log, open_warehouse
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.tables import read_table

_SALE_COLUMN_LIST = ", ".join(SALE_COLUMNS)
CHANGE_SIGN = "CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END"


def snapshot_sql(
    batch_filter: str = "true",
    add_action: str = "INSERT",
    remove_action: str = "DELETE",
) -> str:
    """Build a subquery of the net rows produced by replaying the changes that match ``batch_filter``."""
    return f"""(
        SELECT {_SALE_COLUMN_LIST} FROM sales_changes WHERE {batch_filter} AND change_action = '{add_action}'
        EXCEPT ALL
        SELECT {_SALE_COLUMN_LIST} FROM sales_changes WHERE {batch_filter} AND change_action = '{remove_action}'
    )"""


def _read_changes_after(batch_no: int, spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_changes").filter(
        F.col("batch_no") > batch_no
    )


CHANGE_INSERTS_SQL = f"""
    SELECT *, 'INSERT' AS change_action,
           (sale_id IN (SELECT sale_id FROM {snapshot_sql("batch_no > 1", "DELETE", "INSERT")})) IS TRUE AS is_update
    FROM {snapshot_sql("batch_no > 1")}
"""


def change_inserts(
    spark: SparkSession, data_dir: str, output: str | None = None, after_batch: int = 1
) -> DataFrame:
    """Return net inserts after a batch, including update post-images, and persist their count as ``new_records``."""
    net_changes = changes.NetChanges(
        _read_changes_after(after_batch, spark, data_dir), SALE_COLUMNS, "sale_id"
    )
    open_warehouse(spark, output).table("report_new_records").create(
        net_changes.new_records()
    )
    return net_changes.inserts()


CHANGE_COUNT_SQL = f"SELECT count(*) AS new_records FROM {snapshot_sql('batch_no > 1')}"


def change_count(spark: SparkSession, data_dir: str, after_batch: int = 1) -> DataFrame:
    """Count net inserts after the given batch."""
    return changes.count_added_rows(
        changes.net_row_counts(
            _read_changes_after(after_batch, spark, data_dir), SALE_COLUMNS
        )
    )


TABLE_BEFORE_SQL = f"FROM {snapshot_sql('batch_no < 20')}"


def table_before(spark: SparkSession, data_dir: str, batch_no: int = 20) -> DataFrame:
    """Return a snapshot of the sales table immediately before the given batch."""
    prior_changes_df = read_table(spark, data_dir, "sales_changes").filter(
        F.col("batch_no") < batch_no
    )
    return changes.replay_changes(prior_changes_df, SALE_COLUMNS)


RESTORE_ROWS_SQL = f"""
    FROM {snapshot_sql()} UNION ALL (FROM {snapshot_sql("batch_no < 20")} EXCEPT ALL FROM {snapshot_sql("batch_no <= 20")})
"""


def restore_rows(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_no: int = 20
) -> DataFrame:
    """Restore rows accidentally deleted by the given batch and return the current sales table."""
    sales = init_sales_from_change_log(spark, data_dir, output)
    sales.recover(
        changes.rows_removed_by_batch(
            read_table(spark, data_dir, "sales_changes"), SALE_COLUMNS, batch_no
        )
    )
    return sales.read()


CLONE_TABLE_SQL = f"""
    SELECT 'sales' AS table_name, * FROM {snapshot_sql()}
    UNION ALL SELECT 'sales_test', * FROM {snapshot_sql("batch_no <= 15")}
    UNION ALL SELECT 'sales_test', 999, 1, 101, 1, 1, DATE '2026-07-15', 60000::DECIMAL(10, 2)
"""


def clone_table(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_no: int = 15
) -> DataFrame:
    """Clone the sales table as of a batch, insert a test sale into the clone, and return the union of both tables."""
    sales = init_sales_from_change_log(spark, data_dir, output)
    clone = sales.clone("sales_test", batch_no)
    clone.insert_values(PROBE_SALE)
    return stack(
        table.read().select(F.lit(table.name).alias("table_name"), "*")
        for table in (sales, clone)
    )


AUDIT_TRAIL_SQL = """
    SELECT batch_no,
           count(*) FILTER (change_action = 'INSERT' AND NOT is_update) AS rows_inserted,
           count(*) FILTER (change_action = 'INSERT' AND is_update) AS rows_updated,
           count(*) FILTER (change_action = 'DELETE' AND NOT is_update) AS rows_deleted
    FROM sales_changes GROUP BY batch_no ORDER BY batch_no
"""


def audit_trail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return an audit log of inserted, updated and deleted row counts per batch."""
    counts_df = changes.audit_trail(read_table(spark, data_dir, "sales_changes"))
    return (
        open_warehouse(spark, output)
        .table("audit_log")
        .create(counts_df)
        .orderBy("batch_no")
    )


SALE_VERSIONS_SQL = f"""
    SELECT {_SALE_COLUMN_LIST}, (sum(net) OVER over_time)::BIGINT AS copies,
           batch_no AS from_batch, lead(batch_no) OVER over_time AS to_batch
    FROM (SELECT {_SALE_COLUMN_LIST}, batch_no, sum({CHANGE_SIGN}) AS net FROM sales_changes GROUP BY ALL HAVING net <> 0)
    WINDOW over_time AS (PARTITION BY {_SALE_COLUMN_LIST} ORDER BY batch_no)
    QUALIFY copies > 0
"""


def sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each sale with the batch range in which it was valid."""
    return changes.row_versions(
        read_table(spark, data_dir, "sales_changes"), SALE_COLUMNS
    )


TABLE_GROWTH_SQL = f"""
    SELECT *, (sum(net_revenue) OVER (ORDER BY batch_no))::DECIMAL(20, 2) AS revenue_after
    FROM (
        SELECT batch_no, sum({CHANGE_SIGN})::BIGINT AS net_rows,
               coalesce(sum({CHANGE_SIGN} * total_amount), 0)::DECIMAL(20, 2) AS net_revenue
        FROM sales_changes GROUP BY batch_no
    )
    ORDER BY batch_no
"""


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change in sales row count and revenue per batch, to help detect accidental deletes."""
    return changes.table_growth(read_table(spark, data_dir, "sales_changes"))


CUSTOMER_HISTORY_SQL = """
    WITH daily AS (
        FROM customer_changes WHERE customer_id IS NOT NULL AND effective_date IS NOT NULL
        QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id, effective_date)
    ), starts AS (
        FROM daily QUALIFY [city, state, membership] IS DISTINCT FROM
            lag([city, state, membership]) OVER (PARTITION BY customer_id ORDER BY effective_date)
    ), versions AS (
        SELECT customer_id, effective_date AS valid_from,
               lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS valid_to,
               city, state, membership
        FROM starts
    ), sales AS (
        SELECT *, true AS is_sale FROM sales_history UNION ALL BY NAME SELECT NULL::BOOLEAN AS is_sale
    )
    SELECT versions.*, count(is_sale) AS sale_count, sum(quantity)::BIGINT AS units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM versions FULL JOIN sales ON versions.customer_id = sales.customer_id
        AND sale_date >= valid_from AND sale_date < coalesce(valid_to, 'infinity')
    GROUP BY ALL
"""


def customer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write SCD Type 2 membership and address history to ``customer_versions`` and return sales per version."""
    versions_df = customer_versions(read_table(spark, data_dir, "customer_changes"))
    stored_df = (
        open_warehouse(spark, output)
        .table("customer_versions")
        .replace(versions_df, bucket_by="customer_id")
    )
    return sales_by_version(stored_df, read_table(spark, data_dir, "sales_history"))
