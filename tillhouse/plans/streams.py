"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import next_run_day
from tillhouse.jobs.daily_load import RUN_HOUR_UTC
from tillhouse.plans.history import CHANGE_SIGN, snapshot_sql
from tillhouse.plans.inputs import (
    create_stage,
    read_star,
    read_input_stream,
    read_uploads,
    open_warehouse,
)
from tillhouse.plans.loading import good_records_sql
from tillhouse.plans.statements import MERGE_UPSERT_SQL
from tillhouse.schemas import ARRIVALS, SALE_COLUMNS
from tillhouse.session import create_scratch_dir
from tillhouse.sources.feeds import NEW_SALES
from tillhouse.sources.tables import read_table, get_table_path
from tillhouse.streaming.changes import BranchRevenue, SalesReplica
from tillhouse.streaming.files import FileLoad
from tillhouse.streaming.intake import GRACE_PERIOD_HOURS, HourlyArrivals
from tillhouse.streaming.job import read_parquet_stream
from tillhouse.streaming.orders import HourlyOrders
from tillhouse.streaming.sales import ArrivalValidator, DailyRevenue, DailySalesLoad
from tillhouse.streaming.tiers import TierRevenue

DAILY_SALES_LOAD_SQL = MERGE_UPSERT_SQL


def daily_sales_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily load for the backlog and again for the latest day, then return the sales table."""
    new_sales = read_table(spark, data_dir, "new_sales")
    run_day = next_run_day(F.col("arrived_at"), RUN_HOUR_UTC)
    is_backlog = run_day < new_sales.agg(F.max(run_day)).scalar()
    landing_dir = create_scratch_dir(spark, "inbox").url
    job = DailySalesLoad(
        open_warehouse(spark, output), get_table_path(data_dir, "sales_history")
    )
    for batch_filter in (is_backlog, ~is_backlog):
        new_sales.filter(batch_filter).write.mode("append").parquet(landing_dir)
        job.run(read_parquet_stream(spark, landing_dir, ARRIVALS))
    return job.result()


STREAM_FILE_LOAD_SQL = (
    f"SELECT file_name, {', '.join(SALE_COLUMNS)} FROM {good_records_sql(NEW_SALES)}"
)


def stream_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream valid records from the hourly sales files into the staging table."""
    stage = create_stage(read_uploads(spark, data_dir, [NEW_SALES]))
    job = FileLoad(open_warehouse(spark, output), stage, NEW_SALES)
    return job.run(job.lines()).result().select("file_name", *SALE_COLUMNS)


STREAM_ARRIVAL_CHECKS_SQL = """
    FROM (
        SELECT arrival_id, sale_id, sale_id IS NULL AS missing_sale_id,
               (customer_id IN (SELECT customer_id FROM dim_customer)) IS NOT TRUE AS unknown_customer,
               (product_id IN (SELECT product_id FROM dim_product)) IS NOT TRUE AS unknown_product,
               (branch_id IN (SELECT branch_id FROM dim_branch)) IS NOT TRUE AS unknown_branch
        FROM new_sales
    )
    WHERE missing_sale_id OR unknown_customer OR unknown_product OR unknown_branch
"""


def stream_arrival_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find incoming sales with a null sale ID or an unknown customer, product or branch."""
    validator = ArrivalValidator(
        open_warehouse(spark, output), read_star(spark, data_dir, "new_sales").read
    )
    return validator.run(read_input_stream(spark, data_dir, "new_sales")).result()


STREAM_SALES_REPLICA_SQL = f"FROM {snapshot_sql()}"


def stream_sales_replica(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate the sales table from its CDC stream."""
    return (
        SalesReplica(open_warehouse(spark, output))
        .run(read_input_stream(spark, data_dir, "sales_changes"))
        .result()
    )


STREAM_BRANCH_REVENUE_SQL = f"""
    SELECT branch_id, branch_name, state,
           if(sum(sign) FILTER (total_amount IS NOT NULL) > 0, sum(sign * total_amount), NULL)::DECIMAL(20, 2)
           AS total_revenue
    FROM (SELECT *, {CHANGE_SIGN} AS sign FROM sales_changes) JOIN dim_branch USING (branch_id)
    GROUP BY ALL HAVING sum(sign) > 0
"""


def stream_branch_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a materialized view of revenue per branch from the sales CDC stream."""
    view = BranchRevenue(
        open_warehouse(spark, output), read_table(spark, data_dir, "dim_branch")
    )
    return view.run(read_input_stream(spark, data_dir, "sales_changes")).result()


STREAM_DAILY_REVENUE_SQL = """
    SELECT sale_date, branch_id, count(*) AS sale_count, sum(quantity)::BIGINT AS units_sold,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM (
        FROM new_sales
        QUALIFY sale_id IS NULL
            OR row_number() OVER (PARTITION BY sale_id ORDER BY arrived_at DESC, arrival_id DESC) = 1
    )
    GROUP BY ALL
"""


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate streaming revenue by day and branch, using only the latest version of each sale."""
    return (
        DailyRevenue(open_warehouse(spark, output))
        .run(read_input_stream(spark, data_dir, "new_sales"))
        .result()
    )


STREAM_HOURLY_ORDERS_SQL = """
    SELECT date_trunc('hour', order_date) AS hour_start, status, count(*) AS order_count,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DISTINCT * FROM food_orders WHERE order_date IS NOT NULL) GROUP BY ALL
"""


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the food order stream and aggregate order count and revenue by hour and status."""
    return (
        HourlyOrders(open_warehouse(spark, output))
        .run(read_input_stream(spark, data_dir, "food_orders"))
        .result()
    )


STREAM_HOURLY_INTAKE_SQL = f"""
    SELECT date_trunc('hour', arrived_at) AS hour_start, branch_id, count(*) AS arrivals,
           count(*) FILTER (sale_date < arrived_at::DATE) AS backdated,
           sum(total_amount)::DECIMAL(20, 2) AS total_amount,
           hour_start + INTERVAL {1 + GRACE_PERIOD_HOURS} HOUR <= (SELECT max(arrived_at) FROM new_sales) AS is_closed
    FROM new_sales GROUP BY hour_start, branch_id
"""


def stream_hourly_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate incoming sales by arrival hour and branch, including a count of backdated records."""
    return (
        HourlyArrivals(open_warehouse(spark, output))
        .run(read_input_stream(spark, data_dir, "new_sales"))
        .result()
    )


STREAM_TIER_REVENUE_SQL = f"""
    WITH tiers AS (
        FROM customer_changes WHERE effective_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, change_id DESC) = 1
    ), counting AS (
        SELECT customer_id, total_amount, {CHANGE_SIGN} AS sign FROM sales_changes
        QUALIFY sum(sign) OVER (PARTITION BY customer_id) > 0
    )
    SELECT membership, count(DISTINCT customer_id) AS total_customers, sum(sign)::BIGINT AS sale_count,
           if(sum(sign) FILTER (total_amount IS NOT NULL) > 0, sum(sign * total_amount), NULL)::DECIMAL(20, 2)
           AS total_revenue
    FROM counting JOIN tiers USING (customer_id) GROUP BY membership
"""


def stream_tier_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize revenue per membership tier, attributing all of a customer's sales to their latest tier."""
    events = TierRevenue.events(
        *[
            read_input_stream(spark, data_dir, table)
            for table in ("sales_changes", "customer_changes")
        ]
    )
    return TierRevenue(open_warehouse(spark, output)).run(events).result()
