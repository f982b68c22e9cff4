"""Queries that run a job end to end and return its main result."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum
from tillhouse.jobs import (
    daily_load,
    dimensional_model,
    food_orders,
    incremental_warehouse,
    late_dimensions,
    retail_reporting,
    scheduled_load,
    star_schema,
)
from tillhouse.jobs.steps import load_new_files
from tillhouse.operators.joins import stack
from tillhouse.plans.food import FOOD_CUSTOMER_SALES_SQL
from tillhouse.plans.inputs import create_stage, read_uploads, open_warehouse
from tillhouse.plans.loading import LOAD_CSV_SQL, accepted_records_sql, good_records_sql
from tillhouse.plans.periods import DAILY_TREND_SQL
from tillhouse.plans.sales import SALES_DETAIL_SQL
from tillhouse.plans.statements import merged_sql
from tillhouse.reports.views import publish_customer_sales, publish_sales_detail
from tillhouse.session import create_scratch_dir
from tillhouse.sources.feeds import FOOD_CUSTOMERS, FOOD_ORDERS
from tillhouse.sources.stage import write_lines_to_stage
from tillhouse.sources.tables import read_table, get_table_path


def _run(
    job: ModuleType, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    return job.run(
        spark,
        create_stage(read_uploads(spark, data_dir, job.FEEDS)),
        open_warehouse(spark, output).url,
    )


def _feed_ctes_sql(job: ModuleType, records_sql=accepted_records_sql) -> str:
    return "WITH " + ", ".join(
        f"{feed.table} AS {records_sql(feed)}" for feed in job.FEEDS
    )


FOOD_ORDERS_JOB_SQL = f"{_feed_ctes_sql(food_orders)} {FOOD_CUSTOMER_SALES_SQL}"


def food_orders_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the food feeds, write their reports and return the customer sales view."""
    return _run(food_orders, spark, data_dir, output)


RETAIL_REPORTING_JOB_SQL = f"{_feed_ctes_sql(retail_reporting)} {SALES_DETAIL_SQL}"


def retail_reporting_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the daily retail feeds, write their reports and return the sales detail view."""
    return _run(retail_reporting, spark, data_dir, output)


INCREMENTAL_WAREHOUSE_JOB_SQL = f"""
    {_feed_ctes_sql(incremental_warehouse)}
    SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
    FROM ({merged_sql("sales_history", "sales_staging", "file_name DESC, line_no DESC")})
"""


def incremental_warehouse_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load history, merge staged sales, validate, test recovery, clone and report, then return the sales table."""
    return _run(incremental_warehouse, spark, data_dir, output)


DIMENSIONAL_MODEL_JOB_SQL = (
    f"{_feed_ctes_sql(dimensional_model, good_records_sql)} {DAILY_TREND_SQL}"
)


def dimensional_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the star schema, skipping invalid records, then write its reports and return the daily trend."""
    return _run(dimensional_model, spark, data_dir, output)


STAR_SCHEMA_JOB_SQL = _feed_ctes_sql(star_schema) + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS report, {column}::VARCHAR AS label, count(DISTINCT {dimension}_id) AS members,
           sum(quantity)::BIGINT AS units_sold, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM fact_sales JOIN dim_{dimension} USING ({dimension}_id) GROUP BY {column}
    """
    for dimension, column in dict(
        customer="membership", product="category", branch="region", date="calendar_date"
    ).items()
)


def star_schema_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the star schema, write its fifteen reports and return a summary for all four dimensions."""
    return _run(star_schema, spark, data_dir, output)


def daily_load_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the daily load for all new sales and return the run history."""
    sales = daily_load.open_sales(
        open_warehouse(spark, output), get_table_path(data_dir, "sales_history")
    )
    return daily_load.catch_up(sales, read_table(spark, data_dir, "new_sales"))


_SALE_VALUES = "(customer_id, product_id, branch_id, quantity, sale_date, total_amount)"
SCHEDULED_LOAD_JOB_SQL = f"""
    {_feed_ctes_sql(scheduled_load)}, days AS (
        SELECT left(file_name, 10) AS upload_day, count(*) FILTER (status = 'LOADED') AS files_loaded,
               count(*) FILTER (status <> 'LOADED') AS files_refused
        FROM ({LOAD_CSV_SQL}) WHERE folder = 'retail/new_sales' GROUP BY ALL
    ), versions AS (
        SELECT *, left(file_name, 10) AS since FROM sales_staging
        QUALIFY sale_id IS NULL
            OR row_number() OVER (PARTITION BY sale_id, since ORDER BY file_name DESC, line_no DESC) = 1
    ), added AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM (
            SELECT *, NULL::VARCHAR AS since FROM sales_history
            UNION ALL BY NAME
            FROM versions ANTI JOIN sales_history USING (sale_id)
            QUALIFY sale_id IS NULL OR since = min(since) OVER (PARTITION BY sale_id)
        )
    ), states AS (
        SELECT *, lead(since) OVER life AS until, row_number() OVER life = 1 AS is_added,
               {_SALE_VALUES} IS DISTINCT FROM lag({_SALE_VALUES}) OVER life AS is_changed
        FROM (
            FROM added UNION ALL BY NAME
            SELECT versions.*, row_no FROM added JOIN versions USING (sale_id)
            WHERE added.since IS NULL OR versions.since > added.since
        )
        WINDOW life AS (PARTITION BY row_no ORDER BY since NULLS FIRST)
    )
    SELECT upload_day, 'SUCCEEDED' AS state, files_loaded, files_refused,
           (SELECT count(*) FROM states WHERE since = upload_day AND is_added) AS rows_inserted,
           (SELECT count(*) FROM states WHERE since = upload_day AND is_changed AND NOT is_added) AS rows_updated,
           coalesce((
               SELECT sum(total_amount) FROM states JOIN dim_branch USING (branch_id)
               WHERE (since > upload_day) IS NOT TRUE AND (until <= upload_day) IS NOT TRUE
           ), 0)::DECIMAL(20, 2) AS total_revenue,
           (SELECT count(*) FROM added WHERE (since >= upload_day) IS NOT TRUE) AS clone_rows
    FROM days ORDER BY upload_day
"""


def scheduled_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily task on the staged sales files, once per upload date, and return the run history."""
    return _run(scheduled_load, spark, data_dir, output)


_DELIVERY_DAYS = ("2026-09-15", "2026-10-15")
_DELIVERY_NO_EXPR = " + ".join(
    ["1", *(f"CAST(file_name >= '{day}' AS INT)" for day in _DELIVERY_DAYS)]
)
_DIMENSION_DELIVERY_JOINS = " ".join(
    f"LEFT JOIN (SELECT {name}_id, min({_DELIVERY_NO_EXPR}) AS {name}_run FROM dim_{name} GROUP BY ALL) USING ({name}_id)"
    for name in ("customer", "product", "branch", "date")
)
LATE_DIMENSION_JOB_SQL = f"""
    {_feed_ctes_sql(late_dimensions, good_records_sql)}
    SELECT sale_id, customer_id, product_id, branch_id, date_id, quantity, total_amount, {_DELIVERY_NO_EXPR} AS received_run,
           CASE WHEN customer_run + product_run + branch_run + date_run IS NOT NULL
                THEN greatest(received_run, customer_run, product_run, branch_run, date_run) END AS posted_run
    FROM fact_sales {_DIMENSION_DELIVERY_JOINS}
"""


def late_dimension_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the star schema in three incremental runs and return each sale with its received and posted run numbers."""
    uploads_df = read_uploads(spark, data_dir, late_dimensions.FEEDS)
    warehouse = open_warehouse(spark, output)
    stage_url = create_scratch_dir(spark, "stage").url
    for delivery_no in range(1, len(_DELIVERY_DAYS) + 2):
        write_lines_to_stage(
            uploads_df.filter(F.expr(_DELIVERY_NO_EXPR) == delivery_no), stage_url
        )
        sales_df = late_dimensions.run(spark, stage_url, warehouse.url)
    return sales_df


_VIEW_FEEDS = (FOOD_ORDERS, FOOD_CUSTOMERS, *retail_reporting.FEEDS)
_VIEW_AMOUNT_COLUMNS = {
    "customer_sales_report": "total_amount_spent",
    "sales_report": "total_amount",
}
_VIEW_LOAD_NO_EXPR = (
    "if(file_name < if(folder LIKE 'food/%', '2026-07-18', '2026-09-25'), 1, 2)"
)
_VIEW_CTES_BY_LOAD = {
    n: ", ".join(
        f"{f.table} AS (FROM {accepted_records_sql(f)} WHERE {_VIEW_LOAD_NO_EXPR} <= {n})"
        for f in _VIEW_FEEDS
    )
    for n in (1, 2)
}
VIEWS_ACROSS_LOADS_SQL = " UNION ALL ".join(
    f"""(
        WITH {ctes}
        SELECT {run_no} AS run_no, '{view}' AS view_name, customer_name, count(*) AS view_rows,
               sum({_VIEW_AMOUNT_COLUMNS[view]})::DECIMAL(20, 2) AS revenue
        FROM ({sql}) GROUP BY customer_name
    )"""
    for run_no, ctes in _VIEW_CTES_BY_LOAD.items()
    for view, sql in zip(
        _VIEW_AMOUNT_COLUMNS, (FOOD_CUSTOMER_SALES_SQL, SALES_DETAIL_SQL)
    )
)


def views_across_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the customer sales and sales detail views once and aggregate by customer name after each of two loads."""
    uploads_df = read_uploads(spark, data_dir, _VIEW_FEEDS)
    warehouse = open_warehouse(spark, output)
    stage_url = create_scratch_dir(spark, "stage").url

    def stage_and_load(run_no: int) -> None:
        write_lines_to_stage(
            uploads_df.filter(F.expr(_VIEW_LOAD_NO_EXPR) == run_no), stage_url
        )
        load_new_files(warehouse, stage_url, _VIEW_FEEDS)

    def aggregate_views(run_no: int) -> DataFrame:
        return stack(
            spark.table(f"live_{view}")
            .groupBy(
                F.lit(run_no).alias("run_no"),
                F.lit(view).alias("view_name"),
                "customer_name",
            )
            .agg(
                F.count("*").alias("view_rows"), money_sum(amount_col).alias("revenue")
            )
            for view, amount_col in _VIEW_AMOUNT_COLUMNS.items()
        )

    stage_and_load(1)
    publish_customer_sales(warehouse, "live_customer_sales_report")
    publish_sales_detail(warehouse, "live_sales_report")
    first_run_df = aggregate_views(1)
    stage_and_load(2)
    return first_run_df.unionByName(aggregate_views(2))
