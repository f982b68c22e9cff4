"""Data quality checks and dimensional model maintenance queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.validation import merge_and_validate, merge_valid_arrivals
from tillhouse.operators import modelling, quality
from tillhouse.operators.ordering import sort_rows
from tillhouse.operators.star import CUSTOMER, DIMENSIONS, PRODUCT
from tillhouse.plans.inputs import read_star, init_sales_from_history, open_warehouse
from tillhouse.plans.statements import MERGE_UPSERT_SQL, merged_sql
from tillhouse.sources.tables import read_table, get_table_path, get_table_schema

_ROW_COUNT_TABLES = [
    "dim_customer",
    "dim_product",
    "dim_branch",
    "dim_date",
    "fact_sales",
    "sales_history",
    "new_sales",
]
_DATE_IDS = "(SELECT calendar_date AS sale_date, min(date_id) AS date_id FROM dim_date GROUP BY ALL)"

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in _ROW_COUNT_TABLES
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each retail table."""
    return quality.row_counts(
        {name: read_table(spark, data_dir, name) for name in _ROW_COUNT_TABLES}
    )


DUPLICATE_KEYS_SQL = """
    SELECT sale_id, count(*) AS record_count FROM sales_history GROUP BY ALL HAVING record_count > 1 ORDER BY sale_id
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale IDs in the sales table."""
    return sort_rows(
        quality.find_duplicate_keys(
            read_table(spark, data_dir, "sales_history"), ["sale_id"]
        ),
        "sale_id",
    )


ORPHAN_CUSTOMERS_SQL = """
    SELECT sale_id, customer_id FROM sales_history ANTI JOIN dim_customer USING (customer_id) ORDER BY sale_id
"""


def orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose customer ID is null or missing from the customer dimension."""
    return sort_rows(
        quality.find_orphan_sales(
            read_star(spark, data_dir, "sales_history"), CUSTOMER
        ),
        "sale_id",
    )


ORPHAN_PRODUCTS_SQL = """
    SELECT sale_id, product_id FROM sales_history ANTI JOIN dim_product USING (product_id) ORDER BY sale_id
"""


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose product ID is null or missing from the product dimension."""
    return sort_rows(
        quality.find_orphan_sales(read_star(spark, data_dir, "sales_history"), PRODUCT),
        "sale_id",
    )


CHECK_CONSTRAINTS_SQL = " UNION ALL ".join(
    [
        *(
            f"""
            SELECT 'pk_{name}' AS check_name, count(*) AS rows_checked, count(*) - count({name}_id) AS null_rows,
                   count({name}_id) - count(DISTINCT {name}_id) AS violations
            FROM {table}
            """
            for name, table in [
                *((d.name, d.table) for d in DIMENSIONS),
                ("sale", "fact_sales"),
            ]
        ),
        *(f"""
            SELECT 'fk_{d.name}', count(*), count(*) - count({d.key}),
                   (SELECT count({d.key}) FROM fact_sales ANTI JOIN {d.table} USING ({d.key}))
            FROM fact_sales
            """ for d in DIMENSIONS),
        """
        SELECT 'grain', count(*), count(*) - count(grain), count(grain) - count(DISTINCT grain)
        FROM (SELECT customer_id || '/' || product_id || '/' || branch_id || '/' || date_id AS grain FROM fact_sales)
        """,
    ]
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the star schema's primary key, foreign key and grain constraints."""
    return quality.check_constraints(read_star(spark, data_dir, "fact_sales"))


REVENUE_RECONCILIATION_SQL = " UNION ALL ".join(f"""
    SELECT '{d.table}' AS dimension_name, whole::DECIMAL(20, 2) AS fact_revenue,
           dropped::DECIMAL(20, 2) AS dropped_revenue, (joined - whole + dropped)::DECIMAL(20, 2) AS repeated_revenue,
           joined::DECIMAL(20, 2) AS report_revenue
    FROM (
        SELECT (SELECT coalesce(sum(total_amount), 0) FROM fact_sales) AS whole,
               (SELECT coalesce(sum(total_amount), 0) FROM fact_sales ANTI JOIN {d.table} USING ({d.key})) AS dropped,
               (SELECT coalesce(sum(total_amount), 0) FROM fact_sales JOIN {d.table} USING ({d.key})) AS joined
    )
    """ for d in DIMENSIONS)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue lost to orphan keys and the revenue duplicated by join fan-out for each dimension."""
    return quality.reconcile_revenue(read_star(spark, data_dir, "fact_sales"))


POST_MERGE_VALIDATION_SQL = f"""
    WITH merged AS ({MERGE_UPSERT_SQL})
    SELECT 'sales_rows' AS check_name, count(*) AS record_count FROM merged
    UNION ALL SELECT 'duplicate_sale_ids', count(*) FROM (SELECT 1 FROM merged GROUP BY sale_id HAVING count(*) > 1)
    UNION ALL SELECT 'missing_customers', count(*) FROM merged ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'invalid_products', count(*) FROM merged ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'new_records', count(*) FROM (FROM merged EXCEPT ALL FROM sales_history)
"""


def post_merge_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the new sales, then count rows, duplicate IDs, unknown customers, unknown products and new records."""
    read = partial(read_table, spark, data_dir)
    return merge_and_validate(
        init_sales_from_history(spark, data_dir, output), read("new_sales"), read
    )


_VALID_ARRIVALS = f"""(
    SELECT * EXCLUDE (sale_date) FROM new_sales JOIN {_DATE_IDS} USING (sale_date)
    SEMI JOIN dim_customer USING (customer_id)
    SEMI JOIN dim_product USING (product_id)
    SEMI JOIN dim_branch USING (branch_id)
    WHERE sale_id IS NOT NULL AND date_id IS NOT NULL
)"""
VALIDATED_FACT_MERGE_SQL = f"""
    SELECT * EXCLUDE (arrival_id, arrived_at) FROM ({merged_sql("fact_sales", _VALID_ARRIVALS)})
"""


def validated_fact_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge valid new sales into the fact table, quarantine the rest, and return the fact table."""
    warehouse = open_warehouse(spark, output)
    warehouse.table("fact_sales").adopt(get_table_path(data_dir, "fact_sales"))
    return merge_valid_arrivals(warehouse, read_star(spark, data_dir, "new_sales"))


DATE_DIMENSION_SQL = """
    SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY d) AS date_id,
           d AS calendar_date, day(d) AS day_no, dayname(d) AS day_name, week(d) AS week_no,
           monthname(d) AS month_name, 'Q' || quarter(d) AS quarter_name, year(d) AS year_no,
           if(isodow(d) > 5, 'Yes', 'No') AS is_weekend
    FROM (
        SELECT unnest(generate_series(
            min(calendar_date), make_date(year(max(calendar_date)) + 2, 12, 31), INTERVAL 1 DAY
        ))::DATE AS d
        FROM dim_date
    ) ANTI JOIN dim_date ON d = calendar_date
"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the rows needed to fill gaps in the date dimension and extend it by two years."""
    return modelling.missing_calendar_days(read_table(spark, data_dir, "dim_date"))


BUILD_FACT_SQL = f"""
    SELECT sale_id, customer_id, product_id, branch_id, date_id, quantity, total_amount
    FROM sales_history LEFT JOIN {_DATE_IDS} USING (sale_date)
"""


def build_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sales history as a fact table, replacing sale dates with date dimension keys."""
    sales, dim_date = (
        read_table(spark, data_dir, name) for name in ("sales_history", "dim_date")
    )
    return (
        open_warehouse(spark, output)
        .table("fact_sales")
        .create(modelling.build_fact(sales, dim_date))
    )


CONSOLIDATE_GRAIN_SQL = """
    SELECT customer_id, product_id, branch_id, date_id, min(sale_id) AS first_sale_id, count(*) AS source_rows,
           sum(quantity)::BIGINT AS quantity, sum(total_amount)::DECIMAL(20, 2) AS total_amount
    FROM (SELECT DISTINCT * FROM fact_sales) GROUP BY ALL
"""


def consolidate_grain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table, deduplicated and aggregated to one row per customer, product, branch and date."""
    facts = read_table(spark, data_dir, "fact_sales")
    return (
        open_warehouse(spark, output)
        .table("fact_sales")
        .create(modelling.consolidate_grain(facts))
    )


DIMENSION_CONFLICTS_SQL = " UNION ALL ".join(f"""
    SELECT '{d.table}' AS dimension_name, {d.key} AS member_id, '{attribute}' AS attribute, count(*) AS versions
    FROM (SELECT DISTINCT {d.key}, {attribute} FROM {d.table})
    WHERE {d.key} IS NOT NULL GROUP BY {d.key} HAVING versions > 1
    """ for d in DIMENSIONS for attribute in get_table_schema(d.table).names[1:])


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes with conflicting values for the same customer, product, branch or date key."""
    return quality.dimension_conflicts(read_star(spark, data_dir, "fact_sales"))


CONFORMED_CUSTOMERS_SQL = """
    SELECT * EXCLUDE (copies), false AS is_inferred
    FROM (SELECT *, count(*) AS copies FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY ALL)
    QUALIFY 1 = rank() OVER (PARTITION BY customer_id ORDER BY copies DESC, customer_name, city, state, membership)
    UNION ALL BY NAME
    SELECT DISTINCT customer_id, true AS is_inferred
    FROM fact_sales ANTI JOIN dim_customer USING (customer_id) WHERE customer_id IS NOT NULL
"""


def conformed_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customer dimension with exactly one row per customer ID found in the dimension or the fact table."""
    conformed = modelling.conform_dimension(
        read_star(spark, data_dir, "fact_sales"), CUSTOMER
    )
    return open_warehouse(spark, output).table(CUSTOMER.table).create(conformed)
