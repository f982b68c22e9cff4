"""Transaction-level and multidimensional sales queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merge import merge
from tillhouse.operators.star import BRANCH, CUSTOMER, PRODUCT, Star
from tillhouse.plans.inputs import read_star, open_warehouse
from tillhouse.plans.statements import MERGE_UPSERT_SQL
from tillhouse.reports import cube, sales
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.sources.tables import read_table

SCAN_TABLE_SQL = "FROM sales_history"


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "sales_history"
) -> DataFrame:
    """Read a full table using its declared schema, for inspection after a load."""
    return read_table(spark, data_dir, table)


TOTAL_REVENUE_SQL = (
    "SELECT sum(total_amount)::DECIMAL(20, 2) AS total_revenue FROM sales_history"
)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue across the sales history."""
    return sales.total_revenue(read_table(spark, data_dir, "sales_history"))


SALE_LOOKUP_SQL = "FROM sales_history WHERE sale_id = 10"


def sale_lookup(spark: SparkSession, data_dir: str, sale_id: int = 10) -> DataFrame:
    """Return all rows with the given ``sale_id``."""
    return sales.sale_lookup(read_table(spark, data_dir, "sales_history"), sale_id)


SORTED_SALES_SQL = """
    SELECT row_number() OVER (ORDER BY sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount)
           AS row_no, *
    FROM sales_history ORDER BY row_no
"""


def sorted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales sorted by sale ID, with row numbers."""
    return sales.sorted_sales(read_table(spark, data_dir, "sales_history"))


RUNNING_TOTAL_SQL = """
    SELECT sale_id, sale_date, total_amount,
           (sum(total_amount) OVER (ORDER BY sale_date, sale_id, total_amount ROWS UNBOUNDED PRECEDING))
               ::DECIMAL(20, 2) AS running_revenue
    FROM sales_history ORDER BY sale_date, sale_id, total_amount
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the running revenue total over the full history."""
    return sales.running_revenue(read_table(spark, data_dir, "sales_history"))


OVERALL_AVERAGE_SQL = """
    SELECT sale_id, sale_date, total_amount,
           (sum(total_amount) OVER ())::DOUBLE / nullif(count(total_amount) OVER (), 0) AS average_sale_amount
    FROM sales_history ORDER BY sale_date
"""


def overall_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the overall average sale amount."""
    return sales.sales_with_average(read_table(spark, data_dir, "sales_history"))


SALES_DETAIL_SQL = """
    SELECT sale_id, customer_name, product_name, category, branch_name, quantity, sale_date, total_amount
    FROM sales_history JOIN dim_customer USING (customer_id) JOIN dim_product USING (product_id)
    JOIN dim_branch USING (branch_id)
"""


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales enriched with customer, product and branch names."""
    return sales.sales_detail(read_star(spark, data_dir, "sales_history"))


SALES_LEADERS_SQL = f"WITH merged AS ({MERGE_UPSERT_SQL}) " + " UNION ALL ".join(f"""
    SELECT '{dim}' AS board, (row_number() OVER (ORDER BY revenue DESC, member_id, member_name))::INT AS place, *
    FROM (
        SELECT {dim}_id AS member_id, {dim}_name AS member_name, sum(quantity)::BIGINT AS quantity_sold,
               sum(total_amount)::DECIMAL(20, 2) AS revenue
        FROM merged JOIN dim_{dim} USING ({dim}_id) GROUP BY ALL
    )
    QUALIFY place <= {limit}
    """ for dim, limit in [("customer", 5), ("product", 5), ("branch", 1)])


def sales_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers, top five products and top branch by revenue after merging the new sales."""
    star = read_star(spark, data_dir, "sales_history")
    merged = merge(star.sales, star.read("new_sales"), "sale_id", ARRIVAL_ORDER_COLUMNS)
    return sales.sales_leaders(
        Star(merged, star.read).with_shared_totals(CUSTOMER, PRODUCT, BRANCH)
    )


SALES_CUBE_SQL = """
    SELECT grouping(year_no, region, category, membership)::INT AS rolled_up, year_no, region, category, membership,
           count(DISTINCT customer_id) AS buyers, count(sale_id) AS transactions,
           sum(quantity)::BIGINT AS units_sold, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_branch USING (branch_id)
    JOIN dim_product USING (product_id) JOIN dim_customer USING (customer_id)
    GROUP BY CUBE (year_no, region, category, membership) HAVING count(*) > 0
"""


def sales_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the sales cube over year, region, category and membership."""
    totals = cube.sales_cube(read_star(spark, data_dir, "fact_sales"))
    return open_warehouse(spark, output).table("sales_cube").create(totals)
