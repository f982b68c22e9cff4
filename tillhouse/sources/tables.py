"""Source tables in a data folder, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas

_TABLE_SCHEMAS = {
    "fact_sales": schemas.FACT_SALES,
    "dim_customer": schemas.CUSTOMERS,
    "dim_product": schemas.PRODUCTS,
    "dim_branch": schemas.BRANCHES,
    "dim_date": schemas.CALENDAR,
    "sales_history": schemas.SALES,
    "new_sales": schemas.ARRIVALS,
    "sales_changes": schemas.SALES_CHANGES,
    "customer_changes": schemas.CUSTOMER_CHANGES,
    "food_orders": schemas.FOOD_ORDERS,
    "food_customers": schemas.FOOD_CUSTOMERS,
    "food_items": schemas.FOOD_ITEMS,
    "stage_lines": schemas.STAGE_LINES,
}
TABLE_NAMES = tuple(_TABLE_SCHEMAS)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def get_table_schema(name: str) -> StructType:
    """Return a table's storage schema: its declared schema without string length limits."""
    return schemas.without_length_limits(_TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full source table using its declared schema."""
    return spark.read.schema(get_table_schema(name)).parquet(
        get_table_path(data_dir, name)
    )
