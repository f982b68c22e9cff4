"""Explicit schemas for the retail and food tables. Schema inference is never used.

Keys are declared but never enforced on write; :mod:`tillhouse.operators.quality` checks them with queries.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

BIGINT = LongType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def without_length_limits(schema: StructType) -> StructType:
    """Return the storage schema, with VARCHAR replaced by STRING. Lengths are validated only on load."""
    return layout(
        **{
            f.name: StringType() if isinstance(f.dataType, VarcharType) else f.dataType
            for f in schema
        }
    )


CUSTOMERS = layout(
    customer_id=BIGINT,
    customer_name=VarcharType(100),
    city=VarcharType(100),
    state=VarcharType(100),
    membership=VarcharType(100),
)
PRODUCTS = layout(
    product_id=BIGINT,
    product_name=VarcharType(100),
    category=VarcharType(100),
    brand=VarcharType(100),
    price=MONEY,
)
BRANCHES = layout(
    branch_id=BIGINT,
    branch_name=VarcharType(100),
    city=VarcharType(50),
    state=VarcharType(50),
    region=VarcharType(50),
    manager_name=VarcharType(100),
)
CALENDAR = layout(
    date_id=BIGINT,
    calendar_date=DateType(),
    day_no=BIGINT,
    day_name=VarcharType(20),
    week_no=BIGINT,
    month_name=VarcharType(20),
    quarter_name=VarcharType(10),
    year_no=BIGINT,
    is_weekend=VarcharType(10),
)
FACT_SALES = layout(
    sale_id=BIGINT,
    customer_id=BIGINT,
    product_id=BIGINT,
    branch_id=BIGINT,
    date_id=BIGINT,
    quantity=BIGINT,
    total_amount=MONEY,
)
SALES = layout(
    sale_id=BIGINT,
    customer_id=BIGINT,
    product_id=BIGINT,
    branch_id=BIGINT,
    quantity=BIGINT,
    sale_date=DateType(),
    total_amount=MONEY,
)
ARRIVALS = StructType(
    [*layout(arrival_id=BIGINT, arrived_at=TimestampNTZType()), *SALES]
)
SALES_CHANGES = StructType(
    [
        *layout(
            change_id=BIGINT,
            batch_no=BIGINT,
            change_action=StringType(),
            is_update=BooleanType(),
        ),
        *SALES,
    ]
)

CUSTOMER_CHANGES = layout(
    change_id=BIGINT,
    customer_id=BIGINT,
    effective_date=DateType(),
    customer_name=StringType(),
    city=StringType(),
    state=StringType(),
    membership=StringType(),
)
FOOD_CUSTOMERS = layout(
    customer_id=BIGINT,
    first_name=VarcharType(50),
    last_name=VarcharType(50),
    email=VarcharType(100),
    phone=VarcharType(20),
    address=VarcharType(100),
)
FOOD_ITEMS = layout(
    food_id=BIGINT,
    food_name=VarcharType(100),
    price=MONEY,
    category=VarcharType(50),
    availability=VarcharType(20),
)
FOOD_ORDERS = layout(
    order_id=BIGINT,
    customer_id=BIGINT,
    food_id=BIGINT,
    quantity=BIGINT,
    order_date=TimestampNTZType(),
    status=VarcharType(30),
    total_amount=MONEY,
)

STAGE_LINES = layout(
    folder=StringType(), file_name=StringType(), line_no=BIGINT, line_text=StringType()
)

SALE_COLUMNS = SALES.fieldNames()
# Sort order for deduplicating arrivals of the same sale: the last record is kept.
ARRIVAL_ORDER_COLUMNS = ["arrived_at", "arrival_id"]
# A fact row is one product sold to one customer at one branch on one date.
FACT_GRAIN = ["customer_id", "product_id", "branch_id", "date_id"]
