"""CSV feed definitions: the stage location, file format and target table of each feed."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import StructField, StructType

from tillhouse import schemas


@dataclass(frozen=True)
class CsvFormat:
    """Format options for UTF-8 CSV files with one record per line and optionally double-quoted fields."""

    delimiter: str = ","
    header: bool = True
    null_if: Sequence[str] = ()

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"{self.delimiter!r} cannot separate fields")


@dataclass(frozen=True)
class Feed:
    """A stage folder or single staged file whose CSV fields map to the ``layout`` schema by position.

    With ``keep_origin``, the table also stores each row's source file name and line number. ``absent`` lists the
    columns missing from the files, which are loaded as null.
    """

    folder: str
    table: str
    layout: StructType
    format: CsvFormat = CsvFormat()
    keep_origin: bool = False
    absent: tuple[StructField, ...] = ()

    def delivered_as(
        self,
        folder: str | None = None,
        columns: str | None = None,
        **format_options: object,
    ) -> "Feed":
        """Return a feed for the same table, overriding the folder, ``columns`` (as DDL) or CSV format options."""
        layout = StructType.fromDDL(columns) if columns else self.layout
        full_schema = schemas.without_length_limits(
            StructType([*self.layout, *self.absent])
        )
        missing_fields = tuple(
            field for field in full_schema if field.name not in layout.names
        )
        updated_feed = replace(
            self, folder=folder or self.folder, layout=layout, absent=missing_fields
        )
        return replace(updated_feed, format=replace(self.format, **format_options))

    @property
    def columns(self) -> list[str]:
        return self.layout.fieldNames()

    @property
    def files_table(self) -> str:
        """The name of the load history table, which records the status of each file."""
        return f"{self.table}_files"

    @property
    def rejects_table(self) -> str:
        """The name of the quarantine table for rejected records."""
        return f"{self.table}_rejects"


# The retail systems use three null markers, each of which may be quoted or unquoted.
RETAIL_FORMAT = CsvFormat(null_if=("null", "NULL", ""))

FOOD_CUSTOMERS = Feed("food/customers", "food_customers", schemas.FOOD_CUSTOMERS)
FOOD_ITEMS = Feed("food/items", "food_items", schemas.FOOD_ITEMS)
FOOD_ORDERS = Feed("food/orders", "food_orders", schemas.FOOD_ORDERS)
CUSTOMERS = Feed("retail/customers", "dim_customer", schemas.CUSTOMERS, RETAIL_FORMAT)
PRODUCTS = Feed("retail/products", "dim_product", schemas.PRODUCTS, RETAIL_FORMAT)
BRANCHES = Feed("retail/branches", "dim_branch", schemas.BRANCHES, RETAIL_FORMAT)
CALENDAR = Feed("retail/calendar", "dim_date", schemas.CALENDAR, RETAIL_FORMAT)
FACT_SALES = Feed("retail/fact_sales", "fact_sales", schemas.FACT_SALES, RETAIL_FORMAT)
SALES_HISTORY = Feed(
    "retail/sales_history", "sales_history", schemas.SALES, RETAIL_FORMAT
)
NEW_SALES = Feed(
    "retail/new_sales", "sales_staging", schemas.SALES, RETAIL_FORMAT, keep_origin=True
)

FOOD_FEEDS = (FOOD_ORDERS, FOOD_CUSTOMERS, FOOD_ITEMS)
STAR_SCHEMA_FEEDS = (FACT_SALES, CUSTOMERS, PRODUCTS, BRANCHES, CALENDAR)
ALL_FEEDS = (SALES_HISTORY, NEW_SALES, *FOOD_FEEDS, *STAR_SCHEMA_FEEDS)


def configure_feeds(
    feeds: Iterable[Feed], overrides: Mapping[str, Mapping[str, object]]
) -> tuple[Feed, ...]:
    """Apply ``overrides``, keyed by table name, to each feed using :meth:`Feed.delivered_as`."""
    if unknown_tables := sorted(set(overrides) - {feed.table for feed in ALL_FEEDS}):
        raise ValueError(f"No feed fills the tables {unknown_tables}")
    return tuple(feed.delivered_as(**overrides.get(feed.table, {})) for feed in feeds)
