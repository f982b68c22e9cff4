"""Merges with data quality checks: pre-merge against the dimensions, or post-merge on the full table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.steps import write_reports
from tillhouse.operators.changes import net_row_counts, count_added_rows
from tillhouse.operators.logged_table import LoggedTable
from tillhouse.operators.merge import merge
from tillhouse.operators.modelling import with_date_id
from tillhouse.operators.quality import (
    ARRIVAL_FLAGS,
    find_duplicate_keys,
    flag_arrivals,
    find_orphan_sales,
    row_counts,
)
from tillhouse.operators.star import CUSTOMER, DATE, PRODUCT, Star
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.session import pin, run_concurrently
from tillhouse.sources.warehouse import Warehouse


def validate_merge(
    warehouse: Warehouse, star: Star, changes_df: DataFrame
) -> DataFrame:
    """Validate the sales after the merge that produced ``changes_df``, and return the record count for each check.

    Writes reports for duplicate ids, sales with an unknown customer, sales with an unknown product, the number of
    new records and the summary counts.
    """
    checks = {
        "duplicate_sale_ids": lambda: find_duplicate_keys(star.sales, ["sale_id"]),
        "missing_customers": lambda: find_orphan_sales(star, CUSTOMER),
        "invalid_products": lambda: find_orphan_sales(star, PRODUCT),
    }
    write_reports(
        warehouse,
        {
            **checks,
            "new_records": lambda: count_added_rows(
                net_row_counts(changes_df, star.sales.columns)
            ),
        },
    )
    counts_df = row_counts(
        {
            "sales_rows": star.sales,
            **{name: warehouse.read(f"report_{name}") for name in checks},
        }
    )
    new_count_df = warehouse.read("report_new_records").select(
        F.lit("new_records"), "new_records"
    )
    return warehouse.table("report_validation").replace(
        counts_df.union(new_count_df).toDF("check_name", "record_count")
    )


def merge_and_validate(
    sales: LoggedTable, arrivals_df: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Merge arrivals, snapshot the table and run :func:`validate_merge`. ``read_table`` loads dimensions by name."""
    changes_df = sales.merge(arrivals_df, "sale_id", ARRIVAL_ORDER_COLUMNS).changes
    return validate_merge(
        sales.warehouse, Star(sales.snapshot(), read_table), changes_df
    )


def merge_valid_arrivals(warehouse: Warehouse, arrivals: Star) -> DataFrame:
    """Upsert the arrivals that pass every check into ``fact_sales``, and return that table.

    A valid arrival has a sale id and a matching customer, product, branch and date in the dimensions. Invalid rows
    go to ``fact_sales_quarantine`` with their ``failed_checks``; rerunning the merge does not duplicate them.
    """
    flags = [*ARRIVAL_FLAGS, "unknown_date"]
    flagged_df = pin(
        with_date_id(flag_arrivals(arrivals), arrivals.members(DATE)).withColumn(
            "unknown_date", F.isnull("date_id")
        )
    )
    is_invalid = F.greatest(*flags)
    failed_checks = F.array_compact(
        F.array(*[F.when(F.col(flag), flag) for flag in flags])
    )
    invalid_df = flagged_df.filter(is_invalid).select(
        *arrivals.sales.columns, failed_checks.alias("failed_checks")
    )

    facts = warehouse.table("fact_sales")
    quarantine = warehouse.table("fact_sales_quarantine")
    if quarantine.exists():
        invalid_df = invalid_df.join(quarantine.read(), "arrival_id", "left_anti")
    merged_df = merge(
        facts.read(), flagged_df.filter(~is_invalid), "sale_id", ARRIVAL_ORDER_COLUMNS
    )
    facts_df, _ = run_concurrently(
        warehouse.spark,
        [lambda: facts.replace(merged_df), lambda: quarantine.append(invalid_df)],
    )
    return facts_df
