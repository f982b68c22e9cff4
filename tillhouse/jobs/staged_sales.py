"""Apply loaded sales files to the logged ``sales`` table. Each load is applied once and affects only its own ids."""

from pyspark.sql import functions as F

from tillhouse.operators.changes import DELETE, INSERT, as_changes, replay_changes
from tillhouse.operators.joins import skew_join
from tillhouse.operators.logged_table import Batch, LoggedTable
from tillhouse.operators.merge import latest_per_key, merge
from tillhouse.operators.sieve import in_key_ranges
from tillhouse.sources.feeds import NEW_SALES, SALES_HISTORY
from tillhouse.sources.loader import LINEAGE_COLUMNS
from tillhouse.sources.warehouse import Warehouse

TEST_CLONE = "sales_test"


def open_loaded_sales(warehouse: Warehouse) -> LoggedTable:
    """Return the sales table, initializing it from the first historical load if it does not exist."""
    sales = LoggedTable(warehouse, "sales")
    history = warehouse.table(SALES_HISTORY.table)
    return (
        sales
        if sales.exists()
        else sales.create(history.read().schema, history.paths()[:1])
    )


def staging_label(load_label: str) -> str:
    """Return the label of the batch that merges the given load of new sales."""
    return f"staging-{load_label}"


def merge_staged(sales: LoggedTable, load_label: str) -> Batch:
    """Upsert one load of new sales. A late-arriving file never overwrites records from files whose names sort later."""
    if staging_label(load_label) in sales.labels():
        return sales.batch(staging_label(load_label))
    staging = sales.warehouse.table(NEW_SALES.table)
    staged_df = staging.written(load_label)
    version = staging.version_of(load_label)
    if len(staging.paths(version)) > 1:
        # When a load arrives in order, this predicate prunes all previous loads.
        is_newer = F.col("file_name") >= staged_df.agg(F.min("file_name")).first()[0]
        newer_df = staging.read(version - 1).filter(is_newer)
        staged_df = staged_df.unionByName(
            skew_join(
                newer_df, staged_df.select("sale_id").distinct(), "sale_id", "left_semi"
            )
        )
    return sales.merge(staged_df, "sale_id", LINEAGE_COLUMNS, staging_label(load_label))


def insert_late_history(sales: LoggedTable) -> None:
    """Backfill historical loads that were not in the initial table, applying updates already merged from staging."""
    history, staging = (
        sales.warehouse.table(feed.table) for feed in (SALES_HISTORY, NEW_SALES)
    )
    for load_label in history.labels():
        insert_label = f"history-{load_label}"
        version = history.version_of(load_label)
        if insert_label in sales.labels() or sales.started_with(
            history.paths(version)[-1]
        ):
            continue
        backfill_df = history.written(load_label)
        if staging.exists():
            ids_df = backfill_df.select("sale_id").distinct()
            range_filter = in_key_ranges(ids_df)
            staged_df = skew_join(
                staging.read().filter(range_filter), ids_df, "sale_id", "left_semi"
            )
            # A staged sale with no prior history was already inserted once; subtract that row to avoid a duplicate.
            inserted_df = latest_per_key(staged_df, "sale_id", LINEAGE_COLUMNS).select(
                *backfill_df.columns
            )
            if history.paths(version - 1):
                prior_ids_df = (
                    history.read(version - 1)
                    .filter(range_filter)
                    .select("sale_id")
                    .distinct()
                )
                inserted_df = inserted_df.join(prior_ids_df, "sale_id", "left_anti")
            updated_df = as_changes(
                merge(backfill_df, staged_df, "sale_id", LINEAGE_COLUMNS), INSERT
            )
            backfill_df = replay_changes(
                updated_df.unionByName(as_changes(inserted_df, DELETE)),
                backfill_df.columns,
            )
        sales.insert(backfill_df, insert_label)
