"""SCD Type 2 customer history, and point-in-time attribution of sales to customer versions.

Both sides are first reduced to one row per customer and day, so a window partition is bounded by the customer's
number of days, regardless of how many rows that customer has.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.literals import literal_row
from tillhouse.functions.measures import money_sum
from tillhouse.operators.joins import reduce_hot_key_rows
from tillhouse.operators.merge import latest_per_key
from tillhouse.session import get_parallelism

TRACKED = ["city", "state", "membership"]


def customer_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a customer's :data:`TRACKED` values are unchanged.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the current version. Only the last change
    recorded each day is kept, and changes without a customer or date are ignored. Comparisons are null-safe.

    All steps share one shuffle by customer. Only hot keys are deduplicated to one change per day before it.
    """
    dated = changes.dropna(subset="effective_date").withColumnRenamed(
        "effective_date", "valid_from"
    )
    dated = dated.select("customer_id", "valid_from", "change_id", *TRACKED)
    deduplicate_daily = partial(
        latest_per_key, key="customer_id", order=["change_id"], within=["valid_from"]
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    tracked_values = F.struct(*TRACKED)
    return (
        deduplicate_daily(
            _repartition_by_customer(
                reduce_hot_key_rows(dated, "customer_id", deduplicate_daily)
            )
        )
        .withColumn(
            "_is_new", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("_is_new")
        .select(
            "customer_id",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            *TRACKED
        )
    )


def sales_by_version(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Return sale count, units and revenue per version, plus a row with a null version for unmatched sales.

    To avoid a range join, versions and daily totals are sorted together and the latest version is forward-filled
    onto each total. Versions that are already bucketed by customer are sorted without a shuffle.
    """
    daily_totals = sales.groupBy("customer_id", F.col("sale_date").alias("_day")).agg(
        F.count("*").alias("_sales"),
        F.sum("quantity").alias("_units"),
        F.sum("total_amount").alias("_revenue"),
    )
    daily_totals = daily_totals.union(
        literal_row(sales.sparkSession, daily_totals.schema, {})
    )
    version_starts = versions.select(
        "customer_id",
        F.col("valid_from").alias("_day"),
        F.struct("*").alias("_version"),
    )
    window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_first("_day"), F.isnull("_version")
    )
    effective_version = F.last("_version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _repartition_by_customer(daily_totals)
        .unionByName(_repartition_by_customer(version_starts), allowMissingColumns=True)
        .select(effective_version.alias("_version"), "_sales", "_units", "_revenue")
        .groupBy(*[F.col("_version")[name].alias(name) for name in versions.columns])
        .agg(
            F.coalesce(F.sum("_sales"), F.lit(0)).alias("sale_count"),
            F.sum("_units").alias("units_sold"),
            money_sum("_revenue").alias("revenue"),
        )
    )


def _repartition_by_customer(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to match a table bucketed by customer. Spark skips the shuffle if it already matches."""
    return df.repartition(get_parallelism(df.sparkSession), "customer_id")
