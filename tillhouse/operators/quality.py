"""Data quality checks for primary keys, foreign keys and totals. None are enforced on write, so they run as queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.operators.joins import skew_join, skew_join_all, stack
from tillhouse.operators.star import (
    BRANCH,
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    Dimension,
    Star,
)
from tillhouse.schemas import FACT_GRAIN

ARRIVAL_FLAGS = [
    "missing_sale_id",
    "unknown_customer",
    "unknown_product",
    "unknown_branch",
]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    row_count = F.count("*").alias("row_count")
    return stack(
        df.agg(F.lit(name).alias("table_name"), row_count)
        for name, df in tables.items()
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``record_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("record_count"))
        .filter(F.col("record_count") > 1)
    )


def find_orphan_sales(star: Star, dimension: Dimension) -> DataFrame:
    """Return the ``sale_id`` and foreign key of each sale whose key is null or missing from the dimension."""
    sales = star.sales.select("sale_id", dimension.key)
    return skew_join(
        sales, _known_keys(star, dimension), dimension.key, "left_anti"
    ).select(*sales.columns)


def flag_arrivals(star: Star) -> DataFrame:
    """Add the ``ARRIVAL_FLAGS`` columns to each sale. A flag is true if its check fails and is never null."""
    flagged = flag_unknown_keys(star, (CUSTOMER, PRODUCT, BRANCH)).withColumn(
        "missing_sale_id", F.isnull("sale_id")
    )
    return flagged.select(*star.sales.columns, *ARRIVAL_FLAGS)


def flag_unknown_keys(star: Star, dimensions: Sequence[Dimension]) -> DataFrame:
    """Add ``unknown_<dimension>`` flags for null or unmatched foreign keys, without dropping or duplicating sales."""
    flags = {dimension: f"unknown_{dimension.name}" for dimension in dimensions}
    lookups = {
        dim.key: _known_keys(star, dim).withColumn(flag, F.lit(False))
        for dim, flag in flags.items()
    }
    return skew_join_all(star.sales, lookups, "left").fillna(True, list(flags.values()))


def check_constraints(star: Star) -> DataFrame:
    """Count checked rows, null-key rows and violations for each primary key, each foreign key and the fact grain."""
    return stack(
        [
            *(
                _check_unique(f"pk_{d.name}", star.members(d), [d.key])
                for d in DIMENSIONS
            ),
            _check_unique("pk_sale", star.sales, ["sale_id"]),
            _check_foreign_keys(star),
            _check_unique("grain", star.sales, FACT_GRAIN),
        ]
    )


def reconcile_revenue(star: Star) -> DataFrame:
    """Reconcile each dimension's reported revenue against the fact table total.

    A report drops sales with unmatched keys and counts a sale once per matching dimension row:
    ``report_revenue = fact_revenue - dropped_revenue + repeated_revenue``.
    """
    amount = F.col("_measure")
    match_count = F.col("_members")
    return _group_keys_by_dimension(
        star, F.col("total_amount"), "dimension_name", [d.table for d in DIMENSIONS]
    ).agg(
        money_sum_or_zero(amount).alias("fact_revenue"),
        money_sum_or_zero(F.when(match_count.isNull(), amount)).alias(
            "dropped_revenue"
        ),
        money_sum_or_zero(amount * (match_count - 1)).alias("repeated_revenue"),
        money_sum_or_zero(amount * match_count).alias("report_revenue"),
    )


def dimension_conflicts(star: Star) -> DataFrame:
    """Find conflicting attributes per dimension key. ``versions`` counts the distinct values, including null."""

    def unpivot_duplicates(dimension: Dimension) -> DataFrame:
        members = star.members(dimension)
        key = dimension.key
        attributes = [
            F.col(name).cast("string").alias(name)
            for name in members.columns
            if name != key
        ]
        id_cols = [
            F.lit(dimension.table).alias("dimension_name"),
            F.col(key).alias("member_id"),
        ]
        duplicates = skew_join(
            members, find_duplicate_keys(members, [key]), key, "left_semi"
        )
        return duplicates.select(*id_cols, *attributes).unpivot(
            ["dimension_name", "member_id"], None, "attribute", "value"
        )

    per_attribute = stack(map(unpivot_duplicates, DIMENSIONS)).groupBy(
        "dimension_name", "member_id", "attribute"
    )
    return per_attribute.agg(
        F.count_distinct(F.struct("value")).alias("versions")
    ).filter(F.col("versions") > 1)


def _known_keys(star: Star, dimension: Dimension) -> DataFrame:
    return star.members(dimension).select(dimension.key).distinct()


def _check_unique(check_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_null_count = F.call_function("count", *keys)
    return df.agg(
        F.lit(check_name).alias("check_name"),
        F.count("*").alias("rows_checked"),
        (F.count("*") - non_null_count).alias("null_rows"),
        (non_null_count - F.count_distinct(*keys)).alias("violations"),
    )


def _check_foreign_keys(star: Star) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_measure"))), F.lit(0))

    is_null = F.col("_key").isNull()
    return _group_keys_by_dimension(
        star, F.lit(1), "check_name", [f"fk_{d.name}" for d in DIMENSIONS]
    ).agg(
        count_where(F.lit(True)).alias("rows_checked"),
        count_where(is_null).alias("null_rows"),
        count_where(~is_null & F.col("_members").isNull()).alias("violations"),
    )


def _group_keys_by_dimension(
    star: Star, measure: Column, label_col: str, labels: Sequence[str]
) -> GroupedData:
    """Group per-key totals by dimension, labelled in ``label_col``, using one scan of the sales and no join.

    Each group has one row per ``_key``, with the summed sales ``_measure`` and the number of matching dimension
    rows in ``_members``. Either is null if its side has no rows for the key.
    """
    keys = F.posexplode(F.array(*[dimension.key for dimension in DIMENSIONS])).alias(
        "_dimension", "_key"
    )
    members = stack(
        star.members(dimension).selectExpr(
            f"{index} AS _dimension", f"{dimension.key} AS _key", "1 AS _members"
        )
        for index, dimension in enumerate(DIMENSIONS)
    )
    # Add a placeholder row per dimension so that empty tables still produce a group.
    placeholders = star.sales.sparkSession.range(
        len(DIMENSIONS), numPartitions=1
    ).selectExpr("int(id) AS _dimension")
    return (
        star.sales.select(keys, measure.alias("_measure"))
        .unionByName(members.dropna(subset="_key"), allowMissingColumns=True)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("_dimension", "_key")
        .agg(F.sum("_measure").alias("_measure"), F.sum("_members").alias("_members"))
        .groupBy(F.get(F.lit(labels), "_dimension").alias(label_col))
    )
