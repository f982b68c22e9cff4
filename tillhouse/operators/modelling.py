"""Dimensional model maintenance: the calendar, date keys, fact table grain and conformed dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes, date_range
from tillhouse.functions.measures import money_sum
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.star import Dimension, Star
from tillhouse.operators.windows import number_rows
from tillhouse.schemas import FACT_GRAIN, FACT_SALES
from tillhouse.session import pin


def missing_calendar_days(calendar: DataFrame, years_ahead: int = 2) -> DataFrame:
    """Generate rows that fill the calendar's gaps and extend it to the end of its last year plus ``years_ahead``.

    New IDs are assigned in date order, continuing from the calendar's maximum ``date_id``.
    """
    day = F.col("calendar_date")
    end_date = F.make_date(F.year(F.max(day)) + years_ahead, F.lit(12), F.lit(31))
    date_span = calendar.agg(date_range(F.min(day), end_date).alias("days"))
    expected_dates = date_span.select(F.explode("days").alias("calendar_date"))
    missing_dates = expected_dates.join(
        calendar.select(day).distinct(), "calendar_date", "left_anti"
    )
    max_id = calendar.agg(F.coalesce(F.max("date_id"), F.lit(0))).scalar()
    numbered = number_rows(pin(missing_dates), "date_id")
    return numbered.withColumns(
        {"date_id": F.col("date_id") + max_id, **calendar_attributes(day)}
    )


def with_date_id(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Look up each sale's ``date_id``, using the smallest for duplicate calendar dates and null for missing ones."""
    date_ids = calendar.groupBy(F.col("calendar_date").alias("sale_date")).agg(
        F.min("date_id").alias("date_id")
    )
    return skew_join(sales, date_ids, "sale_date", "left").select(
        *sales.columns, "date_id"
    )


def build_fact(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one fact row per sale, with its date key."""
    return with_date_id(sales, calendar).select(*FACT_SALES.names)


def consolidate_grain(facts: DataFrame) -> DataFrame:
    """Drop exact duplicates from repeated loads, then aggregate to one row per customer, product, branch and date."""
    return (
        facts.distinct()
        .groupBy(*FACT_GRAIN)
        .agg(
            F.min("sale_id").alias("first_sale_id"),
            F.count("*").alias("source_rows"),
            F.sum("quantity").alias("quantity"),
            money_sum("total_amount").alias("total_amount"),
        )
    )


def deduplicate_dimension(members: DataFrame, key: str) -> DataFrame:
    """Keep the most frequent row for each non-null dimension key, breaking ties by ascending column values."""
    version_counts = (
        members.dropna(subset=key)
        .groupBy(*members.columns)
        .agg(F.count("*").alias("_rows"))
    )
    return top_per_group(version_counts, [key], "_rows").select(*members.columns)


def conform_dimension(star: Star, dimension: Dimension) -> DataFrame:
    """Conform a dimension so that joins neither duplicate nor drop sales with a non-null key.

    Applies :func:`deduplicate_dimension` and adds an ``is_inferred`` row with null attributes per orphaned sales key.
    """
    key = dimension.key
    members = star.members(dimension)
    deduplicated = deduplicate_dimension(members, key).withColumn(
        "is_inferred", F.lit(False)
    )
    orphan_keys = (
        star.sales.select(key)
        .dropna()
        .distinct()
        .join(members.select(key).distinct(), key, "left_anti")
    )
    return deduplicated.unionByName(
        orphan_keys.withColumn("is_inferred", F.lit(True)), allowMissingColumns=True
    )
