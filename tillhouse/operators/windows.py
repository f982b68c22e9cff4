"""Global window functions that avoid moving the whole table into a single partition.

A window with no ``partitionBy`` runs in a single task. Instead, :mod:`~tillhouse.operators.slots` range-partitions
the table, and each partition's window result is offset by the preceding row count or sum. The output is sorted.

The ordered window functions scan their input several times, so pass a stored or pinned table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.slots import RangeBuckets


def number_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Sort by all columns from left to right, nulls last, and prepend a 1-based row number column."""
    buckets = RangeBuckets(df, [F.col(column) for column in df.columns])
    row_number = (
        buckets.rows_before()
        + buckets.rows_in_earlier_pieces()
        + F.row_number().over(buckets.window())
    )
    return buckets.shuffle_identical_ties().select(
        row_number.alias(output_col), *df.columns
    )


def running_total(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Sort by all columns from left to right, nulls last, and add the cumulative sum of ``measure``.

    Duplicate rows are accumulated one at a time. The sum is null only until the first non-null value.
    """
    buckets = RangeBuckets(df, [F.col(column) for column in df.columns], F.col(measure))
    local_sum = F.sum(measure).over(
        buckets.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier_pieces_sum = F.nullif(buckets.rows_in_earlier_pieces(), F.lit(0)) * F.col(
        measure
    )
    offset = _add_ignoring_nulls(
        buckets.sum_before(), earlier_pieces_sum.cast(buckets.sum_type)
    )
    summed = buckets.shuffle_identical_ties().withColumn(output_col, local_sum)
    return summed.select(
        *df.columns,
        _add_ignoring_nulls(offset, F.col(output_col))
        .cast(buckets.sum_type)
        .alias(output_col)
    )


def rank_by(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Rank rows by a numeric ``measure``, descending with nulls last. Ties share a rank and leave a gap after it."""
    buckets = RangeBuckets(df, [-F.col(measure)])
    rank = buckets.rows_before() + F.rank().over(buckets.window())
    return buckets.shuffle_differing_ties().select(*df.columns, rank.alias(output_col))


def with_average(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add the unrounded global mean of ``measure`` to every row."""
    mean = df.agg(F.try_divide(F.sum(measure).cast("double"), F.count(measure)))
    return df.withColumn(output_col, mean.scalar())


def above_average(df: DataFrame, measure: str) -> DataFrame:
    """Return rows whose ``measure`` is strictly above the mean. The comparison avoids division, so it is exact."""
    totals = df.agg(
        F.struct(F.sum(measure).alias("sum"), F.count(measure).alias("count"))
    ).scalar()
    return df.filter(F.col(measure) * totals["count"] > totals["sum"])


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as ``sum`` does."""
    return F.coalesce(left + right, left, right)
