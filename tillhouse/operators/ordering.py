"""Sorting and top-k selection. Nulls sort last in both directions, and ties are broken deterministically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort rows by ``keys`` in ascending order.

    Spark sends all rows with equal sort keys to one task. Adding the input partition ID as the final sort key lets
    a hot key span several tasks.
    """
    return df.orderBy(*[F.asc_nulls_last(key) for key in keys], F.spark_partition_id())


def ranking_order(df: DataFrame, measure: str) -> list[Column]:
    """Build sort expressions: ``measure`` descending, then the other columns ascending from left to right."""
    return [
        F.desc_nulls_last(measure),
        *[F.asc_nulls_last(name) for name in df.columns if name != measure],
    ]


def sort_by_measure_desc(df: DataFrame, measure: str) -> DataFrame:
    """Sort rows by :func:`ranking_order`."""
    return df.orderBy(*ranking_order(df, measure))


def top_k(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by :func:`ranking_order`. Each task keeps only its local top ``k``."""
    return sort_by_measure_desc(df, measure).limit(k)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], measure: str, k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows per group by :func:`ranking_order`, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*ranking_order(df, measure))
    )
    return df.withColumn("place", rank).filter(F.col("place") <= k)
