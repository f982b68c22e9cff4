"""Expand rows with a count column into repeated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_parallelism

COPIES_PER_CHUNK = 100_000


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Rows without a positive count are omitted.

    Counts above ``chunk`` are first split into chunks and repartitioned across all tasks, so no single task has
    to write every copy of a row. The other rows are not shuffled.
    """
    count = F.col(count_col)
    unchunked = df.filter(count.between(1, chunk))
    chunked = (
        df.filter(count > chunk)
        .withColumn("_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk))))
        .repartition(get_parallelism(df.sparkSession), "_done", *df.columns)
        .withColumn(count_col, F.least(count - F.col("_done"), F.lit(chunk)))
        .drop("_done")
    )
    return (
        unchunked.unionByName(chunked)
        .withColumn(count_col, F.explode(F.array_repeat(F.lit(0), count.cast("int"))))
        .drop(count_col)
    )
