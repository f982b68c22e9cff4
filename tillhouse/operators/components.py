"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.session import pin, create_scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(high, low)`` with ``high > low``, link each node to the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Each iteration roughly halves path lengths, and the edge count never grows. Neighbours are aggregated to
    their minimum rather than collected, so high-degree nodes stay cheap. Only the last iteration's output is kept.
    """
    spark = edges.sparkSession
    scratch_dir = create_scratch_dir(spark, "links")
    edges = pin(edges, scratch_dir)
    while True:
        with scratch_dir:
            scratch_dir = create_scratch_dir(spark, "links")
            contracted = pin(_contract_edges(edges), scratch_dir)
        edges = contracted.drop("moved")
        if contracted.filter("moved").isEmpty():
            return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    high = F.col("high")
    low = F.col("low")
    min_node = F.col("least")

    def find_min_neighbours(df: DataFrame, node_col: str) -> DataFrame:
        return df.groupBy("high").agg(F.min("low")).toDF(node_col, "least")

    large_star = skew_join(
        edges, find_min_neighbours(edges, "low"), "low", "left"
    ).select(
        high,
        F.coalesce(min_node, low).alias("low"),
        min_node.isNotNull().alias("moved"),
    )
    small_star = skew_join(
        large_star, find_min_neighbours(large_star, "high"), "high", keys_like=edges
    ).select(
        F.when(low == min_node, high).otherwise(low).alias("high"),
        min_node.alias("low"),
        (F.col("moved") | (low != min_node)).alias("moved"),
    )
    return small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))
