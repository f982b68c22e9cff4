"""The star schema and the core aggregation used by nearly all reports."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import partial_totals
from tillhouse.operators.joins import skew_join, skew_join_all
from tillhouse.session import pin


@dataclass(frozen=True)
class Dimension:
    """A dimension whose table name and key column are derived from its name."""

    name: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_id"


CUSTOMER, PRODUCT, BRANCH, DATE = DIMENSIONS = tuple(
    map(Dimension, ("customer", "product", "branch", "date"))
)


def key_totals(facts: DataFrame, key: str, id_col: str = "sale_id") -> DataFrame:
    """Pre-aggregate additive totals per non-null foreign key. Totals that no report uses are never computed."""
    return (
        facts.filter(F.col(key).isNotNull()).groupBy(key).agg(*partial_totals(id_col))
    )


def summarize(
    totals: DataFrame,
    members: DataFrame,
    key: str,
    by: Sequence[str],
    /,
    how: str = "inner",
    **measures: Column,
) -> DataFrame:
    """Join the facts' :func:`key_totals` to a dimension's ``members`` and aggregate the measures per group.

    Equivalent to joining the facts to the dimension and then grouping: unmatched keys are dropped and duplicate
    members count once per row. Pre-aggregating before the shuffle reduces a hot key to one row ahead of the join,
    so the join is no larger than the dimension. With ``how="left"``, members without facts are kept.
    """
    joined = skew_join(members.select(*dict.fromkeys([key, *by])), totals, key, how)
    return joined.groupBy(*by).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


@dataclass(frozen=True)
class Star:
    """A sales fact table, with a date or a ``date_id``, and a reader that loads its dimension tables by name."""

    sales: DataFrame
    read: Callable[[str], DataFrame]
    shared_totals: Mapping[Dimension, DataFrame] = field(default_factory=dict)

    def members(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table."""
        return self.read(dimension.table)

    def totals(self, dimension: Dimension) -> DataFrame:
        """Return the :func:`key_totals` of the sales for one dimension."""
        if dimension in self.shared_totals:
            return self.shared_totals[dimension]
        return key_totals(self.sales, dimension.key)

    def summarize(
        self,
        dimension: Dimension,
        by: Sequence[str],
        how: str = "inner",
        **measures: Column,
    ) -> DataFrame:
        """:func:`summarize` the sales by attributes of one dimension."""
        return summarize(
            self.totals(dimension),
            self.members(dimension),
            dimension.key,
            by,
            how,
            **measures,
        )

    def count_distinct(
        self, dimension: Dimension, by: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Compute the exact distinct count of a sales column, grouped by dimension attributes.

        This shuffles every sale, so two numeric ids replace the group's string attributes to reduce shuffle size.
        """
        key = dimension.key
        # Identify each group by its minimum key and its rank among the groups that share that key.
        members = (
            self.members(dimension)
            .select(key, *by)
            .distinct()
            .withColumn("_first", F.min(key).over(Window.partitionBy(*by)))
            .withColumn(
                "_place", F.dense_rank().over(Window.partitionBy("_first").orderBy(*by))
            )
        )
        joined = skew_join(
            self.sales.select(key, value_col),
            members.select(key, "_first", "_place"),
            key,
        )
        counts = joined.groupBy("_first", "_place").agg(
            F.count_distinct(value_col).alias(output_col)
        )
        return (
            members.filter(F.col(key) == F.col("_first"))
            .join(counts, ["_first", "_place"])
            .select(*by, output_col)
        )

    def enrich(self, attributes: dict[Dimension, Sequence[str]]) -> DataFrame:
        """Join dimension attributes onto each sale. Sales with an unmatched key are dropped."""
        members = {
            dim.key: self.members(dim).select(dim.key, *columns)
            for dim, columns in attributes.items()
        }
        return skew_join_all(self.sales, members)

    def enrich_weighted(self, attributes: dict[Dimension, Sequence[str]]) -> DataFrame:
        """:meth:`enrich` for aggregations: duplicate members increase a sale's ``_weight`` instead of fanning out."""
        count_cols = {dim: f"_{dim.name}_repeats" for dim in attributes}
        members = {
            dim.key: self.members(dim)
            .groupBy(dim.key, *columns)
            .agg(F.count("*").alias(count_cols[dim]))
            for dim, columns in attributes.items()
        }
        weight = math.prod(map(F.col, count_cols.values()), start=F.lit(1))
        return (
            skew_join_all(self.sales, members)
            .withColumn("_weight", weight)
            .drop(*count_cols.values())
        )

    def with_shared_totals(self, *dimensions: Dimension) -> "Star":
        """Return a copy in which all reports on any of ``dimensions`` share a single scan of the sales."""
        keys = [dimension.key for dimension in dimensions]
        totals = pin(
            self.sales.groupingSets([[key] for key in keys], *keys).agg(
                *partial_totals("sale_id")
            )
        )
        measures = totals.columns[len(keys) :]
        shared_totals = {
            dim: totals.dropna(subset=dim.key).select(dim.key, *measures)
            for dim in dimensions
        }
        return replace(self, shared_totals=shared_totals)
