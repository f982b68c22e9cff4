"""Range-partition a table into buckets of similar size, with the row count and sum preceding each bucket.

``repartitionByRange`` does not expose its range bounds, so computing prefix sums would require materializing the
sorted table and shuffling it again. This module samples the sort key to choose the bounds instead. A *bucket*
(the ``_slot`` column) is either a single boundary value or the range between two::

    key     ... 6 | 7 7 7 7 7 7 | 8 ... 41 | 42 | 43 ...
    bucket    0   |      1      |    2     | 3  |   4

One aggregation counts and sums each bucket, and one shuffle assigns the buckets to partitions in order. A heavily
skewed key is bound to become a boundary value. Its bucket contains only ties and is split into *pieces* of the
target partition size. Sampling affects only load balancing, never the result.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType

from tillhouse.operators.copies import repeat_rows
from tillhouse.schemas import BIGINT
from tillhouse.session import get_parallelism

MIN_ROWS_PER_PIECE = 20_000
SAMPLES_PER_PIECE = 100
MAX_SAMPLES = 1_000_000

_FULL_PRECISION = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class _RangeBucket:
    rows: int
    rows_before: int
    sum_before: Decimal | int | None
    first_partition: int
    pieces: int


class RangeBuckets:
    """A table split into range buckets by ``order``, ascending with nulls last. The input is scanned several times."""

    def __init__(
        self, rows: DataFrame, order: Sequence[Column], measure: Column | None = None
    ):
        self._order, self._columns = order, rows.columns
        row_count = rows.count()
        self._piece_rows = max(
            MIN_ROWS_PER_PIECE,
            math.ceil(row_count / get_parallelism(rows.sparkSession)),
        )
        num_ranges = math.ceil(row_count / self._piece_rows)
        self._rows = _with_range_bucket(rows, order, row_count, num_ranges)

        stats = self._rows.groupBy("_slot").agg(
            F.count("*"), F.sum(F.lit(0) if measure is None else measure)
        )
        self.sum_type = stats.schema[-1].dataType
        # Safe to collect: at most two rows per cluster task.
        self._slots = _assign_partitions(
            sorted(stats.collect()) if num_ranges > 1 else [(0, row_count, None)],
            self._piece_rows,
        )

    def rows_before(self) -> Column:
        """After a shuffle, return the row count preceding a row's partition, or the first piece of its bucket."""
        return F.col("_rows_before")

    def sum_before(self) -> Column:
        """Return the sum of the measure over the rows counted by :meth:`rows_before`."""
        return F.col("_sum_before")

    def rows_in_earlier_pieces(self) -> Column:
        """After :meth:`shuffle_identical_ties`, return the number of a row's duplicates in earlier partitions."""
        return F.col("_piece").cast("long") * self._piece_rows

    def window(self) -> WindowSpec:
        """Return a window over each shuffled partition. It needs no extra shuffle and leaves the table sorted."""
        return Window.partitionBy("_partition").orderBy(
            *[key.asc_nulls_last() for key in self._order]
        )

    def shuffle_differing_ties(self) -> DataFrame:
        """Repartition by bucket, salting tied rows with a hash of their columns and source partition."""
        salt = F.pmod(
            F.hash(*self._columns, F.spark_partition_id()), self._of_slot("pieces")
        )
        return self._shuffle(self._rows.withColumn("_piece", salt))

    def shuffle_identical_ties(self) -> DataFrame:
        """Repartition by bucket, regenerating the duplicate rows of skewed buckets in pieces of exact size."""
        skewed_ids = [
            bucket_id for bucket_id, bucket in self._slots.items() if bucket.pieces > 1
        ]
        unsplit_df = self._rows.withColumn("_piece", F.lit(0))
        if not skewed_ids:
            return self._shuffle(unsplit_df)
        is_skewed = F.col("_slot").isin(skewed_ids)
        remaining_rows = self._of_slot("rows") - self.rows_in_earlier_pieces()
        pieces_df = (
            self._rows.filter(is_skewed)
            .distinct()
            .withColumn(
                "_piece", F.explode(F.sequence(F.lit(0), self._of_slot("pieces") - 1))
            )
            .withColumn("_copies", F.least(remaining_rows, F.lit(self._piece_rows)))
        )
        return self._shuffle(
            unsplit_df.filter(~is_skewed).unionByName(repeat_rows(pieces_df, "_copies"))
        )

    def _shuffle(self, rows: DataFrame) -> DataFrame:
        assigned_df = rows.withColumn(
            "_partition", self._of_slot("first_partition") + F.col("_piece")
        )
        # With a single partition Spark would warn of an unpartitioned window, though the table is known to be small.
        num_partitions = max(
            2,
            *(
                bucket.first_partition + bucket.pieces
                for bucket in self._slots.values()
            ),
        )
        return (
            assigned_df.repartitionById(num_partitions, "_partition")
            .withColumn("_rows_before", self._of_slot("rows_before", BIGINT))
            .withColumn("_sum_before", self._of_slot("sum_before", self.sum_type))
        )

    def _of_slot(self, field_name: str, data_type: DataType = IntegerType()) -> Column:
        """Look up a ``_RangeBucket`` field for each row's bucket."""
        values = [
            getattr(self._slots.get(bucket_id), field_name, None)
            for bucket_id in range(max(self._slots) + 1)
        ]
        return F.get(
            _array_literal(json.dumps(values, default=str), data_type), F.col("_slot")
        )


def _assign_partitions(
    bucket_stats: Sequence[tuple], rows_per_piece: int
) -> dict[int, _RangeBucket]:
    """Compute each bucket's partitions, row offset and prefix sum from sorted ``(id, row count, sum)`` tuples."""
    buckets = {}
    next_partition = 0
    rows_before = 0
    sum_before = None
    for bucket_id, row_count, bucket_sum in bucket_stats:
        is_boundary = bucket_id % 2 == 1
        if is_boundary and bucket_id - 1 in buckets and 2 * row_count <= rows_per_piece:
            # Too few ties for a separate partition, so merge them into the preceding range.
            buckets[bucket_id] = replace(buckets[bucket_id - 1], rows=row_count)
        else:
            num_pieces = math.ceil(row_count / rows_per_piece) if is_boundary else 1
            buckets[bucket_id] = _RangeBucket(
                row_count, rows_before, sum_before, next_partition, num_pieces
            )
            next_partition += num_pieces
        rows_before += row_count
        if bucket_sum is not None:
            sum_before = bucket_sum + (sum_before or 0)
    return buckets


def _with_range_bucket(
    rows: DataFrame, order: Sequence[Column], row_count: int, num_ranges: int
) -> DataFrame:
    """Add the bucket id ``_slot`` by binary search over the bounds of ``num_ranges`` similarly sized ranges."""
    if num_ranges <= 1:
        return rows.withColumn("_slot", _evaluate_once(F.lit(0)))
    # Structs compare field by field with nulls first; an is-null flag before each field sorts them last.
    key_fields = [field for column in order for field in (column.isNull(), column)]
    keyed = rows.withColumn(
        "_key", F.struct(*[field.alias(f"k{i}") for i, field in enumerate(key_fields)])
    )
    json_bounds = _sample_range_bounds(keyed.select("_key"), row_count, num_ranges)
    keyed = keyed.withColumn(
        "_cuts",
        _evaluate_once(
            _array_literal(f"[{','.join(json_bounds)}]", keyed.schema["_key"].dataType)
        ),
    )

    # One projection per search step stays in whole-stage codegen, whereas a loop over an array would not.
    key = F.col("_key")
    bounds = F.col("_cuts")
    index = F.col("_below")
    keyed = keyed.withColumn("_below", F.lit(0))
    for step in (1 << bit for bit in reversed(range(len(json_bounds).bit_length()))):
        keyed = keyed.withColumn(
            "_below",
            index + F.when(F.get(bounds, index + (step - 1)) < key, step).otherwise(0),
        )
    bucket_id = 2 * index + F.get(bounds, index).eqNullSafe(key).cast("int")
    return keyed.select(*rows.columns, _evaluate_once(bucket_id).alias("_slot"))


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so the optimizer does not inline it into every expression that uses it."""
    return F.explode(F.array(value))


def _sample_range_bounds(
    keys_df: DataFrame, row_count: int, num_ranges: int
) -> list[str]:
    """Return distinct, evenly spaced keys from a sorted sample of bounded size, as JSON strings."""
    sample_size = min(num_ranges * SAMPLES_PER_PIECE, MAX_SAMPLES)
    sample_df = (
        keys_df.sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy("_key")
        .limit(2 * sample_size)
    )
    sampled_keys = [
        key for (key,) in sample_df.select(F.to_json("_key", _FULL_PRECISION)).collect()
    ]
    return list(
        dict.fromkeys(
            sampled_keys[len(sampled_keys) * i // num_ranges]
            for i in range(1, num_ranges)
        )
    )


def _array_literal(json_array: str, element_type: DataType) -> Column:
    """Build an array literal from JSON, which reaches the JVM in a single call regardless of its length."""
    return F.from_json(
        F.lit(json_array),
        ArrayType(element_type),
        {"mode": "FAILFAST", **_FULL_PRECISION},
    )
