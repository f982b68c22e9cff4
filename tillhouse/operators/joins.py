"""Equi-joins that handle data skew by salting hot keys."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import (
    get_broadcast_threshold,
    estimate_size_in_bytes,
    get_parallelism,
)

SAMPLE_FRACTION = 0.001
# A key is hot if it has at least this many rows and would fill half a partition of an evenly distributed table.
HOT_VALUE_ROWS = 100_000
# Salted keys are hash-partitioned, so many small salt buckets are needed to balance the tasks.
SALTS_PER_TASK = 16

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within the session's ``autoBroadcastJoinThreshold``."""
    return estimate_size_in_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def find_hot_keys(rows: DataFrame, value: Column) -> dict:
    """Detect hot keys by sampling and map each to its fraction of the rows, most frequent first.

    Returns at most twice as many keys as the cluster's parallelism. A table small enough to broadcast has no hot
    keys, since a single task can process all of it.
    """
    return _find_hot_keys_per_column(rows, [value])[0]


def reduce_hot_key_rows(
    rows: DataFrame, key: str, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reducer`` to the rows with a hot ``key`` (which may be null), leaving the other rows unchanged.

    The result can then be shuffled by that key without skew. Hot keys are detected by sampling, so downstream
    steps must give the same result whether or not a key's rows were reduced.
    """
    key_hash = _key_hash(rows, [key])
    hot_keys = find_hot_keys(rows, key_hash)
    if not hot_keys:
        return rows
    is_hot = key_hash.isin(list(hot_keys))
    return rows.filter(~is_hot).unionByName(reducer(rows.filter(is_hot)))


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, on, how)``, salting the hot keys of ``rows`` to spread them across tasks.

    Spark broadcasts a small ``lookup``, which makes skew harmless. Otherwise hot keys, including null, are detected
    by sampling. Each gets salts in proportion to its row count, and its ``lookup`` rows are replicated once per
    salt. Sampling only affects partitioning: the result is always exact.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``keys_like`` to sample.
    """
    keys = [on] if isinstance(on, str) else list(on)
    sample_source = rows if keys_like is None else keys_like
    hot_keys = (
        {}
        if fits_broadcast(lookup)
        else find_hot_keys(sample_source, _key_hash(rows, keys))
    )
    return _salted_join(rows, lookup, keys, how, hot_keys)


def skew_join_all(
    rows: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply :func:`skew_join` for each join key and table in ``lookups``, sampling ``rows`` once for all keys."""
    shuffle_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    hot_keys = dict(
        zip(
            shuffle_keys,
            _find_hot_keys_per_column(
                rows, [_key_hash(rows, [key]) for key in shuffle_keys]
            ),
        )
    )
    for key, lookup in lookups.items():
        rows = _salted_join(rows, lookup, [key], how, hot_keys.get(key, {}))
    return rows


def _find_hot_keys_per_column(rows: DataFrame, values: Sequence[Column]) -> list[dict]:
    """Compute :func:`find_hot_keys` for several columns of the same type from a single sample."""
    hot_keys = [{} for _ in values]
    if not values or fits_broadcast(rows):
        return hot_keys
    sample = rows.sample(SAMPLE_FRACTION, seed=0).select(
        F.posexplode(F.array(*values)).alias("place", "value")
    )
    counts = sample.groupBy("place", "value").count()
    share = F.col("count") * len(values) / counts.agg(F.sum("count")).scalar()
    is_hot = (F.col("count") >= HOT_VALUE_ROWS * SAMPLE_FRACTION) & (
        share >= 0.5 / get_parallelism(rows.sparkSession)
    )
    hot_key_stats = (
        counts.filter(is_hot).select("place", "value", share.alias("share")).collect()
    )
    for row in sorted(hot_key_stats, key=lambda row: -row.share):
        hot_keys[row.place][row.value] = row.share
    return hot_keys


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(key).try_cast(rows.schema[key].dataType) for key in keys])


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: Mapping[int, float],
) -> DataFrame:
    """Join with salting. ``hot_keys`` maps each hot :func:`_key_hash` to its fraction of the rows."""
    if how not in _JOIN_TYPES:
        raise ValueError(f"The join type must be one of {_JOIN_TYPES}")
    if not hot_keys:
        return rows.join(lookup, keys, how)

    key_hash = _key_hash(rows, keys)
    total_salts = SALTS_PER_TASK * get_parallelism(rows.sparkSession)
    salts_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)),
        F.lit([math.ceil(share * total_salts) for share in hot_keys.values()]),
    )
    num_salts = F.when(key_hash.isin(list(hot_keys)), salts_by_key[key_hash]).otherwise(
        1
    )
    # Salting by input partition ID spreads even identical rows and, unlike a random salt, is stable across task retries.
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
