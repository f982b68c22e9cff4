"""Prefilter a large table by a set of keys without shuffling the table.

The keys are hashed into a Bloom filter: a table of 64-bit words, where each key sets three bits in one word. The
word count is set by the session's broadcast threshold, so the filter can be broadcast regardless of the key count.

``keys_df`` always has a single column, named after the key column in ``df``. Null keys never match.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.joins import fits_broadcast, skew_join
from tillhouse.session import get_broadcast_threshold

# At this load the false positive rate is about one third, so the filter no longer justifies a second scan.
MAX_KEYS_PER_WORD = 24
MAX_KEY_RANGES = 32

_BYTES_PER_WORD = 16


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches. Rows with the same key stay together."""
    if _fits_bloom_filter(keys_df):
        return _join_bloom_filter(df, keys_df, "left_semi"), _join_bloom_filter(
            df, keys_df, "left_anti"
        )
    has_key = F.col(keys_df.columns[0]).isNotNull()
    return df.filter(has_key), df.filter(~has_key)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all matching rows plus a few false positives. Fall back to a semi join if there are too many keys."""
    if _fits_bloom_filter(keys_df):
        return _join_bloom_filter(df, keys_df, "left_semi")
    return skew_join(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *df.columns
    )


def in_key_ranges(keys_df: DataFrame) -> Column:
    """Build a range predicate covering the given integer keys, so a Parquet scan can skip pages without them."""
    (field,) = keys_df.schema
    key = F.col(field.name)
    if not isinstance(field.dataType, IntegralType):
        return key.isNotNull()
    bounds = keys_df.agg(
        F.struct(F.min(key).alias("low"), F.max(key).alias("high"))
    ).scalar()
    bucket = F.width_bucket(
        key, bounds["low"], bounds["high"] + 1.0, F.lit(MAX_KEY_RANGES)
    )
    ranges = (
        keys_df.dropna()
        .withColumn("_stretch", bucket)
        .groupBy("_stretch")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, [key.between(low, high) for _, low, high in ranges], F.lit(False)
    )


def _words(keys_df: DataFrame) -> int:
    return get_broadcast_threshold(keys_df.sparkSession) // _BYTES_PER_WORD


def _fits_bloom_filter(keys_df: DataFrame) -> bool:
    return _words(keys_df) > 0 and (
        fits_broadcast(keys_df)
        or keys_df.count() <= _words(keys_df) * MAX_KEYS_PER_WORD
    )


def _join_bloom_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    (key,) = keys_df.columns
    key_hash = (
        f"xxhash64(try_cast(`{key}` AS {df.schema[key].dataType.simpleString()}))"
    )
    word_index = f"pmod({key_hash}, {_words(keys_df)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_df = (
        keys_df.dropna()
        .groupBy(F.expr(word_index).alias("_word"))
        .agg(F.expr(f"bit_or({mask})").alias("_bits"))
    )
    may_match = F.expr(
        f"`{key}` IS NOT NULL AND _word = {word_index} AND (~_bits & ({mask})) = 0"
    )
    return df.join(F.broadcast(bloom_df), may_match, how)
