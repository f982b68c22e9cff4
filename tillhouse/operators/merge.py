"""Upserts by key, returning either the merged table or only the row changes.

The source is deduplicated to the latest row per key by ``order``. That row overwrites every target row with its key,
null values included, so duplicate target keys are preserved; without a match it is inserted once. Null keys never
match: such target rows are kept and all such source rows are inserted.

If the target also has the ``order`` columns, a row is only overwritten by a newer one. Batches can then be merged
in any order with the same result.

For a large target, only rows that might match a source key are shuffled, and hot-key rows never are.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.changes import DELETE, INSERT, as_changes
from tillhouse.operators.copies import repeat_rows
from tillhouse.operators.joins import find_hot_keys, skew_join, stack
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.session import (
    get_broadcast_threshold,
    estimate_size_in_bytes,
    get_parallelism,
)


def latest_per_key(
    rows: DataFrame, key: str, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per non-null key ``within`` each group. Each task deduplicates before the shuffle."""
    if not order:
        raise ValueError(
            "Name the columns that tell which of several rows with one key is the last"
        )
    tiebreakers = [name for name in rows.columns if name not in (key, *order, *within)]
    window = Window.partitionBy(key, *within).orderBy(
        *[F.desc_nulls_last(name) for name in (*order, *tiebreakers)]
    )
    ranked = rows.filter(F.col(key).isNotNull()).withColumn(
        "_place", F.row_number().over(window)
    )
    return ranked.filter(F.col("_place") == 1).drop("_place")


def merge(
    target: DataFrame, source: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the full merged table."""
    candidates, unaffected = _split_merge_candidates(target, source, key)
    pairs = _join_old_and_new(
        candidates, source, key, order, find_hot_keys(target, F.col(key))
    )
    latest = F.when(_is_newer(target, order), F.col("_new")).otherwise(F.col("_old"))
    return stack(
        [
            pairs.select(latest.alias("_row")).select("_row.*"),
            unaffected,
            _null_key_rows(target, source, key),
        ]
    )


def merge_changes(
    target: DataFrame, source: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the net changes the merge makes to the target. Redelivered rows that alter nothing produce no changes."""
    candidates, _ = _split_merge_candidates(target, source, key)
    return merge_matched_changes(
        candidates, source, key, order, find_hot_keys(target, F.col(key))
    )


def merge_matched_changes(
    matched: DataFrame,
    source: DataFrame,
    key: str,
    order: Sequence[str],
    hot_keys: Iterable,
) -> DataFrame:
    """Compute :func:`merge_changes` from the target's ``hot_keys`` and a superset of its rows matching a source key."""
    changes = _pairs_to_changes(
        _join_old_and_new(matched, source, key, order, hot_keys).filter(
            _is_newer(matched, order)
        )
    )
    return changes.unionByName(as_changes(_null_key_rows(matched, source, key), INSERT))


def merge_changes_by_step(
    matched: DataFrame, source: DataFrame, key: str, order: Sequence[str], step_col: str
) -> DataFrame:
    """Return the changes from one merge per source ``step_col`` value, applied in ascending order and tagged with it.

    ``matched`` must include every target row with a source key. Only a key's first step is joined to those rows; each
    later step overwrites the previous step's version, so the cost does not grow with the number of steps.
    """
    row = F.struct(*matched.columns)
    versions = latest_per_key(source, key, order, [step_col]).select(
        key, step_col, row.alias("_new")
    )
    versions = versions.withColumn(
        "_old", F.lag("_new").over(Window.partitionBy(key).orderBy(step_col))
    )
    versions = versions.join(
        matched.groupBy(key).agg(F.count("*").alias("_held")), key, "left"
    )
    is_first_match = F.col("_old").isNull() & F.col("_held").isNotNull()
    first_pairs = skew_join(
        matched.select(key, row.alias("_old")),
        versions.filter(is_first_match).drop("_old", "_held"),
        key,
    )
    other_pairs = repeat_rows(
        versions.filter(~is_first_match).fillna({"_held": 1}), "_held"
    )
    null_key_rows = source.filter(F.col(key).isNull()).select(
        *matched.columns, step_col
    )
    return _pairs_to_changes(
        first_pairs.unionByName(other_pairs), step_col
    ).unionByName(as_changes(null_key_rows, INSERT))


def _pairs_to_changes(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert pairs of a nullable ``_old`` row and its ``_new`` replacement into change records."""
    unpivot_expr = (
        f"stack(2, '{DELETE}', _old, '{INSERT}', _new) AS (change_action, _row)"
    )
    return (
        pairs.filter("_old IS DISTINCT FROM _new")
        .selectExpr("_old IS NOT NULL AS is_update", unpivot_expr, *passthrough_cols)
        .filter("_row IS NOT NULL")
        .select("_row.*", "change_action", "is_update", *passthrough_cols)
    )


def _split_merge_candidates(
    target: DataFrame, source: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the target into join candidates and unaffected rows. A Bloom filter only pays off for large shuffles."""
    spark = target.sparkSession
    if estimate_size_in_bytes(target) > get_parallelism(
        spark
    ) * get_broadcast_threshold(spark):
        return split_by_bloom_filter(target, source.select(key))
    return target.filter(F.col(key).isNotNull()), target.filter(F.col(key).isNull())


def _join_old_and_new(
    target: DataFrame,
    source: DataFrame,
    key: str,
    order: Sequence[str],
    hot_keys: Iterable,
) -> DataFrame:
    """Full outer join the target rows (``_old``) with the latest source row per key (``_new``).

    Target rows with ``hot_keys`` are not shuffled. There are few hot keys and at most one new row for each, so
    those new rows are broadcast instead.
    """
    row = F.struct(*target.columns)
    old = target.select(key, row.alias("_old"))
    new = latest_per_key(source, key, order).select(key, row.alias("_new"))
    hot_keys = [value for value in hot_keys if value is not None]
    if not hot_keys:
        return new.join(old, key, "full")
    is_hot = F.col(key).isin(hot_keys)
    hot_pairs = old.filter(is_hot).join(F.broadcast(new.filter(is_hot)), key, "left")
    remaining_new = new.join(
        F.broadcast(old.filter(is_hot).select(key).distinct()), key, "left_anti"
    )
    return remaining_new.join(old.filter(~is_hot), key, "full").unionByName(hot_pairs)


def _is_newer(target: DataFrame, order: Sequence[str]) -> Column:
    """Build a predicate that is true when ``_new`` exists and supersedes the ``_old`` row, if any."""
    has_new = F.col("_new").isNotNull()
    if not set(order) <= set(target.columns):
        return has_new
    old, new = (
        F.struct(*[f"{side}.{name}" for name in order]) for side in ("_old", "_new")
    )
    return has_new & (F.col("_old").isNull() | (new > old))


def _null_key_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    return source.filter(F.col(key).isNull()).select(*target.columns)
