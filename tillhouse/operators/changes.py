"""Change data capture (CDC) records: a table's columns plus ``change_action``, ``is_update`` and, in logs, ``batch_no``.

An update is a DELETE of the old row and an INSERT of the new one, both with ``is_update`` set. Tables are multisets:
rows may be duplicated and keys may repeat or be null, so changes are matched on all columns. Changes to a heavily
duplicated row are pre-aggregated before any shuffle, so it costs no more than any other row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.operators.copies import repeat_rows
from tillhouse.operators.joins import reduce_hot_key_rows, skew_join
from tillhouse.operators.sieve import prefilter_by_keys, split_by_bloom_filter
from tillhouse.operators.windows import running_total
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.session import pin

INSERT, DELETE = "INSERT", "DELETE"


def as_changes(df: DataFrame, action: str) -> DataFrame:
    """Tag rows as plain inserts or deletes, with ``is_update`` set to false."""
    return df.withColumns({"change_action": F.lit(action), "is_update": F.lit(False)})


def change_sign() -> Column:
    """Return +1 for an insert, -1 for a delete and 0 for any other action."""
    action = F.col("change_action")
    return F.when(action == INSERT, 1).when(action == DELETE, -1).otherwise(0)


def signed_value(column: str) -> Column:
    """Return the column's value for an insert, its negation for a delete, and null otherwise."""
    action = F.col("change_action")
    value = F.col(column)
    return F.when(action == INSERT, value).when(action == DELETE, -value)


def net_row_counts(
    changes: DataFrame, columns: Sequence[str], per: str | None = None
) -> DataFrame:
    """Compute inserts minus deletes as ``balance`` for each distinct row, dropping rows that net to zero.

    With ``per``, each row gets one net count per value of that column. A row's counts are co-located and sorted, so
    a window over them needs no additional shuffle or sort.
    """
    if per:
        net_counts = _sum_signs_per(changes, columns, per)
    else:
        net_counts = changes.groupBy(*columns).agg(
            F.sum(change_sign()).alias("balance")
        )
    return net_counts.filter(F.col("balance") != 0)


def _sum_signs_per(changes: DataFrame, columns: Sequence[str], per: str) -> DataFrame:
    """Sum change signs with a window, since a post-shuffle groupBy would add two hash tables to each task's sort."""
    signs = changes.select(*columns, per, change_sign().alias("balance"))
    net_count = F.sum("balance")
    # A heavily duplicated row is a hot key in every column, so sampling one column is enough.
    signs = reduce_hot_key_rows(
        signs,
        columns[0],
        lambda df: df.groupBy(*columns, per).agg(net_count.alias("balance")),
    )
    window = Window.partitionBy(*columns, per).orderBy(per)
    return (
        signs.repartition(*columns)
        .withColumns(
            {"balance": net_count.over(window), "_place": F.row_number().over(window)}
        )
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def replay_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebuild a table by applying changes to an empty one. The order of the changes does not matter."""
    return repeat_rows(net_row_counts(changes, columns), "balance")


def replay_in_two_phases(
    initial: DataFrame, later: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replay ``initial`` as in :func:`replay_changes`, then apply the ``later`` changes, in a single aggregation."""
    signs = [change_sign(), F.lit(0)]
    combined = (
        initial.select(*columns, *signs)
        .union(later.select(*columns, *signs[::-1]))
        .toDF(*columns, "_first", "_later")
    )
    row_count = F.greatest(F.sum("_first"), F.lit(0)) + F.sum("_later")
    return repeat_rows(
        combined.groupBy(*columns).agg(row_count.alias("_copies")), "_copies"
    )


def apply_change_log(df: DataFrame, log: DataFrame) -> DataFrame:
    """Apply a change log to a table. Each change adds or removes one occurrence of its row.

    Only rows that the log might delete are shuffled to count their occurrences.
    """
    columns = df.columns
    is_insert, is_delete = (
        F.col("change_action") == action for action in (INSERT, DELETE)
    )
    history = _with_hash(
        as_changes(df, INSERT).unionByName(log, allowMissingColumns=True), columns
    )
    candidates, unaffected = split_by_bloom_filter(
        history, _with_hash(log.filter(is_delete), columns).select("_hash")
    )
    return (
        unaffected.filter(is_insert)
        .select(*columns)
        .unionByName(replay_changes(candidates, columns))
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return changes that turn ``before`` into ``after``, skipping rows with the same count in both."""
    action = F.col("change_action")
    grouped = (
        as_changes(before, DELETE)
        .unionByName(as_changes(after, INSERT))
        .groupBy(*before.columns)
    )
    counts = grouped.agg(
        F.count_if(action == DELETE).alias(DELETE),
        F.count_if(action == INSERT).alias(INSERT),
    )
    diff = counts.filter(F.col(DELETE) != F.col(INSERT)).unpivot(
        before.columns, None, "change_action", "_copies"
    )
    return repeat_rows(diff, "_copies").withColumn("is_update", F.lit(False))


def filter_candidate_rows(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep rows that match a ``reference`` row on all of its columns. May include false positives."""
    hashes = _with_hash(reference, reference.columns).select("_hash")
    return prefilter_by_keys(_with_hash(df, reference.columns), hashes).drop("_hash")


def contains_all_rows(table: DataFrame, expected: DataFrame) -> bool:
    """Check whether ``table`` contains every row of ``expected``, counting duplicates."""
    net_counts = net_row_counts(
        as_changes(table, INSERT).unionByName(as_changes(expected, DELETE)),
        expected.columns,
    )
    return net_counts.filter(F.col("balance") < 0).isEmpty()


def _with_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn("_hash", F.xxhash64(*columns))


class NetChanges:
    """The net effect of a sequence of changes, excluding inserts and deletes that cancel out.

    A row that was inserted and later updated becomes a single insert of its latest version. A change counts as an
    update if its key is non-null and has both a net insert and a net delete.
    """

    def __init__(self, changes: DataFrame, columns: Sequence[str], key: str):
        self._columns, self._key = columns, key
        self._balances = pin(net_row_counts(changes, columns))

    @classmethod
    def between(cls, before: DataFrame, after: DataFrame, key: str) -> "NetChanges":
        """Compute the net changes between two snapshots of a table."""
        return cls(
            as_changes(before, DELETE).unionByName(as_changes(after, INSERT)),
            before.columns,
            key,
        )

    def inserts(self) -> DataFrame:
        """Return the inserted rows, including new versions of updated rows."""
        return self._changes(INSERT, F.col("balance"))

    def deletes(self) -> DataFrame:
        """Return the deleted rows, including old versions of updated rows."""
        return self._changes(DELETE, -F.col("balance"))

    def new_records(self) -> DataFrame:
        """Return the row count of :meth:`inserts`."""
        return count_added_rows(self._balances)

    def _changes(self, action: str, net_count: Column) -> DataFrame:
        opposite_keys = (
            self._balances.filter(net_count < 0)
            .select(self._key, F.lit(True).alias("_paired"))
            .distinct()
        )
        flagged = skew_join(
            self._balances.filter(net_count > 0), opposite_keys, self._key, "left"
        ).select(
            *self._columns,
            F.lit(action).alias("change_action"),
            F.col("_paired").isNotNull().alias("is_update"),
            net_count.alias("_copies"),
        )
        return repeat_rows(flagged, "_copies")


def count_added_rows(net_counts: DataFrame) -> DataFrame:
    """Sum the positive counts from :func:`net_row_counts` as ``new_records``."""
    added_count = F.sum(F.greatest("balance", F.lit(0)))
    return net_counts.agg(F.coalesce(added_count, F.lit(0)).alias("new_records"))


def rows_removed_by_batch(
    log: DataFrame, columns: Sequence[str], batch_no: int
) -> DataFrame:
    """Return the rows present just before a batch but not just after it, once per removed occurrence."""
    batch = F.col("batch_no")
    count_before = F.greatest(F.sum(F.when(batch < batch_no, change_sign())), F.lit(0))
    count_after = F.greatest(F.sum(change_sign()), F.lit(0))
    removed = (
        log.filter(batch <= batch_no)
        .groupBy(*columns)
        .agg((count_before - count_after).alias("_lost"))
    )
    return repeat_rows(removed, "_lost")


def audit_trail(log: DataFrame) -> DataFrame:
    """Count the rows inserted, updated and deleted by each batch. An update counts once."""
    return log.groupBy("batch_no").agg(
        F.expr(
            f"count_if(change_action = '{INSERT}' AND NOT is_update) AS rows_inserted"
        ),
        F.expr(f"count_if(change_action = '{INSERT}' AND is_update) AS rows_updated"),
        F.expr(
            f"count_if(change_action = '{DELETE}' AND NOT is_update) AS rows_deleted"
        ),
    )


def table_growth(log: DataFrame) -> DataFrame:
    """Compute each batch's net change in sales rows and revenue, and the running revenue total."""
    deltas = log.groupBy("batch_no").agg(
        F.sum(change_sign()).alias("net_rows"),
        money_sum_or_zero(signed_value("total_amount")).alias("net_revenue"),
    )
    totals = running_total(pin(deltas), "net_revenue", "revenue_after")
    return totals.withColumn("revenue_after", F.col("revenue_after").cast(MONEY_TOTAL))


def row_versions(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row's count (``copies``), valid from ``from_batch`` (inclusive) to ``to_batch`` (exclusive).

    The window processes one record per distinct row and batch, regardless of the number of duplicates.
    """
    window = Window.partitionBy(*columns).orderBy("batch_no")
    versions = net_row_counts(log, columns, per="batch_no").select(
        *columns,
        F.sum("balance").over(window).alias("copies"),
        F.col("batch_no").alias("from_batch"),
        F.lead("batch_no").over(window).alias("to_batch"),
    )
    return versions.filter(F.col("copies") > 0)
