import pytest

from tests.support import bag, session_settings
from tillhouse.operators.sieve import split_by_bloom_filter


@pytest.fixture
def rows(spark):
    """Return two rows for each key below 20,000, with null in place of 0."""
    return spark.range(40_000).selectExpr("nullif(id % 20000, 0) AS key")


@pytest.mark.parametrize("limit", ["-1", "16", "4k", "10m"])
def test_split_preserves_rows_without_false_negatives_at_any_filter_size(
    spark, rows, limit
):
    keys_df = spark.range(0, 20_000, 10).selectExpr("int(nullif(id, 0)) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        candidates, unmatched = map(bag, split_by_bloom_filter(rows, keys_df))
    assert (
        candidates + unmatched == bag(rows) and not candidates.keys() & unmatched.keys()
    )
    assert {(key,) for key in range(10, 20_000, 10)} <= candidates.keys() and (
        None,
    ) in unmatched


def test_prunes_most_rows_without_shuffle_when_keys_exceed_broadcast_threshold(
    spark, rows, capsys
):
    keys_df = spark.range(-2_000, 0).selectExpr("id AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        candidates_df, _ = split_by_bloom_filter(rows, keys_df)
        candidates_df.explain()
        assert candidates_df.count() < 0.1 * rows.count()
    assert "SortMergeJoin" not in capsys.readouterr().out
