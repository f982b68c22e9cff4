from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    arrival,
    bag,
    create_df,
    reference_merge,
    sale,
    session_settings,
    write_parquet,
)
from tillhouse.operators.changes import (
    audit_trail,
    contains_all_rows,
    rows_removed_by_batch,
)
from tillhouse.operators.logged_table import LoggedTable, RecoveryError
from tillhouse.operators.merge import merge_changes
from tillhouse.operators.sieve import prefilter_by_keys
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS, ARRIVALS, SALES, SALES_CHANGES
from tillhouse.sources.buckets import is_bucketed
from tillhouse.sources.warehouse import TableExistsError, Warehouse

HISTORY = [sale(1), sale(2), sale(2), sale(2), sale(3, None), sale(None)]


@pytest.fixture
def sales(warehouse, tmp_path) -> LoggedTable:
    return LoggedTable(warehouse, "sales").create(
        SALES, [write_parquet(tmp_path / "history.parquet", HISTORY, SALES)]
    )


def test_time_travel_reads_every_version_across_snapshots(spark, sales, any_size):
    versions = [HISTORY]

    def merge_rows(*rows):
        arrivals = [arrival(arrival_id, 0, row) for arrival_id, row in enumerate(rows)]
        sales.merge(
            create_df(spark, arrivals, ARRIVALS), "sale_id", ARRIVAL_ORDER_COLUMNS
        )
        versions.append(reference_merge(versions[-1], arrivals))

    merge_rows(sale(2, 20), sale(4), sale(None))
    merge_rows(sale(2), sale(4, 40))
    sales.delete(F.col("total_amount") > 10)
    versions.append([row for row in versions[-1] if row != sale(4, 40)])
    sales.insert(create_df(spark, [sale(1), sale(4, 40)], SALES))
    versions.append([*versions[-1], sale(1), sale(4, 40)])
    assert bag(sales.snapshot()) == bag(versions[-1])
    merge_rows(sale(1, None), sale(3, None))

    reopened = LoggedTable(Warehouse(spark, sales.warehouse.url), "sales")
    assert not any("history" in path for path in reopened.read().inputFiles())
    assert [bag(reopened.read(batch_no)) for batch_no in range(6)] == [
        bag(version) for version in versions
    ]
    audit_rows = sorted(audit_trail(sales.changes()).collect())
    assert audit_rows == [
        (1, 2, 3, 0),
        (2, 0, 4, 0),
        (3, 0, 0, 1),
        (4, 2, 0, 0),
        (5, 0, 2, 0),
    ]


def test_restore_recovers_all_duplicates_and_preserves_later_changes(
    spark, sales, any_size
):
    delete_batch = sales.delete(F.col("sale_id") >= 2)
    sales.delete(F.col("sale_id") == 1)
    sales.insert(create_df(spark, [sale(2)], SALES))
    assert delete_batch.changes.count() == 4
    assert bag(sales.before(delete_batch.number)) == bag(HISTORY)
    assert sales.restore(delete_batch.number).changes.count() == 4
    assert bag(sales.read()) == bag([*HISTORY[1:], sale(2)])


def test_restore_is_idempotent(sales):
    delete_batch = sales.delete(F.col("sale_id") == 2)
    assert (
        sales.restore(delete_batch.number).number
        == sales.restore(delete_batch.number).number
    )
    assert bag(sales.read()) == bag(HISTORY)


def test_restore_applies_row_filter(sales):
    sales.restore(sales.delete(F.lit(True)).number, F.col("sale_id") == 3)
    assert bag(sales.read()) == bag([sale(3, None)])


def test_clone_is_zero_copy_and_isolated_from_source(spark, sales, tmp_path):
    sales.insert(create_df(spark, [sale(4)], SALES))
    files_before = set(tmp_path.rglob("*.parquet"))
    clone = sales.clone("test")
    historical_clone = sales.clone("early", 0)
    assert set(tmp_path.rglob("*.parquet")) == files_before

    sales.delete(F.col("sale_id") == 2)
    clone.insert_values(
        {"sale_id": 999, "sale_date": "2026-07-15", "total_amount": 60000}
    )
    nested_clone = clone.clone("grandchild")
    clone.delete(F.col("sale_id") == 4)

    inserted_row = sale(999, 60000, None, None, None, None, date(2026, 7, 15))
    assert bag(sales.read()) == bag([sale(1), sale(3, None), sale(None), sale(4)])
    assert bag(clone.read()) == bag([*HISTORY, inserted_row])
    assert bag(nested_clone.read()) == bag([*HISTORY, sale(4), inserted_row])
    assert bag(historical_clone.read()) == bag(HISTORY)
    with pytest.raises(TableExistsError):
        sales.clone("test")


def test_net_changes_exclude_reverted_changes(spark, sales):
    sales.insert(create_df(spark, [sale(7), sale(8)], SALES))
    sales.delete(F.col("sale_id") == 7)
    corrections = [arrival(1, 0, sale(8, 80)), arrival(2, 0, sale(1, 11))]
    sales.merge(
        create_df(spark, corrections, ARRIVALS), "sale_id", ARRIVAL_ORDER_COLUMNS
    )
    net_changes = sales.changes_since(0, "sale_id")
    assert bag(net_changes.inserts()) == bag(
        [(*sale(8, 80), "INSERT", False), (*sale(1, 11), "INSERT", True)]
    )
    assert bag(net_changes.deletes()) == bag([(*sale(1), "DELETE", True)])
    assert net_changes.new_records().first().new_records == 2
    assert sales.changes_since(sales.batch_no, "sale_id").inserts().isEmpty()


def test_imported_log_supports_partial_duplicate_deletes_and_new_writes(
    spark, warehouse, tmp_path
):
    changes = [
        (1, "INSERT", 1),
        (1, "INSERT", 1),
        (1, "INSERT", 1),
        (2, "DELETE", 1),
        (2, "DELETE", 5),
        (4, "INSERT", 2),
    ]
    log_rows = [
        (i, batch_no, action, False, *sale(sale_id))
        for i, (batch_no, action, sale_id) in enumerate(changes)
    ]
    path = write_parquet(tmp_path / "log.parquet", log_rows, SALES_CHANGES)
    sales = LoggedTable(warehouse, "sales").continue_log(SALES, path)

    deleted_df = rows_removed_by_batch(spark.read.parquet(path), SALES.names, 2)
    assert bag(sales.recover(deleted_df).changes.select(*SALES.names)) == bag([sale(1)])
    sales.merge(
        create_df(spark, [arrival(1, 0, sale(1, 11))], ARRIVALS),
        "sale_id",
        ARRIVAL_ORDER_COLUMNS,
    )
    assert bag(sales.read()) == bag([sale(1, 11)] * 3 + [sale(2)])
    assert bag(sales.read(4)) == bag([sale(1), sale(1), sale(2)])
    assert bag(sales.before(2)) == bag([sale(1)] * 3)


def test_merge_too_large_to_prefilter_does_not_shuffle_bucketed_snapshot(
    spark, sales, capsys
):
    snapshot_df = sales.snapshot(bucket_by="sale_id")
    assert bag(snapshot_df) == bag(HISTORY)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]

    arrivals = [
        arrival(1, 0, sale(2, 20)),
        arrival(2, 0, sale(4)),
        arrival(3, 1, sale(1, 11)),
    ]
    reopened = LoggedTable(Warehouse(spark, sales.warehouse.url), "sales")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        source_df = create_df(spark, arrivals, ARRIVALS)
        for df in (
            merge_changes(reopened.read(), source_df, "sale_id", ARRIVAL_ORDER_COLUMNS),
            prefilter_by_keys(reopened.read(), source_df.select("sale_id")),
        ):
            df.explain()
            plan = capsys.readouterr().out
            assert "Bucketed: true" in plan and plan.count("Exchange") == 1
        for batch in (arrivals[:2], arrivals[2:]):
            reopened.merge(
                create_df(spark, batch, ARRIVALS), "sale_id", ARRIVAL_ORDER_COLUMNS
            )
    assert bag(reopened.read()) == bag(reference_merge(HISTORY, arrivals))


def test_snapshot_skips_bucketing_for_skewed_key(sales, as_if_large):
    assert bag(sales.snapshot(bucket_by="sale_id")) == bag(HISTORY)
    assert not is_bucketed(
        sales.warehouse.spark, *sales.warehouse.table("sales_snapshots").paths()
    )


def test_labelled_write_is_idempotent(spark, sales):
    first_batch = sales.insert(create_df(spark, [sale(None)], SALES), "monday")
    sales.delete(F.col("sale_id") == 1)
    retried_batch = sales.insert(create_df(spark, [sale(None)], SALES), "monday")
    assert (retried_batch.number, bag(retried_batch.changes), sales.batch_no) == (
        1,
        bag(first_batch.changes),
        2,
    )
    assert bag(sales.read()) == bag([*HISTORY[1:], sale(None)])


def test_overwrite_logs_only_changed_rows(spark, sales, any_size):
    new_rows = [sale(1, 11), *HISTORY[2:]]
    changes_df = sales.overwrite(create_df(spark, new_rows, SALES)).changes.select(
        "change_action", *SALES.names
    )
    deletes = [("DELETE", *row) for row in HISTORY[:4]]
    inserts = [("INSERT", *row) for row in new_rows[:3]]
    assert bag(changes_df) == bag(deletes + inserts)
    assert bag(sales.read()) == bag(new_rows)


def test_contains_all_rows_counts_duplicates(spark, sales, any_size):
    assert contains_all_rows(
        sales.read(), create_df(spark, [sale(2)] * 3 + [sale(None)], SALES)
    )
    assert not contains_all_rows(sales.read(), create_df(spark, [sale(2)] * 4, SALES))


def test_restore_rejects_unknown_batch(sales):
    with pytest.raises(ValueError, match="not a statement"):
        sales.restore(1)


def test_insert_values_rejects_unknown_columns(sales):
    with pytest.raises(ValueError, match="sale_no"):
        sales.insert_values({"sale_no": 1})


@pytest.mark.parametrize(
    "values",
    [{"quantity": 1.9}, {"sale_date": "2026"}, {"sale_date": "2026-07-01 junk"}],
)
def test_insert_values_rejects_literals_that_fail_load_validation(sales, values):
    with pytest.raises(ValueError, match="do not fit"):
        sales.insert_values({"sale_id": 1, **values})
    assert sales.batch_no == 0


def test_partial_delete_preserves_remaining_duplicates(spark, sales, any_size):
    sales.insert(create_df(spark, [sale(9)] * 100, SALES))
    deleted_count = sales.delete(
        F.expr("sale_id = 9 AND rand(1) < 0.1")
    ).changes.count()
    assert 0 < deleted_count < 100 and bag(sales.read()) == bag(
        HISTORY + [sale(9)] * (100 - deleted_count)
    )
    assert sales.count() == len(HISTORY) + 100 - deleted_count


def test_incomplete_restore_raises_recovery_error(sales, monkeypatch):
    delete_batch = sales.delete(F.col("sale_id") == 2)
    original_insert = sales.insert
    monkeypatch.setattr(
        sales, "insert", lambda df, label: original_insert(df.limit(2), label)
    )
    with pytest.raises(RecoveryError):
        sales.restore(delete_batch.number)


def test_replace_applies_only_to_clones_and_preserves_nested_clones(sales):
    clone = sales.clone("test")
    clone.delete(F.col("sale_id") == 2)
    nested_clone = clone.clone("child")
    sales.delete(F.col("sale_id") == 1)
    sales.clone("test", replace=True)
    assert bag(LoggedTable(sales.warehouse, "test").read()) == bag(HISTORY[1:])
    assert bag(nested_clone.read()) == bag([HISTORY[0], *HISTORY[4:]])
    with pytest.raises(TableExistsError):
        nested_clone.clone("sales", replace=True)
