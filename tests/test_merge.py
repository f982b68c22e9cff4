import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import arrival, bag, create_df, reference_merge, sale
from tillhouse.operators.changes import NetChanges
from tillhouse.operators.merge import merge, merge_changes
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS, ARRIVALS, SALES

TARGET = [
    sale(1),
    sale(2),
    sale(3),
    sale(4),
    sale(4),
    sale(4, 40),
    sale(5),
    sale(None),
    (None,) * 7,
]
SOURCE = [
    arrival(1, 0, sale(1, 11)),
    arrival(2, 0, sale(2, None)),
    arrival(3, 0, sale(3)),
    arrival(4, 0, sale(4, 40)),
    arrival(9, 1, sale(6, 61)),
    arrival(5, 2, sale(6, 62)),
    arrival(6, 2, sale(6, 63)),
    arrival(7, 0, sale(None)),
    arrival(8, 0, (None,) * 7),
]

sales = st.builds(
    sale, st.sampled_from([None, 1, 1, 2, 3, 4]), st.sampled_from([None, 1, 2])
)
batches = st.lists(st.tuples(st.integers(0, 2), sales), min_size=4).map(
    lambda rows: [
        arrival(arrival_id, hour, row) for arrival_id, (hour, row) in enumerate(rows)
    ]
)


@given(target=st.lists(sales, min_size=6), source=batches)
@example(target=TARGET, source=SOURCE)
@example(target=[], source=SOURCE)
@example(target=TARGET, source=[])
def test_merge_and_changes_match_row_by_row_reference(spark, any_size, target, source):
    merge_args = (
        create_df(spark, target, SALES),
        create_df(spark, source, ARRIVALS),
        "sale_id",
        ARRIVAL_ORDER_COLUMNS,
    )
    before = bag(target)
    after = bag(reference_merge(target, source))
    assert bag(merge(*merge_args)) == after

    updated_ids = {row[0] for row in before - after}
    expected = [(*row, "DELETE", True) for row in (before - after).elements()]
    expected += [
        (*row, "INSERT", row[0] in updated_ids) for row in (after - before).elements()
    ]
    assert bag(merge_changes(*merge_args)) == bag(expected)


def test_merge_is_idempotent_for_non_null_keys(spark):
    merged_df = create_df(spark, reference_merge(TARGET, SOURCE), SALES)
    rerun_changes_df = merge_changes(
        merged_df, create_df(spark, SOURCE, ARRIVALS), "sale_id", ARRIVAL_ORDER_COLUMNS
    )
    assert {row.sale_id for row in rerun_changes_df.collect()} == {None}


def test_merge_keeps_latest_record_when_target_has_order_columns(spark):
    target = [
        arrival(5, 5, sale(1, 50)),
        arrival(6, 5, sale(2, 50)),
        (None, None, *sale(3, 50)),
    ]
    source = [
        arrival(9, 4, sale(1, 40)),
        arrival(7, 5, sale(2, 60)),
        arrival(1, 0, sale(3, 60)),
    ]
    merged_df = merge(
        create_df(spark, target, ARRIVALS),
        create_df(spark, source, ARRIVALS),
        "sale_id",
        ARRIVAL_ORDER_COLUMNS,
    )
    assert bag(merged_df) == bag([target[0], *source[1:]])


def test_merge_changes_match_diff_between_versions(spark):
    merge_args = (
        create_df(spark, TARGET, SALES),
        create_df(spark, SOURCE, ARRIVALS),
        "sale_id",
        ARRIVAL_ORDER_COLUMNS,
    )
    net_changes = NetChanges.between(merge_args[0], merge(*merge_args), "sale_id")
    assert bag(net_changes.inserts()) + bag(net_changes.deletes()) == bag(
        merge_changes(*merge_args)
    )


def test_merge_requires_order_columns(spark):
    with pytest.raises(ValueError, match="last"):
        merge(
            create_df(spark, TARGET, SALES),
            create_df(spark, SOURCE, ARRIVALS),
            "sale_id",
            [],
        )
