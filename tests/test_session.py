from pathlib import Path
from types import SimpleNamespace

import pytest

from tillhouse.session import pin, run_concurrently, get_shared_dir


def session_without_shared_folder(master: str):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_pin_reads_from_configured_checkpoint_dir(spark):
    materialized_df = pin(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(session_without_shared_folder("yarn"))


def test_local_session_reuses_one_temp_dir():
    session = session_without_shared_folder("local[2]")
    assert (
        get_shared_dir(session) == get_shared_dir(session)
        and Path(get_shared_dir(session)).is_dir()
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
