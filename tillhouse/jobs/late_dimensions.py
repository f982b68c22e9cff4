"""Load the star schema incrementally, holding back sales until all their late-arriving dimension rows are loaded."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.runs import (
    SUCCEEDED,
    failure_recorded,
    record_run,
    recorded_labels,
    utc_now,
)
from tillhouse.jobs.steps import load_new_files
from tillhouse.operators.joins import stack
from tillhouse.operators.quality import flag_unknown_keys
from tillhouse.operators.star import DIMENSIONS, Star
from tillhouse.session import pin, create_scratch_dir
from tillhouse.sources.feeds import FACT_SALES, STAR_SCHEMA_FEEDS, Feed
from tillhouse.sources.loader import OnError
from tillhouse.sources.warehouse import Warehouse

FEEDS = STAR_SCHEMA_FEEDS
TASK_NAME = "LATE_DIMENSION_TASK"

_RECEIVED, _HELD = "received_sales", "held_sales"
_RUN_LABEL = "late-dimensions-"


def run(
    spark: SparkSession, stage: str, output: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Run one incremental load and return the posted and held sales with their ``received_run`` and ``posted_run``.

    Valid records from new files are appended to the dimensions and ``received_sales``; bad records go to
    ``<table>_rejects``. New and held sales are then checked for referential integrity. Those with a matching customer,
    product, branch and date are appended to ``fact_sales``; the rest stay in ``held_sales`` with their unmatched keys
    in ``lacking``. Runs are numbered from 1 in the run history, and an interrupted run keeps its number on retry.
    """
    warehouse = Warehouse(spark, output)
    run_no = 1 + sum(
        label.startswith(_RUN_LABEL) for label in recorded_labels(warehouse)
    )
    feeds = [
        replace(feed, table=_RECEIVED) if feed.table == FACT_SALES.table else feed
        for feed in feeds
    ]
    with failure_recorded(warehouse, TASK_NAME, start_time := utc_now()):
        load_new_files(warehouse, stage, feeds, OnError.CONTINUE)
        metrics = _post_sales(warehouse, run_no)
        record_run(
            warehouse,
            TASK_NAME,
            start_time,
            SUCCEEDED,
            f"{_RUN_LABEL}{run_no}",
            **metrics,
        )
    held_df = warehouse.read(_HELD).drop("lacking")
    return warehouse.read(FACT_SALES.table).unionByName(
        held_df, allowMissingColumns=True
    )


def _post_sales(warehouse: Warehouse, run_no: int) -> dict[str, int]:
    """Validate and post new and held sales. Held sales are written last; their label checkpoints the input versions."""
    received, held, facts = map(warehouse.table, (_RECEIVED, _HELD, FACT_SALES.table))
    checkpoint_label = f"{received.version}-{sum(warehouse.table(dim.table).version for dim in DIMENSIONS)}"
    if checkpoint_label in held.labels():
        return {"rows_inserted": 0, "rows_held": held.read().count()}

    processed_version = int(held.labels()[-1].split("-")[0]) if held.exists() else 0
    new_dfs = [
        received.written(label)
        for label in received.labels()
        if received.version_of(label) > processed_version
    ]
    pending_dfs = [df.withColumn("received_run", F.lit(run_no)) for df in new_dfs]
    sales_df = stack(
        [*pending_dfs, held.read().drop("lacking")] if held.exists() else pending_dfs
    )
    unmatched_keys = F.array_compact(
        F.array(*[F.when(F.col(f"unknown_{dim.name}"), dim.key) for dim in DIMENSIONS])
    )
    with create_scratch_dir(warehouse.spark, "checked") as scratch:
        flagged_df = flag_unknown_keys(Star(sales_df, warehouse.read), DIMENSIONS)
        flagged_df = pin(
            flagged_df.select(*sales_df.columns, unmatched_keys.alias("lacking")),
            scratch,
        )
        matched_df = (
            flagged_df.filter("size(lacking) = 0")
            .drop("lacking")
            .withColumn("posted_run", F.lit(run_no))
        )
        posted_df = facts.append(matched_df, f"posting-{held.version + 1}")
        held_df = held.replace(flagged_df.filter("size(lacking) > 0"), checkpoint_label)
    return {"rows_inserted": posted_df.count(), "rows_held": held_df.count()}
