"""Track successful and failed runs of a warehouse's recurring jobs in the ``run_history`` table."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from tillhouse.functions.literals import literal_row, empty_df
from tillhouse.schemas import BIGINT, MONEY_TOTAL, layout
from tillhouse.sources.warehouse import Warehouse

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"

RUN_SCHEMA = layout(
    name=StringType(),
    state=StringType(),
    scheduled_time=TimestampNTZType(),
    completed_time=TimestampNTZType(),
    error_message=StringType(),
)
# Each job populates only the metrics that apply to it.
_METRICS_SCHEMA = layout(
    upload_day=StringType(),
    files_loaded=BIGINT,
    files_refused=BIGINT,
    rows_read=BIGINT,
    ids_matched=BIGINT,
    rows_inserted=BIGINT,
    rows_updated=BIGINT,
    rows_held=BIGINT,
    total_revenue=MONEY_TOTAL,
    clone_rows=BIGINT,
)
_TABLE = "run_history"
_SCHEMA = StructType([*RUN_SCHEMA, *_METRICS_SCHEMA])


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the run history timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def record_run(
    warehouse: Warehouse,
    name: str,
    scheduled_time: datetime,
    state: str,
    label: str = "",
    **details: object,
) -> None:
    """Append a finished run to the run history. Its ``label``, if given, then appears in :func:`recorded_labels`."""
    run = {
        "name": name,
        "state": state,
        "scheduled_time": str(scheduled_time),
        "completed_time": str(utc_now()),
    }
    warehouse.table(_TABLE).append(
        literal_row(warehouse.spark, _SCHEMA, run | details), label
    )


def recorded_labels(warehouse: Warehouse) -> list[str]:
    """Return the labels of the recorded runs."""
    return warehouse.table(_TABLE).labels()


@contextmanager
def failure_recorded(
    warehouse: Warehouse,
    name: str,
    scheduled_time: datetime,
    details: Mapping[str, object] | None = None,
) -> Iterator[None]:
    """If the block raises, record a failed run with the error message and current ``details``, then re-raise."""
    try:
        yield
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        record_run(
            warehouse,
            name,
            scheduled_time,
            FAILED,
            error_message=message,
            **(details or {}),
        )
        raise


def get_job_runs(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the recorded runs of a job, newest first."""
    table = warehouse.table(_TABLE)
    runs_df = table.read() if table.exists() else empty_df(warehouse.spark, _SCHEMA)
    return runs_df.filter(F.col("name") == name).orderBy(
        F.desc("scheduled_time"), F.desc("completed_time")
    )
