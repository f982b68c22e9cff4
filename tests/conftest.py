import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests import awkward
from tests.support import session_settings, write_tables
from tillhouse.operators import joins, slots
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

# Every Hypothesis example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths by disabling broadcast joins and lowering the skew thresholds."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_VALUE_ROWS", 3)
    monkeypatch.setattr(slots, "MIN_ROWS_PER_PIECE", 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large", "large with few keys"])
def any_size(spark, request):
    """Run a test on the code paths for small tables, large tables, and large tables prefiltered by a small key set."""
    if request.param != "small":
        request.getfixturevalue("as_if_large")
    if request.param == "large with few keys":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32")
