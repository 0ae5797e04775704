import os
from pathlib import Path

import pytest

from strata import Lake, Staging, build_session
from strata.operators.skew import TASK_ROWS_SETTING
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry each failed task once to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=int(os.environ.get("TEST_SEED", "1")))
    return str(folder)


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def sample_dir(request) -> str:
    """Parametrize over the sample dataset and its variant with extra nulls and duplicates."""
    return _sample_folder(request.param)


@pytest.fixture(scope="session", params=["sf0.001", "odd", "awkward"])
def data_dir(request) -> str:
    """Parametrize over both sample datasets and the synthetic edge-case dataset."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else _sample_folder(request.param)
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def staging(lake) -> Staging:
    return Staging(lake, "raw", "staging")


@pytest.fixture
def tiny_slices(spark):
    """Lower the rows-per-task threshold so that small tables trigger skew handling."""
    spark.conf.set(TASK_ROWS_SETTING, "4")
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_slicing(request):
    """Run a test once with plain windows and once with hot keys split into slices."""
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")


def _sample_folder(name: str) -> str:
    folder = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not folder.exists():
        pytest.skip("TEST_DATA_DIR has no copy of the tables with odd rows")
    return str(folder)
