import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from paysieve.session import (
    BROADCAST_BYTES_KEY,
    TASK_ROWS_KEY,
    default_settings,
    session_builder,
)
from tests.odd_tables import write_edge_case_tables
from tests.planted_tables import write_fraud_pattern_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("paysieve-tests")
        .master("local[*]")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    return write_fraud_pattern_tables(tmp_path_factory.mktemp("planted"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Run the test on both the standard tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def at_scale(spark):
    """Lower the size thresholds so that small inputs exercise the code paths for large inputs."""
    thresholds = {
        BROADCAST_BYTES_KEY: "0",
        TASK_ROWS_KEY: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, thresholds):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    """Run the test both with the default thresholds and with `at_scale`."""
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture
def without_arrow_store(monkeypatch):
    """Make local folders behave like a storage backend that Arrow does not support."""

    def raise_unsupported_filesystem():
        raise OSError("Arrow has no such file system.")

    monkeypatch.setattr(
        "paysieve.sources.folders.fs",
        SimpleNamespace(LocalFileSystem=raise_unsupported_filesystem),
    )
