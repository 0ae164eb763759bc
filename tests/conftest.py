"""Shared fixtures. The single Spark session uses a time zone with DST to verify that no result depends on the zone."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from stationcast.operators import encoding, history, lookup, series, windows
from stationcast.runtime.session import get_session
from tests.builders import write_edge_case_observations
from tests.support import Expected

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=5,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def expected(data_dir):
    return Expected(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_observations(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small tables exercise the code paths for very large ones."""
    monkeypatch.setattr(series, "BUSY_ROWS", 60)
    monkeypatch.setattr(windows, "CHUNK_ROWS", 10)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "HOT_ROWS", 3)
    monkeypatch.setattr(encoding, "LOCAL_CATEGORIES", 1)
    monkeypatch.setattr(history, "BLOCK_EPOCHS", 2)
