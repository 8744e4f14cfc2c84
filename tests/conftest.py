"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from quotaline.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="quotaline-tests-")
    session = build_session("local[8]", app_name="quotaline-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": checkpoints,
                                  "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_root(data_dir) -> str:
    return f"{data_dir}/sf0.01"
