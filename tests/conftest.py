"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelftrack.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="shelftrack-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    unset = (not session.conf.get("spark.checkpoint.dir", None)
             and session.sparkContext.getCheckpointDir() is None)
    if unset:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelftrack-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
