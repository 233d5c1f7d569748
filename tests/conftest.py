"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from erfwise.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="erfwise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="erfwise-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    path = os.path.join(os.path.dirname(_data_root().rstrip("/")), "odd")
    alt = os.path.join(_data_root(), "odd")
    for candidate in (alt, path):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip("no odd tables next to the test data")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
