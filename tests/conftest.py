"""Shared fixtures: one local Spark session and the test-data folder.

The data folder comes from TEST_DATA_DIR (the folder holding sf0.001,
sf0.01, sf0.1 and odd); there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from biocatalog.session import CHECKPOINT_CONF, build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd tables")
    return folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="biocatalog-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get(CHECKPOINT_CONF, None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="biocatalog-tests-"))
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's written output."""
    return tempfile.mkdtemp(prefix="run-")
