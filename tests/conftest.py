"""Shared fixtures: one local session per test run with its own checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

from candor.session import build_session

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="candor-tests-", dir="/tmp")
    session = build_session("local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{folder}/checkpoints",
                                   "spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="candor-case-", dir="/tmp")
