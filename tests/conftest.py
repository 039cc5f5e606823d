"""Shared fixtures: one local session per test run and the test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders and the small ``odd`` copy with nulls and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from playerpulse.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="playerpulse-tests-", dir="/tmp")
    session = build_session("local[8]", 8, **{"spark.checkpoint.dir": f"{scratch}/shared"})
    yield session
    session.stop()
