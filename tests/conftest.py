"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "ledgerline-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for one test's tables and checkpoints."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tables_small():
    """Folder of the smallest generated tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_medium():
    """Folder of the medium generated tables."""
    return os.path.join(data_root(), "sf0.01")
