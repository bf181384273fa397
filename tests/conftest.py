"""Shared fixtures: one local SparkSession and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from starmart.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="starmart-test-ckpt-")
    session = build_session(
        "starmart-tests", master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": checkpoints,
                    "spark.ui.showConsoleProgress": "false",
                    "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="starmart-test-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
