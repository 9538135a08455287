"""Shared fixtures: one local Spark session and the folder of test tables."""

import os
import tempfile

import pytest

from tessera.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", 4,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tessera-test-"),
               "spark.sql.autoBroadcastJoinThreshold": "10m"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
