"""Shared fixtures for the Spark session and the test input and output directories."""

from __future__ import annotations

import os
from contextlib import chdir
from pathlib import Path

import pytest

from wreckon.runtime import CHECKPOINT_SETTING, build_session
from wreckon.sources.store import ResultStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving time, to expose time zone dependencies.

    The session starts outside the checkout so that, as on a cluster, workers cannot import the package.
    """
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("wreckon-tests", "local[*]", overrides)
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the dataset with 10,000 reports."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01").absolute())


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Return the path to the dataset with 1,000 reports."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001").absolute())


@pytest.fixture
def store(spark, tmp_path) -> ResultStore:
    return ResultStore(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)
