"""Fixtures for the shared Spark session, its checkpoint directory and the source data directories."""

from __future__ import annotations

import os
import threading

import pytest

from shelfrank.session import CHECKPOINT_DIR_KEY, build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # A half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by dropping all shuffle output once a second, up to 12 times."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(12):
            if stop_event.wait(1):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write a tiny shop dataset in which nearly every row is an edge case."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session", params=["odd", "small"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)
