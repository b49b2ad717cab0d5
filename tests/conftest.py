from __future__ import annotations

import os
from pathlib import Path

import pytest

from cupel import Workspace, open_session
from cupel.operators.skew import BROADCAST_BYTES_SETTING, ROWS_PER_SAMPLE_SETTING
from tests import odd_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = open_session(
        "cupel-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # On tables this small, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that triggers skew handling on small inputs and disables broadcast joins."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SAMPLE_SETTING, "4")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "strained"])
def either(request):
    """Run a test with both sessions to cover the query plans for small and for large, skewed inputs."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def space_of(tmp_path):
    return lambda session: Workspace(session, str(tmp_path / "work"))


@pytest.fixture
def space(spark, space_of):
    return space_of(spark)


def _get_sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_shop.write(tmp_path_factory.mktemp("odd"), rows=600)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_shop.write(tmp_path_factory.mktemp("empty"), rows=0)
