from __future__ import annotations

import os
from pathlib import Path

import pytest

from carbontally.session import build_session
from tests import awkward

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with midnight DST transitions to expose any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory with the small dataset plus edge cases: extreme values, unusual strings and hot keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins for the duration of the test."""
    spark.conf.set(BROADCAST_THRESHOLD_CONF, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_CONF)
