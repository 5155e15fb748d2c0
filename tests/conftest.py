"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from eventmill.session import build_session
from tests.support.frames import NO_BROADCAST_CONF, settings, write_dataset
from tests.support.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def as_if_large(spark):
    """Disable broadcasting so that joins use shuffles and salting, as they do for large inputs."""
    with settings(spark, NO_BROADCAST_CONF):
        yield
