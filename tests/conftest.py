"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from riskloom.operators.lookups import local_table
from riskloom.session import build_session
from tests import books


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose unintended conversions of TIMESTAMP_NTZ values.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_book(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_book(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory) -> str:
    return books.write(tmp_path_factory.mktemp("awkward"), books.awkward())


@pytest.fixture(scope="session")
def one_class_book(tmp_path_factory) -> str:
    return books.write(tmp_path_factory.mktemp("one_class"), books.one_class())


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return books.write(tmp_path_factory.mktemp("empty"), books.empty())


@contextmanager
def uncoalesced(spark, active: bool = True):
    """Disable AQE partition coalescing so that even small inputs span several range partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, not active)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


@pytest.fixture
def many_ranges(spark):
    with uncoalesced(spark):
        yield


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(local_table, spark)
