"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.odd_data import write_fuzzed_extract
from tidebook import Store, get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_fuzzed_extract(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
