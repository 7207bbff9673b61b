import os
from pathlib import Path

import pytest

from draftlens.session import build_session
from tests.builders import make_edge_case_tables, write_data_folder

# The suite generates thousands of classes in one JVM.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:InitialRAMPercentage=10 -XX:ReservedCodeCacheSize=1g"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def season(data_root):
    """Return a data folder with about 1,800 games."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_season(data_root):
    """Return a data folder with about 18,000 games, enough to evaluate a trained model."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Create a small data folder with a high rate of every kind of data quality issue."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create a data folder with empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
