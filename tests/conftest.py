"""Shared fixtures for the Spark session and test datasets.

Set ``TEST_DATA_DIR`` to the directory containing the samples ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

import os

import pytest

from stallbook.session import build_session


def sample_folder(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark():
    conf = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler costs more time than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("stallbook tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else sample_folder("sf0.01")


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "stored")
