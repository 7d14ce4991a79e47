import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables
from tillworks.operators import baskets, sampling
from tillworks.session import build_session

TEST_SPARK_CONF = {
    "spark.driver.memory": "6g",
    # The tests run thousands of tiny jobs whose generated code is too short-lived to benefit from full JIT optimization.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.artifact.isolation.enabled": "false",
    # Use a zone with daylight saving time to expose results that incorrectly depend on the session time zone.
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset large enough for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a dataset with ten times the rows of ``sample_dir``, for testing rare events."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force the large-table code paths on small inputs: no broadcast joins, salted keys and many chunks."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(baskets, "SMALL_BASKET", 3)
    monkeypatch.setattr(baskets, "ROWS_PER_ARRAY", 12)
    monkeypatch.setattr(baskets, "ROWS_PER_TILE", 100)
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 4)
