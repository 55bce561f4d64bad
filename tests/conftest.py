"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from shelfrank.session import build_session
from shelfrank.sources.tables import Warehouse
from tests import shops


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "3g",
        # The tests run many tiny queries, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shelfrank tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_conf):
    """Simulate large-table planning: disable automatic broadcasts, partition coalescing and implicit cross joins."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.crossJoin.enabled": "false",
        }
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write(
        tmp_path_factory.mktemp("awkward"), shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write(tmp_path_factory.mktemp("empty"), {})
