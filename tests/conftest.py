"""Shared fixtures for the Spark session and source data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lodgemart.session import start_session
from tests.odd_sources import generate_edge_case_tables
from tests.support import planned_as_if_huge, write_sources


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """Start a session in a time zone where DST skips midnight, to expose results that depend on the session time zone."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Havana",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("empty"), raw_channels=[], channel_fee_rates=[]
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with planned_as_if_huge(spark):
        yield
