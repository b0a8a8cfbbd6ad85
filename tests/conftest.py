"""Shared fixtures for the local Spark session and source table directories."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import write_tables
from trailerlake.session import build_session
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store

# Reduce startup overhead, which dominates run time on small inputs.
SMALL_JOB_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        f" -Xms1g -Xmn400m -XX:MetaspaceSize=400m -Dderby.stream.error.file={os.devnull}"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session(
        "trailerlake tests", "local[*]", SMALL_JOB_SETTINGS | catalog_conf
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing one month of sample data for a small fleet."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic fleet data with nulls, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def awkward(spark: SparkSession, awkward_dir: str) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def dataset(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Dataset]:
    """Return a factory that builds a Dataset from lists of rows. Omitted tables are empty."""
    return lambda **tables: Dataset(
        spark, write_tables(tmp_path_factory.mktemp("data"), **tables)
    )
