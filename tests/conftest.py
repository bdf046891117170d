"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chartlake.session import get_session
from chartlake.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_folder
from tests.support.records import write_data_folder
from tests.support.results import collect_sorted_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "shared folder"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def override_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a query on only the given resources and tables and sorts its rows."""

    def run_query(query, *resources: dict, **tables) -> list[tuple]:
        data_dir = write_data_folder(
            tmp_path_factory.mktemp("data"), *resources, **tables
        )
        return collect_sorted_rows(query(spark, data_dir))

    return run_query


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward") / "with space")


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
