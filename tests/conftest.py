"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from wirehouse import scratch
from wirehouse.plans.inputs import create_workspace
from wirehouse.session import apply_default_conf
from wirehouse.sources.stores import Stores


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a non-UTC SparkSession, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield apply_default_conf(session)
    session.stop()


@pytest.fixture(autouse=True)
def scratch_scope() -> Iterator[None]:
    with scratch.scope():
        yield


@pytest.fixture
def stores(spark: SparkSession) -> Stores:
    return create_workspace(spark)


@pytest.fixture(scope="session")
def exports() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_export(exports: str) -> str:
    return f"{exports}/sf0.001"


@pytest.fixture(scope="session")
def large_export(exports: str) -> str:
    return f"{exports}/sf0.1"
