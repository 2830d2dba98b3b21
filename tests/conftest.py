"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from creditloom.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.odd_rows import generate_edge_case_tables
from tests.support import configured, write_inputs

settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_configure() -> None:
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of queries that are too short to benefit from the C2 JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of all input tables, populated with edge-case rows."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that groups of more than five rows are too large for one task."""
    with configured(spark, {MAX_GROUP_ROWS_SETTING: "5"}):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default plan and the plan for skewed groups."""
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")
