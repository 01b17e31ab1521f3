import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rentatlas.operators.joins import BROADCAST_LIMIT_SETTING
from tests.awkward import write_edge_case_landing
from tests.builders import settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The tests run thousands of tiny jobs, so runtime is dominated by rendering plans and loading generated code.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Use a large UTC offset with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Return the directory of sample landing tables at the smallest scale factor."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small landing tables full of edge cases and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_landing(data_dir)
    return str(data_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins for the duration of the test."""
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
