"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lapsewatch.sources.tables import SCHEMAS
from lapsewatch.sources.workspace import Workspace
from tests.helpers import write_parquet_file

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a daylight saving time zone, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_JIT_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of a dataset of about 100 customers."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a dataset of about 1,000 customers, enough to evaluate model accuracy."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset of empty input tables and return its path."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_parquet_file(spark, data_dir / f"{name}.parquet", name, [])
    return str(data_dir)
