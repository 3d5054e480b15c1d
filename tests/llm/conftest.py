"""Session settings that make small inputs behave like large ones."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def small_batches(spark: SparkSession, many_partitions: None) -> Iterator[None]:
    """Use small Arrow batches so that groups span batches and tasks."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
