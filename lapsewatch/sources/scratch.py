"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. It also has a known size and can be read
column by column, which a cached or checkpointed DataFrame cannot offer.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession

from lapsewatch.functions.columns import alias_columns
from lapsewatch.sources.files import ManagedFolder

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _create_scratch_folder(spark: SparkSession, parent: str) -> ManagedFolder:
    return ManagedFolder(spark, f"{parent}/lapsewatch-{uuid.uuid4().hex}")


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> ManagedFolder:
    folder = _create_scratch_folder(spark, parent)
    folder.remove_at_exit()
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the application or enclosing ``scratch_scope`` ends."""
    folder = _scope.get() or _get_session_folder(spark, get_checkpoint_dir(spark))
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs do not exhaust storage."""
    folder = _create_scratch_folder(spark, get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column | str
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and return the table with the named SQL aggregates computed over it."""
    materialized = materialize(rows)
    return materialized, materialized.agg(*alias_columns(metrics)).first()
