"""Helpers for concurrent jobs, repartitioning and preparing inputs for iterative training."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import posexplode, xxhash64

from lapsewatch.functions.matrices import to_list_array

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
MOST_GROUPED_ROWS = 2_500_000
# Above this partition count, each task buffers and sorts all of its shuffle output.
UNBUFFERED_PARTITIONS = 200


def run_concurrently(
    spark: SparkSession,
    steps: Sequence[Callable[[], object]],
    at_once: int | None = None,
) -> list:
    """Run independent Spark jobs, at most ``at_once`` at a time if set; return results in order.

    The jobs inherit the caller's job group, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(max_workers=at_once or len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for ``rows`` rows: one per core, subject to rows-per-task limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_ROWS_PER_TASK)
    )
    return max(parallelism, math.ceil(rows / MAX_ROWS_PER_TASK), 1)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_by_row_count(rows: DataFrame, count: float, key: str) -> DataFrame:
    """Hash-partition about ``count`` rows by ``key`` into partitions small enough to aggregate.

    Adaptive query execution (AQE) sizes by compressed bytes and never raises the partition count.
    """
    target_partitions = min(math.ceil(count / MAX_ROWS_PER_TASK), UNBUFFERED_PARTITIONS)
    num_partitions = max(target_partitions, math.ceil(count / MOST_GROUPED_ROWS))
    use_default = num_partitions <= rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(key) if use_default else rows.repartition(num_partitions, key)
    )


def repartition_across_cores(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition across all cores, for steps that are compute-heavy relative to input size.

    AQE sizes partitions by bytes and would coalesce such a step into a few tasks. Repartitioning
    by the raw keys is not enough: Spark drops the shuffle if an earlier one used the same keys.
    """
    return rows.repartition(get_shuffle_parallelism(rows.sparkSession), xxhash64(*keys))


def repartition_small_scan(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Apply ``repartition_across_cores`` if a table scan has fewer partitions than cores."""
    is_underpartitioned = (
        rows.rdd.getNumPartitions() < rows.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(rows, *keys) if is_underpartitioned else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_deterministically(
    rows: DataFrame, count: int, keys: Sequence[str]
) -> DataFrame:
    """Partition and sort ``count`` rows by their unique keys so seeded training is reproducible."""
    return rows.repartition(
        estimate_task_count(rows.sparkSession, count), *keys
    ).sortWithinPartitions(*keys)


def sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], vector_size: int
) -> np.ndarray:
    """Sum the vectors of length ``vector_size`` that ``batch_fn`` returns for each Arrow batch.

    Partial sums are aggregated in Spark, so the driver result does not grow with the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(batch_fn, filter(len, batches)), np.zeros(vector_size))
        yield pa.record_batch({"sums": to_list_array(sums[None])})

    partial_sums = rows.mapInArrow(sum_partition, "sums array<double>").select(
        posexplode("sums")
    )
    indices, totals = (
        column.to_numpy() for column in partial_sums.groupBy("pos").sum("col").toArrow()
    )
    return np.bincount(indices, totals, vector_size).astype(float)
