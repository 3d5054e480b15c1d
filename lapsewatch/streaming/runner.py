"""Helpers for starting and resuming streaming queries.

Spark checkpoints the files in each micro-batch and replays the last batch after a restart. Every
stream here stores the batch ID with its output, which makes replays idempotent.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.sources.scratch import materialize, scratch_scope
from lapsewatch.sources.sessions import configured
from lapsewatch.sources.workspace import Workspace

# Keep state on the executors' disks and checkpoint only each micro-batch's changes.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` (all columns by default), however late a duplicate arrives.

    Spark shuffles all duplicates to the task that holds their state, so identical rows are first
    dropped within each Arrow batch to reduce skew.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys or stream_df.columns)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def start_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    stateful: bool = True,
) -> StreamingQuery:
    """Start an update-mode query that calls ``process_batch`` with each micro-batch and its ID.

    With a ``trigger_interval`` such as '1 minute', the query runs until stopped. Without one, it
    processes all available data and terminates, which suits scheduled jobs.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            # State advances only if a batch is read exactly once, even one that is then skipped.
            process_batch(materialize(batch_df) if stateful else batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with configured(stream_df.sparkSession, ROCKSDB_STATE_STORE_CONFIG):
        return (
            stream_df.writeStream.foreachBatch(process_batch_in_scope)
            .outputMode("update")
            .option("checkpointLocation", workspace.path(f"_streams/{name}"))
            .trigger(**trigger)
            .start()
        )
