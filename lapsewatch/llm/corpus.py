"""Corpus table readers and pre- and post-processing steps shared by all document operators."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    to_json,
)

from lapsewatch.operators.joins import MAX_BROADCAST_BYTES, SizedTable, lookup
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.sessions import configured
from lapsewatch.sources.tables import table_path

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Rows without the text column are cheap to shuffle, so use a low broadcast threshold.
narrow_lookup = partial(lookup, broadcast_bytes=8 * 1024 * 1024)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per non-null ``doc_id``, shuffling texts only if an id is duplicated."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    n_rows, n_ids = valid_docs.agg(count("doc_id"), count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return valid_docs
    row = struct("*")
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    return (
        valid_docs.select("doc_id", row.alias("row"))
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes, and ``extra_cols``, deduplicated by id."""
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)
    )


def with_deterministic_order(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task assigns the same salt to each row."""
    return texts.sortWithinPartitions("doc_id")


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    rejected_ids = SizedTable.of(rejected.select("doc_id"))
    can_broadcast = rejected_ids.size_in_bytes <= broadcast_bytes
    deduped = deduplicate_by_id(docs)
    hinted_ids = rejected_ids.rows.hint("broadcast" if can_broadcast else "merge")
    return deduped.join(
        hinted_ids, deduped["doc_id"] == hinted_ids["doc_id"], "left_anti"
    )


def settle(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and delete the upstream shuffle files.

    Spark would otherwise keep them until the next garbage collection, so the disks would have to
    hold the shuffle output of all of an operator's steps at once.
    """
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP):
        return materialize(rows, compression="zstd", **options)
