"""Sort-based exact deduplication.

The normalised texts are range-partitioned on sampled splitters, Spark's external sort makes equal
texts adjacent, and each text is compared in full with its neighbour. A splitter consists of a text
prefix, the text's digest and a document id. Splitters therefore stay small regardless of text
length, and can fall between texts with a common prefix or inside a very large duplicate group.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, sha2, substring

from lapsewatch.llm.corpus import narrow_lookup, settle, select_texts, exclude_documents

KeepPolicy = Literal["smallest", "largest"]

SPLITTER_BYTES = 64

_KEEP_ORDERINGS = {"smallest": (asc, F.min), "largest": (desc, F.max)}
_RUN_SCHEMA = "doc_id bigint, text_sha256 string, run_first bigint, run_size bigint, edge_text binary"


def group_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Group documents with identical text, optionally after applying ``normalise``.

    Returns one row per document with ``doc_id``, the ``keep_id`` of the group's retained document
    (smallest or largest id), ``group_size``, ``kept`` and the normalised text's ``text_sha256``.

    The shared corpus conventions apply: null and empty texts form one group, rows with a null id
    are dropped, and duplicate rows count once. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    id_order, keep_agg = _KEEP_ORDERINGS[keep]
    texts = select_texts(docs)
    if normalise:
        normalised = coalesce(normalise(col("text").cast("string")), lit(""))
        texts = texts.withColumn("text", normalised.cast("binary"))

    range_keys = [substring("text", 1, SPLITTER_BYTES), "text_sha256"]
    runs = settle(
        texts.withColumn("text_sha256", sha2("text", 256))
        .repartitionByRange(*range_keys, id_order("doc_id"))
        .sortWithinPartitions(*range_keys, "text", id_order("doc_id"))
        .mapInArrow(_find_duplicate_runs, _RUN_SCHEMA)
    )
    boundary_groups = (
        runs.filter(col("edge_text").isNotNull())
        .groupBy("text_sha256", "edge_text")
        .agg(
            keep_agg("run_first").alias("group_first"),
            F.sum("run_size").alias("group_size"),
        )
        .drop("edge_text")
    )
    keep_id = coalesce("group_first", "run_first")
    return narrow_lookup(
        runs.drop("edge_text"), boundary_groups, ["text_sha256"]
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return the documents retained by ``group_exact_duplicates``, preserving all columns."""
    return exclude_documents(
        docs, group_exact_duplicates(docs, keep, normalise).filter("NOT kept")
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of identical texts in each sorted batch.

    The first and last runs may span batches or partitions, so they emit their text for merging.
    """
    for batch in filter(len, batches):
        texts = batch["text"]
        differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], differs]))
        sizes = np.diff(starts, append=len(batch))
        rows = np.arange(len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_sha256": batch["text_sha256"],
                "run_first": batch["doc_id"].take(np.repeat(starts, sizes)),
                "run_size": np.repeat(sizes, sizes),
                "edge_text": texts.take(
                    pa.array(rows, mask=(rows != 0) & (rows != starts[-1]))
                ),
            }
        )
