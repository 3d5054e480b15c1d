"""Operations on document byte spans: rows of ``doc_id``, ``start`` and an exclusive ``end``."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    sort_array,
    struct,
)

from lapsewatch.llm.blocks import iter_blocks
from lapsewatch.llm.corpus import settle
from lapsewatch.operators.joins import lookup

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CUT_BLOCK_BYTES = 4 * 1024 * 1024


def with_islands(spans: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add an ``island`` id shared by overlapping or adjacent spans in a group (gaps and islands)."""
    window = Window.partitionBy(*partition_cols).orderBy("start", "end")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("island", (col("start") > max_prev_end).cast("int"))
    return flagged.withColumn("island", coalesce(F.sum("island").over(window), lit(0)))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    return (
        with_islands(spans, ["doc_id"])
        .groupBy("doc_id", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Add a sorted array of ``spans`` to each text, using a left or inner join."""
    sorted_spans = sort_array(collect_list(struct("start", "end"))).cast(_SPANS_TYPE)
    spans_by_doc = settle(spans.groupBy("doc_id").agg(sorted_spans.alias("spans")))
    joined = lookup(texts, spans_by_doc, ["doc_id"], how)
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove disjoint spans from binary texts.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans``, the remaining bytes as ``kept``, and
    ``n_removed``.
    """
    schema = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"
    cleaned = with_spans(texts, spans, "left").mapInArrow(
        _remove_spans_from_batches, schema
    )
    return cleaned.withColumn("n_removed", col("n_bytes") - length("kept"))


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _CUT_BLOCK_BYTES):
        rows = block.rows
        cleaned = map(
            _remove_spans_from_text, rows["text"].to_pylist(), rows["spans"].to_pylist()
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": block.offsets[1:] - block.offsets[:-1],
                "spans": rows["spans"],
                "kept": pa.array(cleaned, pa.binary()),
            }
        )


def _remove_spans_from_text(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
