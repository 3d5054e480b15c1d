"""Exact substring deduplication using a bucketed suffix array.

A *window* is a substring of the minimum repeat length, and its *anchor* is the 32-byte substring
with the lowest rolling hash. Equal windows have equal anchors, so suffixes can be partitioned by
the anchor of their first window without any LCP interval spanning two buckets. Consecutive windows
usually share an anchor and are shuffled together as one *excerpt*.

1. Shuffle only the anchor hashes to find the excerpts that share a bucket.
2. Extract those excerpts and deduplicate them, so that copies add no further work.
3. Scan each bucket's enhanced suffix array for maximal repeats and all their occurrences.
4. Join the repeats found in each distinct excerpt back to all its copies.

Hashes only determine partitioning; every repeat is verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from lapsewatch.llm.blocks import (
    Block,
    iter_blocks,
    lengths_to_offsets,
    coalesce_batches,
    concat_ranges,
    find_run_bounds,
    rebatch_by_key,
)
from lapsewatch.llm.corpus import (
    narrow_lookup,
    with_deterministic_order,
    settle,
    select_texts,
)
from lapsewatch.llm.hashing import (
    GEAR_WINDOW,
    sliding_uint64,
    compute_gear_hashes,
    hash_tuples,
    sliding_min,
)
from lapsewatch.llm.lcp_intervals import find_maximal_repeats
from lapsewatch.llm.spans import remove_spans, merge_spans, with_islands, with_spans
from lapsewatch.operators.joins import SizedTable

MIN_BYTES = 100
MAX_EXCERPTS_PER_BUCKET = 4096
ANCHOR_BATCH_SIZE = 500_000
EXCERPTS_PER_SCAN = 1024
EXCERPTS_PER_BATCH = 20_000

_ANCHOR_SCHEMA = (
    "doc_id bigint, start int, end int, anchor bigint, shared boolean, salt bigint"
)
_EXCERPT_SCHEMA = "doc_id bigint, start int, anchor bigint, digest binary, text binary"
_OCCURRENCE_SCHEMA = (
    "digest binary, offset int, length int, first_doc bigint, first_start int, leads boolean, "
    "window struct<bytes: binary, copies: bigint>"
)
_WINDOW_TYPE = pa.struct({"bytes": pa.binary(), "copies": pa.int64()})


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_excerpts: int = MAX_EXCERPTS_PER_BUCKET,
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes``, keeping the first occurrence of each.

    Occurrences are ordered by document id, then by offset. They may overlap, but never cross
    documents. Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the removed
    ``spans`` and the remaining bytes as ``kept``. A span may split a multi-byte character.

    Null text is treated as empty, rows with a null id are dropped, and duplicate rows count once.
    ``bucket_excerpts`` limits memory per task and does not affect the result. Long texts are not
    truncated, extra columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(docs)
    locations, repeats = _find_repeat_groups(texts, min_bytes, bucket_excerpts)

    # All repeats in an excerpt contain its anchor, so their union is a single span.
    def covering_span(condition: Column) -> Column:
        start = col("offset")
        end = col("offset") + col("length")
        return array(F.min(when(condition, start)), F.max(when(condition, end)))

    first_copy = expr(
        "CASE WHEN leads THEN struct(first_doc, first_start - offset) END"
    )
    excerpt_spans = settle(
        repeats.groupBy("digest").agg(
            F.min(first_copy).alias("lead"),
            covering_span(~col("leads")).alias("in_lead"),
            covering_span(lit(True)).alias("in_others"),
        )
    )
    span = expr("IF(lead = struct(doc_id, start), in_lead, in_others)")
    spans = narrow_lookup(locations, excerpt_spans, ["digest"], "inner").select(
        "doc_id",
        (col("start") + span[0]).alias("start"),
        (col("start") + span[1]).alias("end"),
    )
    return remove_spans(texts, merge_spans(spans.filter("start IS NOT NULL")))


def maximal_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_excerpts: int = MAX_EXCERPTS_PER_BUCKET,
) -> DataFrame:
    """Return every occurrence of each maximal repeat of at least ``min_bytes``.

    Input is handled as in ``remove_duplicate_substrings``. A repeat is keyed by its first occurrence
    and size (``first_doc``, ``first_start``, ``length``) and has ``n_occurrences`` rows, each with a
    ``doc_id`` and a ``start``. Repeats spanning several buckets are reassembled. A repeat containing
    a more frequent one may be reported as the fragments before and after the inner repeat.
    """
    locations, repeats = _find_repeat_groups(
        select_texts(docs), min_bytes, bucket_excerpts
    )
    fragment_keys = ["first_doc", "first_start", "length"]
    repeats_by_digest = repeats.groupBy("digest").agg(
        collect_list(struct("offset", *fragment_keys)).alias("all")
    )
    occurrences = settle(
        narrow_lookup(locations, repeats_by_digest, ["digest"], "inner")
        .select("doc_id", "start", inline("all"))
        .selectExpr(*fragment_keys, "doc_id", "start + offset - first_start AS shift")
    )
    # Fragments of one repeat overlap and occur in the same documents at the same relative offsets.
    fragments = occurrences.groupBy(*fragment_keys).agg(
        count("*").alias("n_occurrences"),
        bit_xor(xxhash64("doc_id", "shift")).alias("shape"),
    )
    group_keys = ["first_doc", "n_occurrences", "shape"]
    spans = fragments.selectExpr(
        "*", "first_start AS start", "first_start + length AS end"
    )
    merged_repeats = (
        with_islands(spans, group_keys)
        .groupBy(*group_keys, "island")
        .agg(
            F.min(struct(*fragment_keys)).alias("piece"),
            expr("max(end) - min(start) AS whole"),
        )
        .select("piece.*", "whole", "n_occurrences")
    )
    return narrow_lookup(
        occurrences, merged_repeats, fragment_keys, "inner"
    ).selectExpr(
        "first_doc",
        "first_start",
        "whole AS length",
        "n_occurrences",
        "doc_id",
        "first_start + shift AS start",
    )


def _find_repeat_groups(
    texts: DataFrame, min_bytes: int, bucket_excerpts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of all candidate excerpts and the repeats in each distinct excerpt.

    Both DataFrames identify an excerpt by ``digest``. ``leads`` is true if the row, taken in the
    excerpt's first copy, is the repeat's first occurrence.
    """
    if min_bytes < GEAR_WINDOW:
        raise ValueError(f"min_bytes must be at least {GEAR_WINDOW}")
    anchors = with_deterministic_order(texts).mapInArrow(
        partial(_compute_anchors, min_bytes=min_bytes), _ANCHOR_SCHEMA
    )
    bucket_size = count("*").over(Window.partitionBy("anchor", "salt"))
    shared_anchors = anchors.withColumn("size", bucket_size).filter(
        "shared OR size > 1"
    )
    regions = with_spans(
        texts, merge_spans(shared_anchors.select("doc_id", "start", "end")), "inner"
    )
    excerpts = settle(
        regions.mapInArrow(
            partial(_extract_excerpts, min_bytes=min_bytes), _EXCERPT_SCHEMA
        )
    )
    distinct_excerpts = settle(
        excerpts.groupBy("anchor", "digest", "text")
        .agg(
            F.min(struct("doc_id", "start")).alias("first"), count("*").alias("copies")
        )
        .select("anchor", "digest", "text", "first.*", "copies")
    )

    bucket_counts = distinct_excerpts.groupBy("anchor").agg(count("*").alias("crowd"))
    skewed_buckets = SizedTable.of(bucket_counts.filter(col("crowd") > bucket_excerpts))
    partition_key = when(isnull("crowd"), col("anchor")).otherwise(xxhash64("digest"))
    repeats = (
        narrow_lookup(distinct_excerpts, skewed_buckets, ["anchor"])
        .withColumn("anchor", partition_key)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_scan_buckets, min_bytes=min_bytes), _OCCURRENCE_SCHEMA)
    )
    repeats = (
        _match_duplicate_windows(settle(repeats))
        if skewed_buckets.count
        else repeats.drop("window")
    )
    return excerpts.select("digest", "doc_id", "start"), repeats


def _match_duplicate_windows(occurrences: DataFrame) -> DataFrame:
    """Keep the duplicates from ``_build_single_window_rows``, keyed by their first occurrence."""
    windows = occurrences.filter("window IS NOT NULL")
    location = struct("first_doc", "first_start")
    duplicates = settle(
        windows.groupBy("window.bytes")
        .agg(
            F.min(location).alias("first"), F.sum("window.copies").alias("occurrences")
        )
        .filter("occurrences > 1")
    )
    matched = narrow_lookup(
        windows.select("*", "window.bytes"), duplicates, ["bytes"], "inner"
    )
    window_repeats = matched.select(
        "digest", "offset", "length", "first.*", location == col("first")
    )
    return occurrences.filter("window IS NULL").drop("window").union(window_repeats)


def _compute_excerpt_ranges(
    block: Block, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each excerpt's range of window start positions and its anchor hash."""
    hashes = compute_gear_hashes(block.data)[GEAR_WINDOW - 1 :].astype(np.uint64)
    packed_keys = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    anchor_positions = sliding_min(packed_keys, min_bytes - GEAR_WINDOW + 1).astype(
        np.uint32
    )

    start_limits = np.maximum(block.offsets[1:] - min_bytes + 1, block.offsets[:-1])
    bounds = np.sort(
        np.concatenate([find_run_bounds(anchor_positions), block.offsets, start_limits])
    )
    bounds = bounds[find_run_bounds(bounds)[:-1]]
    within_doc = bounds[:-1] < start_limits[block.row_at(bounds[:-1])]
    starts = bounds[:-1][within_doc]
    ends = bounds[1:][within_doc]

    chunks = sliding_uint64(block.data)
    positions = anchor_positions[starts].astype(np.int64)
    anchors = hash_tuples(
        *(chunks[positions + offset] for offset in range(0, GEAR_WINDOW, 8))
    )
    return starts, ends, anchors.view(np.int64)


def _compute_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each excerpt's anchor, flagged as ``shared`` if known to repeat within the task.

    One row per anchor is enough to detect matches across tasks, so the rest are salted. This keeps
    buckets as small as a partial aggregation would, even for hot keys.
    """

    def build_anchor_batch(block: Block) -> pa.RecordBatch:
        starts, ends, anchors = _compute_excerpt_ranges(block, min_bytes)
        row_idx = block.row_at(starts)
        return pa.record_batch(
            {
                "doc_id": block.column("doc_id")[row_idx],
                "start": (starts - block.offsets[row_idx]).astype(np.int32),
                "end": (ends - block.offsets[row_idx]).astype(np.int32),
                "anchor": anchors,
            }
        )

    for batch in coalesce_batches(
        map(build_anchor_batch, iter_blocks(batches)), ANCHOR_BATCH_SIZE
    ):
        anchors = batch["anchor"].to_numpy()
        order = np.argsort(anchors, kind="stable")
        bounds = find_run_bounds(anchors[order])
        is_first = np.zeros(len(batch), bool)
        is_shared = np.ones(len(batch), bool)
        is_first[order[bounds[:-1]]] = True
        is_shared[order[bounds[:-1]]] = np.diff(bounds) > 1
        salt = pa.array(batch["doc_id"].to_numpy(), mask=is_first)
        yield batch.append_column("shared", pa.array(is_shared)).append_column(
            "salt", salt
        )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the excerpts whose windows start within their document's ``spans``."""
    for block in iter_blocks(batches):
        spans = block.rows["spans"]
        row_idx = np.repeat(
            np.arange(len(block)), pc.list_value_length(spans).to_numpy()
        )
        span_starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        doc_offsets = block.offsets[row_idx]
        region_texts = block.slices(
            doc_offsets + span_starts, doc_offsets + ends + min_bytes - 1
        )
        regions = Block.of(pa.record_batch({"text": region_texts}))

        excerpt_ranges = np.stack(_compute_excerpt_ranges(regions, min_bytes))
        # Limit the batch size: a long run of one character produces an excerpt for every byte.
        for offset in range(0, excerpt_ranges.shape[1], EXCERPTS_PER_BATCH):
            starts, ends, anchors = excerpt_ranges[
                :, offset : offset + EXCERPTS_PER_BATCH
            ]
            region_idx = regions.row_at(starts)
            texts = regions.slices(starts, ends + min_bytes - 1)
            yield pa.record_batch(
                {
                    "doc_id": block.column("doc_id")[row_idx[region_idx]],
                    "start": (
                        span_starts[region_idx] + starts - regions.offsets[region_idx]
                    ).astype(np.int32),
                    "anchor": anchors,
                    "digest": list(map(xxhash.xxh3_128_digest, texts)),
                    "text": texts,
                }
            )


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor", EXCERPTS_PER_SCAN):
        # Sort so that a window's first occurrence has the lowest position in the block.
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        yield _find_repeat_occurrences(
            Block.of(batch.filter(batch["crowd"].is_null())), min_bytes
        )
        yield _build_single_window_rows(
            Block.of(batch.filter(batch["crowd"].is_valid())), min_bytes
        )


def _find_repeat_occurrences(block: Block, min_bytes: int) -> pa.RecordBatch:
    """Return one row per occurrence of a maximal repeat in the block's distinct excerpts."""
    repeats = find_maximal_repeats(
        block, _get_suffix_positions(block, min_bytes), min_bytes
    )
    min_positions = np.minimum.reduceat(
        repeats.positions, lengths_to_offsets(repeats.sizes)[:-1]
    )
    repeat_ids = np.repeat(np.arange(len(min_positions)), repeats.sizes)
    unique_idx = find_run_bounds(repeat_ids, repeats.positions)[:-1]
    lengths = repeats.lengths[repeat_ids[unique_idx]]
    first_positions = min_positions[repeat_ids[unique_idx]]
    batch = _build_occurrence_batch(
        block, repeats.positions[unique_idx], lengths, first_positions
    )
    return batch.append_column("window", pa.nulls(len(batch), _WINDOW_TYPE))


def _build_single_window_rows(block: Block, min_bytes: int) -> pa.RecordBatch:
    """Return one row per suffix for skewed buckets that are too large for a single task.

    Such buckets come from, for example, boilerplate that appears in many different contexts. Each
    suffix is truncated to one ``window``. The LCP intervals then become groups of equal windows,
    which cover the same bytes and let Spark use partial aggregation.
    """
    starts = concat_ranges(block.offsets[:-1], np.diff(block.offsets) - min_bytes + 1)
    window_bytes = pa.array(block.slices(starts, starts + min_bytes), pa.binary())
    copies = block.rows["copies"].take(block.row_at(starts))
    windows = pa.StructArray.from_arrays([window_bytes, copies], type=_WINDOW_TYPE)
    batch = _build_occurrence_batch(
        block, starts, np.full(len(starts), min_bytes), starts
    )
    return batch.append_column("window", windows)


def _build_occurrence_batch(
    block: Block,
    positions: np.ndarray,
    lengths: np.ndarray,
    first_positions: np.ndarray,
) -> pa.RecordBatch:
    """Build rows for the substrings at ``positions``, which first occur at ``first_positions``."""
    row_idx = block.row_at(positions)
    first_row_idx = block.row_at(first_positions)
    first_start = (
        block.column("start")[first_row_idx]
        + first_positions
        - block.offsets[first_row_idx]
    )
    return pa.record_batch(
        {
            "digest": block.rows["digest"].take(row_idx),
            "offset": (positions - block.offsets[row_idx]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "first_doc": block.column("doc_id")[first_row_idx],
            "first_start": first_start.astype(np.int32),
            "leads": positions == first_positions,
        }
    )


def _get_suffix_positions(block: Block, min_bytes: int) -> np.ndarray:
    """Return window start positions, listing the first window of a duplicated excerpt twice.

    An excerpt in a singleton bucket can only match its own copies, so it needs no other suffixes.
    """
    _, bucket_idx, bucket_sizes = np.unique(
        block.column("anchor"), return_inverse=True, return_counts=True
    )
    window_counts = np.where(
        bucket_sizes[bucket_idx] > 1, np.diff(block.offsets) - min_bytes + 1, 1
    )
    starts = block.offsets[:-1]
    return np.sort(
        np.concatenate(
            [concat_ranges(starts, window_counts), starts[block.column("copies") > 1]]
        )
    )
