"""Substring deduplication using content-defined chunking.

Each text is split at the local minima of a rolling gear hash. A boundary depends only on the
surrounding bytes, so an insertion changes only the chunks it touches. Among chunks with the same
128-bit digest, all but the first occurrence are duplicates. Duplicate substrings rarely align with
chunk boundaries, so each run of duplicate chunks is extended for as long as its adjacent bytes
match those next to the first occurrence of its outermost chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from lapsewatch.llm.blocks import (
    Block,
    iter_blocks,
    coalesce_batches,
    concat_ranges,
    find_run_bounds,
)
from lapsewatch.llm.corpus import (
    narrow_lookup,
    with_deterministic_order,
    settle,
    select_texts,
)
from lapsewatch.llm.hashing import GEAR_WINDOW, compute_gear_hashes, sliding_min
from lapsewatch.llm.spans import remove_spans, merge_spans, with_islands
from lapsewatch.operators.joins import lookup

CHUNKS_PER_BATCH = 1_000_000

_CHUNK_SCHEMA = "doc_id bigint, start int, end int, high bigint, low bigint, seen boolean, recurs boolean"
_EDGE_KEY = ["high", "low", "forward"]
_EDGE_CONTEXT_SCHEMA = (
    "doc_id bigint, at bigint, high bigint, low bigint, forward boolean, beside binary"
)


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk size settings and the minimum duplicate length to remove.

    A boundary has the lowest hash within ``reach`` bytes on either side, so chunks average twice
    that size. Regions with no boundary are split every ``max_bytes``. A run of duplicate chunks is
    removed only if it spans at least ``min_run_bytes`` once extended to the full match, which
    preserves common phrases. Duplicates that do not contain a whole chunk are not detected.
    """

    reach: int = 16
    max_bytes: int = 256
    min_run_bytes: int = 100


def deduplicate_chunks(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Remove chunks that also occur earlier in the same document or in one with a lower ID.

    Returns each document's ``doc_id``, ``n_bytes``, ``n_removed``, removed byte ``spans`` and
    remaining ``text``. Multi-byte characters are never split. The common rules apply: null text
    becomes empty, rows with a null ID are dropped, and duplicate rows count once. Text is never
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    texts_df = select_texts(docs)
    chunks_df = with_deterministic_order(texts_df).mapInArrow(
        partial(_chunk_batches, chunking=chunking), _CHUNK_SCHEMA
    )
    # Chunks already seen within their task are known duplicates. Salt them to avoid skew: even a
    # hot digest is left with only as many unsalted rows as after a partial aggregation.
    salt = when(col("seen"), col("doc_id"))
    digest_window = Window.partitionBy("high", "low", salt).orderBy("doc_id", "start")
    flags = {
        "repeated": col("seen") | (row_number().over(digest_window) > 1),
        "recurs": col("recurs") | lead("doc_id").over(digest_window).isNotNull(),
    }
    shared_df = settle(
        chunks_df.withColumns(flags).filter("repeated OR recurs").drop("seen", "recurs")
    )
    runs_df = merge_spans(_extend_duplicate_runs(texts_df, shared_df, chunking))
    deduped_df = remove_spans(
        texts_df, runs_df.filter(col("end") - col("start") >= chunking.min_run_bytes)
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


def find_chunk_bounds(block: Block, chunking: ChunkingSettings) -> np.ndarray:
    """Return each chunk's start offset in the block, followed by the end of the last chunk."""
    radius = chunking.reach
    hashes = compute_gear_hashes(block.data)
    window_min = sliding_min(hashes, radius)
    neighbor_min = np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
    cut_points = np.flatnonzero(hashes[radius:-radius] <= neighbor_min) + radius + 1
    # Skip cut points near either end of a text, where they would depend on adjacent texts.
    row_indices = block.row_at(cut_points)
    min_cut = block.offsets[row_indices] + radius + GEAR_WINDOW
    max_cut = block.offsets[row_indices + 1] - radius
    cut_points = _downsample_cuts(
        cut_points[(min_cut <= cut_points) & (cut_points <= max_cut)], radius
    )
    bounds = np.sort(np.concatenate([cut_points, block.offsets]))

    chunk_counts = -(-np.diff(bounds) // chunking.max_bytes)
    starts = (
        np.repeat(bounds[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * chunking.max_bytes
    )
    text_starts = block.offsets[block.row_at(starts)]
    for _ in range(3):
        starts -= (block.data[starts] >> 6 == 0b10) & (starts > text_starts)
    return np.append(starts[find_run_bounds(starts)[:-1]], len(block.data))


def _downsample_cuts(cut_points: np.ndarray, radius: int) -> np.ndarray:
    """Keep every nth cut point where a short repeating pattern ties hashes, giving equal chunks."""
    gaps = np.diff(cut_points, prepend=0)
    position_in_run = concat_ranges(1, np.diff(find_run_bounds(gaps)))
    return cut_points[position_in_run % (radius // gaps + 1) == 0]


def _extend_duplicate_runs(
    texts_df: DataFrame, shared_df: DataFrame, chunking: ChunkingSettings
) -> DataFrame:
    """Return spans for each run of duplicate chunks and its backward and forward extensions.

    Each edge's context bytes are read in its text's partition, then shuffled once for comparison.
    """
    start_edge, end_edge = (
        struct(
            col(side).alias("at"), "high", "low", lit(side == "end").alias("forward")
        )
        for side in ("start", "end")
    )
    run_edges = array(min_by(start_edge, "start"), max_by(end_edge, "start"))
    runs_df = settle(
        with_islands(shared_df.filter("repeated"), ["doc_id"])
        .groupBy("doc_id", "island")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            run_edges.alias("sides"),
        )
    )
    edges_df = runs_df.select("doc_id", inline("sides"))
    edge_keys_df = edges_df.select(*_EDGE_KEY).distinct().hint("merge")
    originals_df = shared_df.filter("NOT repeated").join(edge_keys_df, ["high", "low"])
    originals_df = originals_df.withColumn("at", expr("if(forward, end, start)"))
    # A longer match would cover the next chunk and all bytes that determine its boundary, so that
    # chunk would already be part of the run.
    margin = chunking.max_bytes + 2 * chunking.reach + GEAR_WINDOW
    original_context_df = settle(
        _with_edge_context(texts_df, originals_df, margin).selectExpr(
            *_EDGE_KEY, "beside AS original"
        )
    )
    # Read one extra byte to detect whether the longest match ends inside a multi-byte character.
    context_pairs_df = narrow_lookup(
        _with_edge_context(texts_df, edges_df, margin + 1),
        original_context_df,
        _EDGE_KEY,
        "inner",
        source=edges_df,
    )
    extensions_df = context_pairs_df.select(
        "doc_id", "at", "forward", "beside", "original"
    ).mapInArrow(_compute_extension_spans, "doc_id bigint, start bigint, end bigint")
    return extensions_df.filter("start < end").union(
        runs_df.select("doc_id", "start", "end")
    )


def _with_edge_context(
    texts_df: DataFrame, edges_df: DataFrame, count: int
) -> DataFrame:
    """Add up to ``count`` context bytes to each edge as ``beside``, dropping edges with none."""
    edge_list = collect_list(struct("at", *_EDGE_KEY)).alias("edges")
    joined_df = lookup(
        texts_df, edges_df.groupBy("doc_id").agg(edge_list), ["doc_id"], "inner"
    )
    return joined_df.mapInArrow(
        partial(_read_edge_context, count=count), _EDGE_CONTEXT_SCHEMA
    )


def _slice_edge_context(text: bytes, edge: dict, count: int) -> bytes:
    """Return up to ``count`` bytes adjacent to an edge, nearest first."""
    offset = edge["at"]
    return (
        text[offset : offset + count]
        if edge["forward"]
        else text[max(offset - count, 0) : offset][::-1]
    )


def _read_edge_context(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        rows = [
            {"doc_id": doc["doc_id"], **edge, "beside": context}
            for doc in block.rows.to_pylist()
            for edge in doc["edges"]
            if (context := _slice_edge_context(doc["text"], edge, count))
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _compute_extension_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        doc_ids, *edge_columns = batch.to_pydict().values()
        starts, ends = zip(*map(_find_extension_span, *edge_columns))
        yield pa.record_batch({"doc_id": doc_ids, "start": starts, "end": ends})


def _find_extension_span(
    at: int, forward: bool, beside: bytes, original: bytes
) -> tuple[int, int]:
    """Return the byte span of whole characters where an edge's context matches the original's."""
    match_len = len(commonprefix([beside, original]))
    # The byte after the cut must start a UTF-8 character. Going backward, it is the last matched byte.
    while (
        match_len
        and (next_idx := match_len - (not forward)) < len(beside)
        and beside[next_idx] >> 6 == 0b10
    ):
        match_len -= 1
    return (at, at + match_len) if forward else (at - match_len, at)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunking: ChunkingSettings
) -> Iterator[pa.RecordBatch]:
    """Yield chunk spans and digests, flagging earlier (``seen``) and later (``recurs``) copies per batch."""
    hashed_batches = (_hash_chunks(block, chunking) for block in iter_blocks(batches))
    for chunks in coalesce_batches(hashed_batches, CHUNKS_PER_BATCH):
        high, low, doc_id = (
            chunks[name].to_numpy() for name in ("high", "low", "doc_id")
        )
        order = np.lexsort([doc_id, high])
        bounds = find_run_bounds(high[order], low[order])
        seen, recurs = np.ones((2, len(chunks)), bool)
        seen[order[bounds[:-1]]] = recurs[order[bounds[1:] - 1]] = False
        yield chunks.append_column("seen", pa.array(seen)).append_column(
            "recurs", pa.array(recurs)
        )


def _hash_chunks(block: Block, chunking: ChunkingSettings) -> pa.RecordBatch:
    bounds = find_chunk_bounds(block, chunking)
    starts, ends = bounds[:-1], bounds[1:]
    row_indices = block.row_at(starts)
    digests = b"".join(map(xxhash.xxh3_128_digest, block.slices(starts, ends)))
    digest_halves = np.frombuffer(digests, "<i8").reshape(-1, 2)
    return pa.record_batch(
        {
            "doc_id": block.column("doc_id")[row_indices],
            "start": (starts - block.offsets[row_indices]).astype(np.int32),
            "end": (ends - block.offsets[row_indices]).astype(np.int32),
            "high": digest_halves[:, 0],
            "low": digest_halves[:, 1],
        }
    )
