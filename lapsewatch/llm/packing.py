"""Pack related documents into training sequences using BM25 retrieval.

One pass over the corpus computes the BM25 statistics, and another builds a sharded inverted index.
A seed document is used to query all shards, and its top-ranked unused neighbours across the corpus
fill the rest of its context window. The neighbour that overflows is split and seeds the next window.

A chain of such windows is a *lane*. Many lanes are filled together, so that one index scan serves
all their seeds. Only the last sequence in a lane can be incomplete. A single-shard corpus is packed
as one lane by one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from lapsewatch.llm.blocks import (
    Block,
    iter_blocks,
    lengths_to_offsets,
    coalesce_batches,
    release_memory,
    rebatch_by_key,
)
from lapsewatch.llm.bm25 import CorpusStatistics, ShardIndex
from lapsewatch.llm.corpus import settle, select_texts
from lapsewatch.llm.neighbours import (
    NO_SEED,
    SHARD_ARRAYS,
    best_unused,
    deserialize_shards,
)
from lapsewatch.llm.tokens import BlockEncoder
from lapsewatch.llm.words import TERM_COUNT, Words
from lapsewatch.operators.joins import lookup
from lapsewatch.sources.sessions import configured

ID_BYTES = 4
SHARD_BYTES = 4 * 1024 * 1024
SHARDS_PER_TASK = 16

# Per-document overhead added to the text size. Limits the number of short documents in a shard.
DOCUMENT_BYTES = 256

WINDOWS_PER_LANE = 32
MAX_LANES = 2048

# Limits on the hits fetched per scan. A lane that exhausts its hits queries again in the next scan.
FEWEST_HITS = 64
HITS_PER_SCAN = 2_000_000

_PLACEMENTS_PER_BATCH = 1_000_000
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Prevent Spark from converting a small Arrow table into per-row objects on the driver.
_ARROW_RELATION_CONF = {"spark.sql.execution.arrow.localRelationThreshold": "0"}
_COUNTS = ("docs_with_term", "docs", "words", "bytes")
_PLACEMENT_SCHEMA = "doc_id bigint, lane bigint, position bigint, ids binary"
# Each serialized shard is a multi-megabyte row, so row groups must be flushed after very few rows.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(SHARD_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 4096,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into ``window``-token sequences.

    Returns one row per document piece: ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its token
    ``ids`` as little-endian 32-bit integers. Sequence ids are unique but not consecutive. Ties are
    broken by the smaller ``doc_id``, so the result is independent of input partitioning. Every seed
    is scored against all unused documents, so the cost is quadratic in corpus size.

    The standard input rules apply: a null or empty text becomes the single token ``eos_id``, a long
    text spans multiple sequences, rows with a null id are dropped, and duplicate rows are packed
    once. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(docs)
    statistics, corpus_bytes = _count_corpus(texts)
    indexer = _Indexer(Path(tokenizer_path).read_text("utf-8"), statistics, eos_id)
    shards = max(math.ceil(corpus_bytes / shard_bytes), 1)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(shards, cores * math.ceil(shards / SHARDS_PER_TASK / cores))
    sharded = (
        texts.withColumn("shard", pmod(xxhash64("doc_id"), lit(shards)).cast("int"))
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard", "doc_id")
    )
    if shards == 1:
        placements = sharded.mapInArrow(
            partial(indexer.place_alone, window=window), _PLACEMENT_SCHEMA
        )
    else:
        schema = ", ".join(
            ["shard int", *(f"{name} binary" for name in [*SHARD_ARRAYS, "ids"])]
        )
        # A task holds several off-heap copies of its batch, so limit each batch to one shard.
        with configured(
            docs.sparkSession, {_ARROW_BATCH_BYTES_KEY: str(math.ceil(shard_bytes / 4))}
        ):
            index = settle(
                sharded.mapInArrow(indexer.index_shards, schema),
                **_WIDE_ROW_PARQUET_OPTIONS,
            )
            placements = _assign_lanes(index, shards, window)
    release_memory()
    return _split_into_pieces(placements, window)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Concatenate ``pack`` pieces into ``ids`` padded to ``window``, with ``piece_lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated = aggregate(
        "pieces.ids", lit(b""), lambda ids, piece: concat(ids, piece)
    )
    padded = rpad(
        concatenated, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            padded.alias("ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def compute_greedy_order(
    index: ShardIndex, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the greedy packing order of a shard's documents, given their token ``lengths``."""
    used = np.zeros(len(lengths), bool)
    order, packed_tokens = [], 0
    while len(order) < len(lengths):
        if packed_tokens % window:
            scores = index.scores(order[-1])
            end = packed_tokens - packed_tokens % window + window
        else:
            # No document overflows into this window, so seed it with the first unused document.
            scores = np.zeros(len(lengths))
            end = packed_tokens + 1
        scores[used] = -1
        while packed_tokens < end and len(order) < len(lengths):
            best = scores.argmax()
            used[best], scores[best] = True, -1
            order.append(best)
            packed_tokens += lengths[best]
    return np.array(order)


@dataclass(frozen=True)
class _Indexer:
    tokenizer_json: str
    statistics: CorpusStatistics
    end_id: int

    def index_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, index, ids, lengths in self._read(batches):
            arrays = [shard.column("doc_id"), lengths, *index.postings(), ids]
            serialized = {
                name: [arr.tobytes()]
                for name, arr in zip([*SHARD_ARRAYS, "ids"], arrays)
            }
            yield pa.record_batch({"shard": shard.rows["shard"][:1], **serialized})
        # The worker is reused for search, which does not need the memory used by the encoded words.
        release_memory()

    def place_alone(
        self, batches: Iterator[pa.RecordBatch], window: int
    ) -> Iterator[pa.RecordBatch]:
        for shard, index, ids, lengths in self._read(batches):
            order = compute_greedy_order(index, lengths, window)
            yield pa.record_batch(
                {
                    "doc_id": shard.column("doc_id")[order],
                    "lane": np.zeros(len(order), np.int64),
                    "position": lengths_to_offsets(lengths[order])[:-1],
                    "ids": _split_token_ids(ids, lengths).take(order),
                }
            )

    def _read(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[Block, ShardIndex, np.ndarray, np.ndarray]]:
        """Yield each shard with its index, token ids and per-document token counts."""
        encode = BlockEncoder(self.tokenizer_json)
        for shard in map(Block.of, rebatch_by_key(batches, "shard")):
            ids, offsets = encode(shard)
            ids = np.insert(ids, offsets[1:], self.end_id).astype("<u4")
            index = ShardIndex(Words.folded(shard), self.statistics)
            yield shard, index, ids, np.diff(offsets).astype(np.int64) + 1


@dataclass
class _Lane:
    """State of a chain of windows: tokens packed, the current window's seed, and search depth."""

    number: int
    filled: int = 0
    seed: int = NO_SEED
    depth: int = 1


def _assign_lanes(index: DataFrame, shards: int, window: int) -> DataFrame:
    """Return each document's token ``ids``, its ``lane`` and its start ``position`` in the lane."""
    size_aggs = F.max(F.length("doc_ids")), F.sum(F.length("ids"))
    doc_id_bytes, token_bytes = index.agg(*size_aggs).first()
    used = np.zeros((shards, doc_id_bytes // 8), bool)
    placements = _fill_lanes(
        partial(best_unused, index), used, token_bytes // ID_BYTES, window
    )
    with configured(index.sparkSession, _ARROW_RELATION_CONF):
        placement_dfs = [
            settle(index.sparkSession.createDataFrame(pa.table(batch)))
            for batch in coalesce_batches(placements, _PLACEMENTS_PER_BATCH)
        ]
    docs = index.select("shard", "doc_ids", "doc_tokens", "ids")
    docs = docs.mapInArrow(_read_document_tokens, "doc_id bigint, ids binary")
    return lookup(
        docs, reduce(DataFrame.unionByName, placement_dfs), ["doc_id"], "inner"
    )


def _fill_lanes(
    search: Callable, used: np.ndarray, tokens: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Assign documents to lanes until all ``tokens`` are packed, yielding a batch per ``search``.

    After each search, the lanes claim neighbours in order. Each hit list is the top-k of all unused
    documents, so its first hit not claimed by an earlier lane is the best remaining in the corpus.
    """
    count = min(math.ceil(tokens / window / WINDOWS_PER_LANE), MAX_LANES)
    lanes = {n: _Lane(n) for n in range(count)}
    used_flat = used.ravel()
    total_free_slots = 0
    while tokens:
        release_memory()
        hits_by_seed, placements = (
            search(used, _get_search_depths(list(lanes.values()))),
            [],
        )
        for lane in list(lanes.values()):
            hits = hits_by_seed[lane.seed]
            free_slots = -lane.filled % window
            unused = np.flatnonzero(~used_flat[hits["number"]])
            offsets = lengths_to_offsets(hits["tokens"][unused])
            # If no document overflows into the window, first select a single document as its seed.
            num_needed = int(np.searchsorted(offsets, max(free_slots, 1)))
            exhausted, count = num_needed > len(unused), min(num_needed, len(unused))
            total_free_slots -= free_slots
            if (
                0 < free_slots < offsets[count]
                and tokens - offsets[count - 1] <= total_free_slots
            ):
                # The remaining tokens fit in the other lanes' windows, so do not open a new one.
                count -= 1
                del lanes[lane.number]

            selected = hits[unused[:count]]
            used_flat[selected["number"]] = True
            positions = lane.filled + offsets[:count]
            placements.append(
                (selected["doc_id"], np.full(count, lane.number), positions)
            )
            lane.filled += int(offsets[count])
            tokens -= int(offsets[count])
            if lane.number not in lanes:
                continue
            total_free_slots += -lane.filled % window
            if lane.seed != NO_SEED:
                lane.depth = 4 * (
                    len(hits) if exhausted else int(unused[count - 1]) + 1
                )
            if not exhausted:
                lane.seed = (
                    int(selected["number"][-1]) if lane.filled % window else NO_SEED
                )
        del hits_by_seed, hits
        columns = [np.concatenate(column) for column in zip(*placements)]
        yield pa.record_batch(columns, names=["doc_id", "lane", "position"])


def _get_search_depths(lanes: list[_Lane]) -> dict[int, int]:
    """Return the number of hits to fetch per seed. Lanes without a seed share one hit list."""
    depths: dict[int, int] = {}
    for lane in lanes:
        depths[lane.seed] = depths.get(lane.seed, 0) + max(lane.depth, FEWEST_HITS)
    scale = min(HITS_PER_SCAN / sum(depths.values()), 1)
    return {seed: math.ceil(depth * scale) for seed, depth in depths.items()}


def _read_document_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, arrays in deserialize_shards(batches, ids="<u4"):
        ids = _split_token_ids(arrays["ids"], arrays["doc_tokens"])
        yield pa.record_batch({"doc_id": arrays["doc_ids"], "ids": ids})


def _split_into_pieces(placements: DataFrame, window: int) -> DataFrame:
    """Split documents at window boundaries.

    Uses Spark SQL to avoid the memory cost of a second Python worker per task.
    """
    tokens = f"(length(ids) DIV {ID_BYTES})"
    windows = f"sequence(position DIV {window}, (position + {tokens} - 1) DIV {window})"
    start = f"greatest(turn * {window} - position, 0)"
    length = f"(least((turn + 1) * {window} - position, {tokens}) - {start})"
    return placements.selectExpr("*", f"explode({windows}) AS turn").selectExpr(
        "doc_id",
        f"{start} AS start",
        f"{length} AS length",
        f"{tokens} AS doc_tokens",
        "shiftleft(lane, 32) + turn AS sequence_id",
        f"(position + {start}) % {window} AS offset",
        f"substring(ids, int({start} * {ID_BYTES} + 1), int({length} * {ID_BYTES})) AS ids",
    )


def _split_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split the flat ``ids`` array into binary values with the given token ``lengths``."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ID_BYTES),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _count_corpus(texts: DataFrame) -> tuple[CorpusStatistics, int]:
    """Return the BM25 statistics and the corpus size in bytes, including per-document overhead.

    Collects at most ``TERM_COUNT`` rows to the driver.
    """
    schema = ", ".join(["term int", *(f"{name} bigint" for name in _COUNTS)])
    sums = [F.sum(name).alias(name) for name in _COUNTS]
    counts = settle(texts.mapInArrow(_count_terms, schema).groupBy("term").agg(*sums))
    terms, doc_freqs = (
        column.to_numpy() for column in counts.select("term", _COUNTS[0]).toArrow()
    )
    num_docs, num_words, size = counts.filter("term = 0").select(
        *_COUNTS[1:]
    ).first() or (0, 0, 0)
    return (
        CorpusStatistics.of(
            np.bincount(terms, doc_freqs, TERM_COUNT), num_docs, num_words
        ),
        size,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each term's document frequency. The row for term 0 also holds the task's totals."""
    counts = np.zeros((len(_COUNTS), TERM_COUNT), np.int64)
    for block in iter_blocks(batches):
        words = Words.folded(block)
        np.add.at(counts[0], words.term_counts()[1], 1)
        size = len(block.data) + len(block) * DOCUMENT_BYTES
        counts[1:, 0] += len(block), len(words.starts), size
    terms = np.flatnonzero(counts[0] + counts[1])
    yield pa.record_batch(
        [terms.astype(np.int32), *counts[:, terms]], names=["term", *_COUNTS]
    )
