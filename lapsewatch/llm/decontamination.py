"""Benchmark contamination detection for a training corpus, using suffix arrays.

Each task splits its documents into shards and builds a suffix array over each shard's words. Every
suffix of every benchmark item is then looked up in every shard by binary search, which gives the
exact matches with their lengths and positions. The corpus is never shuffled. A benchmark too large
to send to the tasks at once is searched block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_list,
    flatten,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from lapsewatch.llm.blocks import Block, iter_blocks, concat_ranges, find_run_bounds
from lapsewatch.llm.corpus import settle, select_texts, exclude_documents
from lapsewatch.llm.suffix_search import SuffixArray
from lapsewatch.llm.words import Words

SHARD_BYTES = 4 * 1024 * 1024
ITEM_BLOCK_BYTES = 4 * 1024 * 1024

_MATCH_SCHEMA = (
    "doc_id bigint, n_words bigint, hit_words array<int>, item_ids array<string>, "
    "longest struct<length: int, start: int, item_id: string>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """A match is ``window`` consecutive words of an item, or the whole of a shorter item.

    A document is contaminated if matches cover at least ``1 / one_word_in`` of its words.
    """

    window: int = 13
    one_word_in: int = 20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Match documents against benchmark ``items``, which have an ``item_id`` and a ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Returns one
    row per document with ``doc_id``, ``n_words``, the positions and count of matched words
    (``hit_words``, ``n_hit``), the sorted ``item_ids`` as strings, the ``longest`` match (length,
    start position and item id), and a ``contaminated`` flag.

    The shared corpus conventions apply: a null text has no words and is not contaminated, rows with
    a null id are dropped, and duplicate rows count once. Items with a null id or no words never
    match. Ties for the longest match go to the last position, then the greatest item id. Long texts
    are not truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(docs)
    items = items.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).dropna()
    total_bytes = items.agg(F.sum(length("text") + length("item_id"))).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        patterns = _Patterns.of(block.distinct().toArrow(), rule.window)
        return texts.mapInArrow(
            partial(_search_shards, patterns=patterns), _MATCH_SCHEMA
        )

    matches = (
        search_block(0)
        if n_blocks == 1
        else _combined([settle(search_block(i)) for i in range(n_blocks)])
    )
    n_hit = size("hit_words").cast("bigint")
    contaminated = (n_hit > 0) & (n_hit * rule.one_word_in >= col("n_words"))
    return matches.withColumns({"n_hit": n_hit, "contaminated": contaminated})


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, items, rule).filter("contaminated")
    )


def _combined(block_matches: list[DataFrame]) -> DataFrame:
    array_aggs = [
        array_sort(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    matches = reduce(DataFrame.unionByName, block_matches)
    return matches.groupBy("doc_id", "n_words").agg(
        *array_aggs, F.max("longest").alias("longest")
    )


@dataclass(frozen=True)
class _Patterns:
    """Items encoded as word ids, with the item index and minimum match length per position."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    item: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Patterns:
        items = items.sort_by("item_id")
        words = Words.folded(
            Block.of(pa.record_batch({"text": items["text"].combine_chunks()}))
        )
        vocabulary = words.strings().unique()
        item_idx = np.repeat(np.arange(items.num_rows), words.per_row() + 1)
        min_lengths = np.minimum(words.per_row(), window)[item_idx]
        item_ids = items["item_id"].combine_chunks()
        return cls(
            item_ids,
            vocabulary,
            _encode_words(words, vocabulary),
            item_idx,
            min_lengths,
        )


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Encode words as 1-based ``vocabulary`` ids, with 0 for unknown words and after each text."""
    word_ids = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy() + 1
    return np.insert(word_ids, words.offsets[1:], 0)


def _search_shards(
    batches: Iterator[pa.RecordBatch], patterns: _Patterns
) -> Iterator[pa.RecordBatch]:
    for shard in iter_blocks(batches, SHARD_BYTES):
        words = Words.folded(shard)
        starts = words.offsets + np.arange(len(shard) + 1)
        row_by_pos = np.repeat(np.arange(len(shard)), np.diff(starts))
        index = SuffixArray(_encode_words(words, patterns.vocabulary))
        lengths, items, (rows, row_items) = _find_matches(index, patterns, row_by_pos)

        positions = np.arange(len(lengths))
        hits = np.flatnonzero(np.maximum.accumulate(positions + lengths) > positions)
        longest_pos = (
            np.maximum.reduceat(lengths << 32 | positions, starts[:-1]) & 0xFFFFFFFF
        )
        unmatched = lengths[longest_pos] == 0
        longest = {
            "length": lengths[longest_pos].astype(np.int32),
            "start": (longest_pos - starts[:-1]).astype(np.int32),
            "item_id": patterns.item_ids.take(
                pa.array(items[longest_pos], mask=unmatched)
            ),
        }
        yield pa.record_batch(
            {
                "doc_id": shard.rows["doc_id"],
                "n_words": words.per_row(),
                "hit_words": pa.ListArray.from_arrays(
                    np.searchsorted(hits, starts),
                    (hits - starts[row_by_pos[hits]]).astype(np.int32),
                ),
                "item_ids": pa.ListArray.from_arrays(
                    np.searchsorted(rows, np.arange(len(starts))),
                    patterns.item_ids.take(row_items),
                ),
                "longest": pa.StructArray.from_arrays(
                    longest.values(), list(longest), mask=pa.array(unmatched)
                ),
            }
        )


def _find_matches(
    index: SuffixArray, patterns: _Patterns, row_by_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's longest match (length and item) and all matching (row, item) pairs."""
    lengths, items = np.zeros((2, len(row_by_pos)), np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    for matches in index.search(patterns.symbols):
        min_lengths = patterns.needed[matches.patterns]
        table = np.stack(
            [matches.firsts, matches.ends, patterns.item[matches.patterns], min_lengths]
        )
        starts, ends, item_idx, min_lengths = np.unique(
            table[:, min_lengths <= matches.length], axis=1
        )
        sizes = ends - starts

        last = find_run_bounds(starts)[1:] - 1
        positions = index.positions[concat_ranges(starts[last], sizes[last])]
        lengths[positions], items[positions] = matches.length, np.repeat(
            item_idx[last], sizes[last]
        )

        is_new = min_lengths == matches.length
        rows = row_by_pos[index.positions[concat_ranges(starts[is_new], sizes[is_new])]]
        pairs.append(np.stack([rows, np.repeat(item_idx[is_new], sizes[is_new])]))
    return lengths, items, np.unique(np.concatenate(pairs, axis=1), axis=1)
