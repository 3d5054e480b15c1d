"""Test the shared operator helpers against pure Python reference implementations."""

import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.blocks import Block, iter_blocks, rebatch_by_key
from lapsewatch.llm.components import find_connected_components
from lapsewatch.llm.corpus import deduplicate_by_id, exclude_documents
from lapsewatch.llm.hashing import GEAR, compute_gear_hashes, sliding_min
from lapsewatch.llm.words import Words
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_documents

hypothesis_settings = settings(deadline=None, database=None)
byte_texts = st.lists(st.binary(max_size=30), min_size=1, max_size=8)


@hypothesis_settings
@given(byte_texts, st.integers(1, 40))
def test_iter_blocks_keeps_texts_intact(texts, block_bytes):
    batch = pa.record_batch({"text": [b"skipped", *texts]}).slice(1)
    block_texts = [
        block.slices(block.offsets[:-1], block.offsets[1:])
        for block in iter_blocks([batch], block_bytes)
    ]
    assert sum(block_texts, []) == texts


@hypothesis_settings
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9), st.integers(1, 9))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size, min_rows):
    keys.sort()
    offsets = range(0, len(keys), batch_size)
    batches = [pa.record_batch({"key": keys[i : i + batch_size]}) for i in offsets]
    expected = []
    for _, group in groupby(keys):
        if not expected or len(expected[-1]) >= min_rows:
            expected.append([])
        expected[-1] += group
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ] == expected


@hypothesis_settings
@given(st.binary(max_size=90))
def test_gear_hashes_match_recurrence(data):
    expected, rolling_hash = [], 0
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**32
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_min(np.array(values), width).tolist() == expected


@hypothesis_settings
@given(byte_texts)
def test_words_do_not_cross_text_boundaries(texts):
    block = Block.of(pa.record_batch({"text": texts}))
    expected = [re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()) for text in texts]
    assert Words.folded(block).strings().to_pylist() == sum(expected, [])
    assert Words.folded(block).per_row().tolist() == list(map(len, expected))


@hypothesis_settings
@given(st.lists(st.text(" \t\x0c\xa0aZéЖ×1.,!|"), min_size=1))
def test_verbatim_words_are_split_before_punctuation(texts):
    words = Words.verbatim(
        Block.of(pa.record_batch({"text": [text.encode() for text in texts]}))
    )
    expected = [
        re.sub("(?<=[aZéЖ])(?=[.,!])", " ", text).encode().split() for text in texts
    ]
    assert words.strings().to_pylist() == sum(expected, [])
    assert words.per_row().tolist() == list(map(len, expected))


def test_deduplicate_by_id_keeps_max_text(spark):
    docs_df = documents(spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")])
    assert collect_sorted_rows(deduplicate_by_id(docs_df)) == [(1, "b"), (2, None)]


@pytest.mark.parametrize(
    ("limit", "join"), [(0, "SortMergeJoin"), (10**6, "BroadcastHashJoin")]
)
def test_excluded_ids_are_broadcast_only_within_limit(spark, limit, join):
    docs_df = make_edge_case_documents(spark, {1: "a", 2: "b", 3: None})
    filtered_df = exclude_documents(docs_df, documents(spark, {2: ""}), limit)
    assert (
        join in get_physical_plan(filtered_df)
        and filtered_df.columns == docs_df.columns
    )
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == [
        (1, "a"),
        (3, None),
    ]


@pytest.mark.usefixtures("small_batches")
def test_connected_components_of_large_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1999, n) for n in range(1000, 1999)),
        (5000, 5000),
    ]
    roots = collect_sorted_rows(
        find_connected_components(create_dataframe(spark, edges, "a bigint, b bigint"))
    )
    assert roots == [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in range(1001, 2000)
    ]
