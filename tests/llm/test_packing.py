"""Tests for sequence packing, using tokenizer round trips and a reference BM25 implementation."""

import json
import math
import tracemalloc
import weakref
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.llm import bm25, neighbours, packing, queries, tokens
from lapsewatch.llm.blocks import Block
from lapsewatch.llm.bm25 import CorpusStatistics, QueryBatch, ShardIndex
from lapsewatch.llm.packing import compute_greedy_order, pack, build_padded_sequences
from lapsewatch.llm.words import TERM_COUNT, Words
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
    read_texts,
    tokenizer_path,
)

EDGE_CASE_CHARACTERS = " \t\n\x0b\x1c\x85\xa0\u2003\0'sJΣİe1!.,\x7f\u0301\u030c漢🙂"
EDGE_CASE_FRAGMENTS = [*EDGE_CASE_CHARACTERS, "<|endoftext|>", "'ll"]


def make_block(texts):
    return Block.of(pa.record_batch({"text": [text.encode() for text in texts]}))


def make_index(texts):
    words = Words.folded(make_block(texts))
    doc_frequencies = np.bincount(words.term_counts()[1], minlength=TERM_COUNT)
    return ShardIndex(
        words, CorpusStatistics.of(doc_frequencies, len(texts), len(words.starts))
    )


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts.values()], False, False
    )
    return {doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encoded)}


def validate_and_get_sequence_sizes(pieces, token_ids):
    """Assert that pieces cover their documents and sequences exactly, and return sequence sizes."""
    doc_sizes, sequence_sizes = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_sizes[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        doc_sizes[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_sizes[piece.sequence_id] and piece.length > 0
        sequence_sizes[piece.sequence_id] += piece.length
    assert doc_sizes == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in token_ids.items()
    }
    return sequence_sizes


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text("utf-8")
    return tokens.BlockEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_block_encoder_matches_tokenizer(encoders, texts):
    encode, tokenizer = encoders
    token_ids, offsets = encode(make_block(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_bpe_merges_match_tokenizer_for_characters_and_full_vocabulary(encoders):
    encode, tokenizer = encoders
    characters = " ".join(
        f"{c}{c}, ab{c}. {c}ing {'e' * 40}{c}" for c in map(chr, range(0x900))
    )
    vocabulary = tokenizer.decode(range(tokenizer.get_vocab_size()))
    for text in (characters, vocabulary, vocabulary.replace("e ", "E")):
        assert encode(make_block([text]))[0].tolist() == tokenizer.encode(text).ids


def test_block_encoder_applies_normalizer_to_ascii_words():
    config = json.loads(Path(tokenizer_path()).read_text("utf-8"))
    replace_step = {
        "type": "Replace",
        "pattern": {"String": "colour"},
        "content": "color",
    }
    steps = [config["normalizer"], replace_step]
    tokenizer_json = json.dumps(
        config | {"normalizer": {"type": "Sequence", "normalizers": steps}}
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("a colour", add_special_tokens=False)
        .ids
    )
    assert (
        tokens.BlockEncoder(tokenizer_json)(make_block(["a colour"]))[0].tolist()
        == expected
    )


def test_scores_match_reference_bm25():
    texts = [generate_text(n, 3 * n, ["a", "b", "c"]) for n in range(12)]
    term_counts = [Counter(text.split()) for text in texts]
    avg_length = np.mean([tf.total() for tf in term_counts])

    def score_term(term, tf):
        doc_frequency = sum(term in counts for counts in term_counts)
        idf = math.log(
            1 + (len(term_counts) - doc_frequency + 0.5) / (doc_frequency + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_length))
        )

    index = make_index(texts)
    for seed, query in enumerate(term_counts):
        expected = [sum(score_term(term, tf) for term in query) for tf in term_counts]
        assert index.scores(seed) == pytest.approx(expected)


def test_document_split_at_window_boundary_seeds_next_window():
    index = make_index(["a b", "z", "x c", "b c", "a b", "y"])
    assert compute_greedy_order(index, np.array([4, 4, 8, 4, 4, 4]), 10).tolist() == [
        0,
        4,
        3,
        2,
        1,
        5,
    ]


@pytest.mark.usefixtures("small_batches")
def test_packs_each_token_once_and_fills_all_but_last_sequence_per_shard(spark):
    texts = {n: generate_text(n, 5 * n) for n in range(80)} | make_edge_case_texts()
    packed_df = pack(
        make_edge_case_documents(spark, texts),
        tokenizer_path(),
        2,
        256,
        shard_bytes=100_000,
    )
    pieces = packed_df.collect()
    token_ids = encode_texts(texts)
    sizes = validate_and_get_sequence_sizes(pieces, token_ids)
    assert all(
        size == 256 or sequence_id + 1 not in sizes
        for sequence_id, size in sizes.items()
    )
    assert (
        max(sizes.values()) == 256
        and len({sequence_id >> 32 for sequence_id in sizes}) > 1
    )

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        piece_tokens = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert np.frombuffer(piece.ids, "<u4").tolist() == piece_tokens
        sequences[piece.sequence_id] += piece_tokens
    repacked_df = pack(
        documents(spark, texts).repartition(5), tokenizer_path(), 2, 256, 100_000
    )
    padded = build_padded_sequences(repacked_df, pad_id=7, window=256).collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in padded
    } == {
        sequence_id: ids + [7] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_packs_documents_on_same_topic_together(spark):
    texts = {
        n: generate_text(n, 60, [f"{letter}{'aeiou'[n % 5]}" for letter in "bdk"])
        for n in range(200)
    }
    packed_df = pack(
        documents(spark, texts), tokenizer_path(), 2, window=512, shard_bytes=40_000
    )
    topics = [
        row[2] % 5
        for row in collect_sorted_rows(
            packed_df.select("sequence_id", "offset", "doc_id")
        )
    ]
    assert np.mean([left == right for left, right in pairwise(topics)]) > 0.9


def test_batch_scores_match_single_query_scores():
    index = make_index([generate_text(n, n % 70) for n in range(300)])
    postings, docs = index.postings(), np.arange(300)
    batch = QueryBatch([postings.among(docs == doc).terms for doc in docs])
    scores = batch.scores(
        [postings.among(docs < 100), postings.among(docs >= 100)], [100, 200]
    )
    assert np.array_equal(scores, [index.scores(doc) for doc in docs])


def test_sharded_packing_matches_single_index(spark):
    docs_df = documents(
        spark, {n: generate_text(n % 50, 20 + n % 50) for n in range(70)} | {70: None}
    )
    unsharded_df, sharded_df = (
        pack(docs_df, tokenizer_path(), 2, 1024, size) for size in (10**6, 3_000)
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(unsharded_df)


def test_lanes_select_best_unused_document_after_exhausting_candidates(
    spark, monkeypatch
):
    texts = {
        n: generate_text(n, 15 + n % 30) if n % 3 else generate_text(0, 25)
        for n in range(120)
    }
    original_fill_lanes = packing._fill_lanes
    placements = []

    def spy_fill_lanes(*args):
        for batch in original_fill_lanes(*args):
            placements.extend(zip(*batch.to_pydict().values()))
            yield batch

    monkeypatch.setattr(packing, "_fill_lanes", spy_fill_lanes)
    monkeypatch.setattr(packing, "WINDOWS_PER_LANE", 3)
    monkeypatch.setattr(packing, "FEWEST_HITS", 2)
    pieces = pack(documents(spark, texts), tokenizer_path(), 2, 512, 5_000).collect()
    validate_and_get_sequence_sizes(pieces, token_ids := encode_texts(texts))

    index = make_index(texts.values())
    unused = np.ones(len(texts), bool)
    seeds = {}
    for doc_id, lane, position in placements:
        scores = index.scores(seeds[lane]) if position % 512 else 0
        assert doc_id == np.where(unused, scores, -1).argmax()
        unused[doc_id] = False
        if len(token_ids[doc_id]) > -position % 512:
            seeds[lane] = doc_id
    assert len(seeds) > 3 and not unused.any()


def test_packed_pieces_query_returns_checksum_per_piece(spark, small_dir):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    token_ids = encode_texts(read_texts(spark, small_dir))
    assert set(
        sorted(validate_and_get_sequence_sizes(pieces, token_ids).values())[1:]
    ) == {4096}
    for piece in pieces:
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(piece_tokens.tobytes())


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_packs_empty_corpus_and_empty_documents(spark, texts):
    pieces_df = pack(documents(spark, texts), tokenizer_path(), 2).select(
        "doc_id", "length", "offset"
    )
    assert collect_sorted_rows(pieces_df) == [
        (doc_id, 1, offset) for offset, doc_id in enumerate(texts)
    ]


def test_search_task_receives_one_shard_per_batch(spark, monkeypatch):
    def get_batch_sizes(batches):
        yield pa.record_batch({"shards": [len(batch) for batch in batches]})

    def spy_search(index, used, depths):
        if not batch_sizes:
            batch_sizes.extend(
                collect_sorted_rows(
                    index.coalesce(1).mapInArrow(get_batch_sizes, "shards long")
                )
            )
        return original_search(index, used, depths)

    batch_sizes = []
    original_search = packing.best_unused
    monkeypatch.setattr(packing, "best_unused", spy_search)
    pack(
        documents(spark, {n: generate_text(n, 30) for n in range(40)}),
        tokenizer_path(),
        2,
        8192,
        4_000,
    )
    assert len(batch_sizes) > 3 and set(batch_sizes) == {(1,)}


def test_shard_batches_are_limited_by_document_and_shard_count():
    sizes = [16_000, 5_000, 3_000, 5_000, *[10] * 9]
    batches = neighbours.batch_shards((None, np.zeros(size)) for size in sizes)
    actual = [[len(docs) for _, docs in batch] for batch in batches]
    assert actual == [[16_000], [5_000, 3_000], [5_000, *[10] * 7], [10, 10]]


def test_search_results_are_released_before_next_scan():
    def fake_search(used, depths):
        assert all(ref() is None for ref in result_refs)
        hits = np.zeros((~used).sum(), neighbours.HIT_DTYPE)
        hits["doc_id"] = hits["number"] = np.flatnonzero(~used)
        hits["tokens"] = 3
        result_refs.append(weakref.ref(hits))
        return dict.fromkeys(depths, hits)

    result_refs = []
    batches = packing._fill_lanes(fake_search, np.zeros((1, 20), bool), 60, 8)
    assert [doc for batch in batches for doc in batch["doc_id"].to_pylist()] == list(
        range(20)
    )
    assert len(result_refs) > 3


def test_search_driver_memory_is_bounded_by_seed_terms(spark):
    docs, terms_per_doc = np.arange(200), 5_000
    terms = np.arange(len(docs) * terms_per_doc)
    ones = np.ones(len(terms))
    arrays = zip(
        neighbours.SHARD_ARRAYS.items(),
        [docs, docs + 1, terms, ones, terms // terms_per_doc, ones],
    )
    serialized = {
        name: [values.astype(dtype).tobytes()] for (name, dtype), values in arrays
    }
    index_df = spark.createDataFrame(pa.table({"shard": [0], **serialized}))
    used = np.zeros((1, len(docs)), bool)
    depths = dict.fromkeys(docs.tolist(), 1)
    tracemalloc.start()
    try:
        hits = neighbours.best_unused(index_df, used, depths)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert all(
        hits[doc][["doc_id", "tokens"]].tolist() == [(doc, doc + 1)] for doc in docs
    )
    assert peak_bytes < 3 * len(serialized["terms"][0])


@pytest.mark.parametrize("dense_share", [0, 0.01, 1])
def test_scores_are_independent_of_dense_term_threshold(monkeypatch, dense_share):
    monkeypatch.setattr(bm25, "_DENSE_SHARE", dense_share)
    monkeypatch.setattr(bm25, "_TERMS_AT_ONCE", 5)
    index = make_index(["", *(generate_text(n % 50, n % 25) for n in range(60))])
    docs = np.arange(61)
    postings = index.postings()
    shard_ids = (docs + 19) // 20
    shards = [postings.among(shard_ids == shard) for shard in range(4)]
    for seeds in (docs, docs[:1]):
        batch = QueryBatch([postings.among(docs == seed).terms for seed in seeds])
        scores = batch.scores(shards, [1, 20, 20, 20])
        assert np.array_equal(scores, [index.scores(seed) for seed in seeds])
        assert not batch.scores(shards[:1], [1]).any()


def test_rare_terms_are_fetched_once_per_query_across_shards(monkeypatch):
    def spy_joined(ragged_array, indices):
        fetches.append(indices)
        return original_joined(ragged_array, indices)

    fetches = []
    original_joined = bm25._RaggedArray.joined
    docs = np.arange(80)
    monkeypatch.setattr(bm25._RaggedArray, "joined", spy_joined)
    postings = make_index([f"word{doc // 2}" for doc in docs]).postings()
    batch = QueryBatch([postings.among(docs == doc).terms for doc in docs])
    shards = [postings.among(docs // 10 == shard) for shard in range(8)]
    scores = batch.scores(shards, [10] * len(shards))
    assert np.array_equal(scores > 0, docs[:, None] // 2 == docs // 2)
    assert len(fetches) == len(shards) + len(docs)
