"""Test benchmark contamination detection against a brute-force sliding window search."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.decontamination import ContaminationRule, find_contamination
from lapsewatch.llm.suffix_search import SuffixArray
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
    read_texts,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())
    )


def reference_contamination(texts, items, window=13):
    """Return each document's word count, matched word positions and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text) if item_id is not None else ()
        for i in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[i : i + window]].add(str(item_id))
    results = {}
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if matching_ids := ngram_index.get(words[i : i + size]):
                    hit_positions.update(range(i, i + size))
                    item_ids |= matching_ids
        results[doc_id] = len(words), sorted(hit_positions), sorted(item_ids)
    return results


def benchmark(spark, items):
    return create_dataframe(spark, items, "item_id bigint, text string")


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=size) for size in (60, 12)])
def test_suffix_array_finds_all_substring_matches(text, pattern):
    index = SuffixArray(np.array([*text, 0]))
    actual = {
        (start, matches.length, position)
        for matches in index.search(np.array([*pattern, 0]))
        for start, first, end in zip(*matches[1:])
        for position in index.positions[first:end]
    }
    assert actual == {
        (start, length, position)
        for start in range(len(pattern))
        for length in range(1, len(pattern) - start + 1)
        for position in range(len(text))
        if text[position : position + length] == pattern[start : start + length]
        and all(pattern[start : start + length])
    }


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(13, 10**6), (13, 700), (4, 10**6)]
)
def test_find_contamination_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(4)
    items = [(n, generate_text(n, 30)) for n in range(8, 14)]
    items += [
        (2, "Twin TEXT!"),
        (3, "ha " * 20),
        (4, None),
        (5, "..."),
        (None, "naïve"),
        items[0],
    ]
    items.append((100, items[1][1][:150]))

    def sample_excerpt():
        words = rng.choice(items[:6])[1].split()
        start = rng.randrange(15)
        return rng.choice([" ", ", ", "\n"]).join(
            words[start : start + rng.randrange(10, 20)]
        )

    texts = {
        n: f"{generate_text(50 + n, 12 * n)} {sample_excerpt().title()} {sample_excerpt()}"
        for n in range(40)
    }
    texts |= make_edge_case_texts() | {50: "ha " * 12, 51: "ha " * 40}
    docs_df = make_edge_case_documents(spark, texts)
    rows = collect_by_doc_id(
        find_contamination(
            docs_df, benchmark(spark, items), ContaminationRule(window), block_bytes
        )
    )
    actual = {
        doc_id: (row.n_words, row.hit_words, row.item_ids)
        for doc_id, row in rows.items()
    }
    assert actual == reference_contamination(texts, items, window)


def test_reports_longest_match_and_flags_five_percent_overlap(spark):
    item_words = generate_text(1, 40).split()
    short_match = " ".join(item_words[:13])
    long_match = " ".join(item_words[15:35])
    texts = {
        1: f"{'x ' * 247}{short_match}",
        2: f"{'x ' * 248}{short_match}",
        3: f"{short_match} x {long_match}",
        4: "x",
    }
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, [(7, " ".join(item_words))])
    )
    assert {
        doc_id: (row.contaminated, row.longest)
        for doc_id, row in collect_by_doc_id(result_df).items()
    } == {
        1: (True, (13, 247, "7")),
        2: (False, (13, 248, "7")),
        3: (True, (20, 14, "7")),
        4: (False, None),
    }


def test_query_matches_brute_force_without_shuffle(spark, medium_dir):
    items = read_texts(spark, medium_dir, "benchmark").items()
    expected = [
        (
            doc_id,
            n,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            20 * len(hits) >= n,
        )
        for doc_id, (n, hits, ids) in reference_contamination(
            read_texts(spark, medium_dir), items
        ).items()
    ]
    overlap_df = queries.benchmark_overlap(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(overlap_df)
    assert [row[:6] for row in collect_sorted_rows(overlap_df)] == sorted(expected)
    assert any(row[5] for row in expected)


@pytest.mark.parametrize(
    ("texts", "items"), [({}, [(1, "a")]), ({1: "a"}, []), ({1: None}, [(1, "a")])]
)
def test_empty_corpus_or_benchmark_yields_no_contamination(spark, texts, items):
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert [row.contaminated for row in result_df.collect()] == [False] * len(texts)
