"""Tests for maximal repeat detection and substring deduplication against brute-force references."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.blocks import Block
from lapsewatch.llm.lcp_intervals import find_maximal_repeats
from lapsewatch.llm.suffix_dedup import maximal_repeats, remove_duplicate_substrings
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
    read_texts,
)


def reference_substring_dedup(texts, min_length):
    """Return each document's size, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            deduped,
        )
    return results


def make_overlapping_texts():
    """Build texts that share substrings of varied length and context, with edits and periodic runs."""
    rng = random.Random(3)
    passages = [generate_text(n, 120) for n in range(4)]

    def sample_fragment():
        passage = rng.choice(passages)
        start = rng.randrange(500)
        periodic = rng.choice(["ab", "\0", "é"]) * rng.randrange(130)
        return rng.choice(
            [passage[start : start + rng.randrange(20, 300)]] * 4 + [periodic, "#"]
        )

    texts = {
        n: "".join(sample_fragment() for _ in range(rng.randrange(6)))
        for n in range(120)
    }
    ascii_text = generate_text(77, 60, ["ab", "cde", "f", "gh", "ijk", "l"])
    boundary_cases = {
        200: ascii_text,
        201: ascii_text[:99],
        202: ascii_text[:100],
        203: ascii_text[5:106],
    }
    return (
        texts
        | boundary_cases
        | {300: passages[0], 301: passages[0]}
        | make_edge_case_texts()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=14), min_size=1, max_size=4), st.integers(1, 4)
)
def test_finds_all_maximal_repeats_and_occurrences(texts, min_length):
    block = Block.of(pa.record_batch({"text": [text.encode() for text in texts]}))
    occurrences_by_substring = defaultdict(list)
    for text, doc_offset in zip(texts, block.offsets.tolist()):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                left = text[start - 1 : start] or doc_offset
                right = text[end : end + 1] or doc_offset
                occurrences_by_substring[text[start:end]].append(
                    (doc_offset + start, left, right)
                )
    expected = []
    for substring, occurrences in occurrences_by_substring.items():
        positions, left_contexts, right_contexts = zip(*occurrences)
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1:
            expected.append((len(substring), sorted(positions)))

    repeats = find_maximal_repeats(block, np.arange(len(block.data)), min_length)
    groups = np.split(repeats.positions, np.cumsum(repeats.sizes))
    assert sorted(zip(repeats.lengths, map(sorted, groups))) == sorted(expected)


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    ("length", "bucket"), [(100, 4096), (100, 3), (40, 4096), (32, 0)]
)
def test_dedup_matches_brute_force_across_bucket_sizes(spark, length, bucket):
    texts = make_overlapping_texts()
    rows = collect_by_doc_id(
        remove_duplicate_substrings(
            make_edge_case_documents(spark, texts), length, bucket
        )
    )
    actual = {
        doc: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for doc, row in rows.items()
    }
    assert actual == reference_substring_dedup(texts, length)


@pytest.mark.parametrize("bucket", [4096, 1])
def test_reports_full_length_and_all_occurrences_of_long_repeats(spark, bucket):
    long_text = generate_text(1, 300)
    short_text = generate_text(2, 25)
    texts = {
        1: f"<{long_text}>",
        2: f"[[{long_text}]{short_text}",
        3: f"{long_text}{{{short_text}}}",
        4: generate_text(3, 50),
    }
    long_size = len(long_text.encode())
    short_size = len(short_text.encode())
    assert collect_sorted_rows(
        maximal_repeats(documents(spark, texts), bucket_excerpts=bucket)
    ) == [
        (1, 1, long_size, 3, 1, 1),
        (1, 1, long_size, 3, 2, 2),
        (1, 1, long_size, 3, 3, 0),
        (2, long_size + 3, short_size, 2, 2, long_size + 3),
        (2, long_size + 3, short_size, 2, 3, long_size + 1),
    ]


def test_span_removal_query_matches_brute_force(spark, small_dir):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, (size, spans, deduped) in reference_substring_dedup(
            read_texts(spark, small_dir), 100
        ).items()
    ]
    assert (
        collect_sorted_rows(queries.repeated_span_removal(spark, small_dir)) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, {})).collect() == []


def test_rejects_min_bytes_below_anchor_length(spark):
    with pytest.raises(ValueError, match="at least 32"):
        remove_duplicate_substrings(documents(spark, {}), min_bytes=31)
