"""Test content-defined chunking and chunk deduplication."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import chunk_dedup, queries
from lapsewatch.llm.blocks import Block
from lapsewatch.llm.chunk_dedup import (
    ChunkingSettings,
    find_chunk_bounds,
    deduplicate_chunks,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
    read_texts,
)

CHUNKING = ChunkingSettings()


def split_into_chunks(*texts):
    block = Block.of(
        pa.record_batch({"text": [(text or "").encode() for text in texts]})
    )
    bounds = find_chunk_bounds(block, CHUNKING)
    return block.slices(bounds[:-1], bounds[1:])


def reference_chunk_dedup(texts):
    first_seen, deduplicated = {}, {}
    for doc_id in sorted(texts):
        text = texts[doc_id] or ""
        start = 0
        flagged_chunks = []
        for chunk in map(bytes.decode, split_into_chunks(text)):
            flagged_chunks.append((chunk in first_seen, start, chunk))
            first_seen.setdefault(chunk, (text, start))
            start += len(chunk)
        duplicate_mask = np.zeros(len(text), bool)
        for is_duplicate, group in groupby(flagged_chunks, key=lambda entry: entry[0]):
            run = list(group)
            for (_, start, chunk), step in (
                ((run[0], -1), (run[-1], 1)) if is_duplicate else ()
            ):
                duplicate_mask[run[0][1] : start] = True
                source, offset = first_seen[chunk]
                while (
                    min(start, offset) >= 0
                    and text[start : start + 1] == source[offset : offset + 1] != ""
                ):
                    duplicate_mask[start] = True
                    start, offset = start + step, offset + step
        deduplicated[doc_id] = ""
        for is_duplicate, group in groupby(
            zip(duplicate_mask, text), key=lambda pair: pair[0]
        ):
            run = "".join(character for _, character in group)
            if not is_duplicate or len(run.encode()) < CHUNKING.min_run_bytes:
                deduplicated[doc_id] += run
    return deduplicated


def test_chunks_are_size_bounded_valid_utf8_and_independent_of_adjacent_texts():
    texts = [
        *make_edge_case_texts().values(),
        "🙂漢" * 500,
        *(generate_text(n, n) for n in range(60)),
    ]
    batch_chunks = split_into_chunks(*texts)
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(
        filter(None, texts)
    )
    sizes = list(map(len, batch_chunks))
    assert max(sizes) <= CHUNKING.max_bytes + 3
    assert np.mean(sizes) == pytest.approx(2 * CHUNKING.reach + 1, rel=0.1)


@pytest.mark.parametrize("at", [0, 1_000, 3_333])
def test_insertion_changes_only_nearby_chunks(at):
    text = generate_text(1, 1_000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(text[:at] + "new" + text[at:]))
        )
        <= 4
    )


@pytest.mark.parametrize("period", ["a", "ha ", "again and again "])
def test_periodic_text_yields_identical_chunks_of_typical_size(period):
    inner_chunks = set(split_into_chunks(period * 300)[2:-1])
    assert (
        len(inner_chunks) == 1
        and CHUNKING.reach < len(inner_chunks.pop()) <= 2 * CHUNKING.reach
    )


@pytest.mark.usefixtures("small_batches")
def test_keeps_only_first_occurrence_of_duplicate_passages(spark):
    passages = [generate_text(500 + n, 51) for n in range(20)]
    overlapping_texts = {
        n: f"{generate_text(n, 40 + n)} {passages[n % 20]} {generate_text(100 + n, 30)}"
        for n in range(60)
    }
    unique_texts = {n: generate_text(n, 200) for n in range(200, 220)}
    texts = overlapping_texts | unique_texts | make_edge_case_texts()
    actual = collect_by_doc_id(
        deduplicate_chunks(make_edge_case_documents(spark, texts))
    )

    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == reference_chunk_dedup(texts)
    assert [n for n in overlapping_texts | unique_texts if actual[n].n_removed] == list(
        range(20, 60)
    )
    for doc_id, row in actual.items():
        assert row.n_bytes == len((texts[doc_id] or "").encode())
        assert row.n_removed == sum(span.end - span.start for span in row.spans)


def test_threshold_applies_to_full_match_without_splitting_characters(spark):
    texts, expected = {}, {}
    for n, size in enumerate([99, 100, 120, 160, 400] * 8):
        passage = generate_text(500 + n, 200, list("bcdfghjklm"))[:size]
        # The characters around the two copies differ, but share the UTF-8 byte next to the passage.
        texts[n] = f"{generate_text(n, 30)}é{passage}é{generate_text(100 + n, 30)}"
        prefix = f"{generate_text(200 + n, 30)}ĩ"
        suffix = f"è{generate_text(300 + n, 30)}"
        texts[100 + n] = prefix + passage + suffix
        if set(split_into_chunks(texts[n])) & set(split_into_chunks(texts[100 + n])):
            expected |= {n: texts[n], 100 + n: prefix + passage * (size < 100) + suffix}
    actual = collect_by_doc_id(deduplicate_chunks(documents(spark, texts)))
    assert len(expected) > 60 and {n: actual[n].text for n in expected} == expected


def test_query_matches_brute_force(spark, small_dir):
    actual = collect_by_doc_id(queries.texts_without_repeated_chunks(spark, small_dir))
    expected = reference_chunk_dedup(read_texts(spark, small_dir))
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_empty_input_and_null_text(spark, texts):
    rows = deduplicate_chunks(documents(spark, texts)).collect()
    assert list(map(tuple, rows)) == [(doc_id, 0, 0, [], "") for doc_id in texts]


def test_lookup_tables_have_no_binary_columns(spark, monkeypatch):
    def spy_lookup(texts_df, lookup_df, *args):
        lookup_schemas.append(lookup_df.schema.simpleString())
        return original_lookup(texts_df, lookup_df, *args)

    lookup_schemas = []
    original_lookup = chunk_dedup.lookup
    monkeypatch.setattr(chunk_dedup, "lookup", spy_lookup)
    texts = {
        n: f"{generate_text(n, 30)} {generate_text(500, 80)} {generate_text(100 + n, 30)}"
        for n in range(3)
    }
    actual = collect_by_doc_id(deduplicate_chunks(documents(spark, texts)))
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == reference_chunk_dedup(texts)
    assert lookup_schemas and not any("binary" in schema for schema in lookup_schemas)
