"""Tests for SimHash near-duplicate grouping against a brute-force reference implementation."""

import random
import re
from itertools import combinations, product

import pytest
import xxhash

from lapsewatch.llm import queries
from lapsewatch.llm.simhash import find_hamming_links, group_near_duplicates
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
    read_texts,
)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted([roots[src], roots[dst]])
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def reference_duplicate_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    return sorted(
        (doc, fingerprints[doc], root)
        for doc, root in find_connected_components(fingerprints, edges).items()
    )


@pytest.mark.usefixtures("small_batches")
def test_groups_of_incrementally_edited_copies_match_brute_force(spark):
    texts = make_edge_case_texts()
    rng = random.Random(1)
    for source_id in range(4):
        words = generate_text(source_id, 400).split()
        for variant_id in rng.sample(range(20), 20):
            words[rng.randrange(400)] = "changed"
            texts[100 * source_id + variant_id] = " ".join(words)
    actual = collect_sorted_rows(
        group_near_duplicates(make_edge_case_documents(spark, texts))
    )
    assert [
        (doc, fingerprint % 2**64, root) for doc, fingerprint, root in actual
    ] == reference_duplicate_groups(texts)
    assert len({row[2] for row in actual}) < len({row[1] for row in actual}) / 2


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_hamming_link_components_match_brute_force(spark, radius):
    rng, fingerprints = random.Random(2), {0, -1}
    # Cover every split of up to four differing bits across a pair, with and without the sign bit.
    for num_bits, highest_bit in product(range(1, 5), (62, 63)):
        for sides in product((0, 1), repeat=num_bits):
            bits = [*rng.sample(range(62), num_bits - 1), highest_bit]
            pair = [rng.getrandbits(64) & ~sum(1 << bit for bit in bits)] * 2
            for side, bit in zip(sides, bits):
                pair[side] |= 1 << bit
            fingerprints |= {(value + 2**63) % 2**64 - 2**63 for value in pair}
    fingerprints |= {rng.getrandbits(14) for _ in range(60)}

    edges = collect_sorted_rows(
        find_hamming_links(
            create_dataframe(spark, zip(fingerprints), "fingerprint bigint"), radius
        )
    )
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert all(0 < distance(*edge) <= radius for edge in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges
    )


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    groups = reference_duplicate_groups(read_texts(spark, small_dir))
    expected = [(doc, f"{fingerprint:016x}", root) for doc, fingerprint, root in groups]
    assert (
        collect_sorted_rows(queries.near_copy_components(spark, small_dir)) == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, {})).collect() == []
