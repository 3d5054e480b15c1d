"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming distance join.

Two fingerprints are within Hamming distance ``2h`` if and only if some value is within ``h`` bits
of both. Each distinct fingerprint is therefore expanded into all its variants within half the
radius, which serve as shuffle keys. For an odd radius ``2h + 1``, one side must flip an extra bit.
One of the two has at least ``h + 1`` of the differing bits set, so at distance ``h + 1`` only the
variants that clear set bits are needed: about 504 of 2,016 at radius 3. This pruning loses no links.

The number of fingerprints sharing a variant is bounded by the size of a Hamming ball, so there are
no hot keys. They are linked to a single hub instead of pairwise, which yields the same connected
components.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count, expr

from lapsewatch.llm.components import find_connected_components
from lapsewatch.llm.corpus import narrow_lookup, settle, select_texts, exclude_documents
from lapsewatch.operators.parallel import get_shuffle_parallelism

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42

# Limits the size of the hash table each task builds to join variants to their hubs.
HUBS_PER_TASK = 1_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a text's word shingles after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words is a single shingle. One with no words returns 0.
    """
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    Returns every ``doc_id`` with its ``fingerprint`` and ``component_id``, the smallest id in its
    component. The standard input rules apply: null texts and texts with no words have fingerprint 0
    and are linked like any others, rows with a null id are dropped, and duplicate rows count once.
    A tied SimHash bit is 0. Long texts are not truncated, other columns are ignored, and empty
    input produces empty output.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = settle(
        select_texts(docs).mapInArrow(
            fingerprint_fn, "doc_id bigint, fingerprint bigint"
        )
    )
    distinct_fingerprints = settle(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("n")
        )
    )
    nodes = distinct_fingerprints.select("fingerprint", "node").hint("merge")
    edges = (
        find_hamming_links(distinct_fingerprints.select("fingerprint"), radius)
        .join(nodes.toDF("fingerprint", "a"), "fingerprint")
        .join(nodes.toDF("hub", "b"), "hub")
    )
    duplicate_roots = (
        distinct_fingerprints.join(
            find_connected_components(edges).hint("merge"), "node", "left"
        )
        .filter("n > 1 OR root IS NOT NULL")
        .select("fingerprint", coalesce("root", "node").alias("root"))
    )
    return narrow_lookup(fingerprints, duplicate_roots, ["fingerprint"]).select(
        "doc_id", "fingerprint", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``group_near_duplicates``."""
    groups = group_near_duplicates(docs, shingle_words, radius)
    return exclude_documents(docs, groups.filter("doc_id != component_id"))


def find_hamming_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return (``fingerprint``, ``hub``) pairs within Hamming distance ``radius``.

    ``fingerprints`` must be distinct. Any two within the radius are connected through these pairs.
    """
    half_radius = radius // 2
    ball_masks = [
        mask
        for num_bits in range(half_radius + 1)
        for mask in _generate_bit_masks(num_bits)
    ]
    shell_masks = _generate_bit_masks(half_radius + 1) if radius % 2 else []
    min_partitions = math.ceil(fingerprints.count() * len(ball_masks) / HUBS_PER_TASK)
    num_partitions = max(
        get_shuffle_parallelism(fingerprints.sparkSession), min_partitions
    )
    # The input is tiny compared with its exploded variants, so its files yield too few partitions.
    fingerprints = fingerprints.repartition(num_partitions, "fingerprint")

    def explode_masks(masks: list[int]) -> DataFrame:
        mask_literals = ", ".join(f"{mask}L" for mask in masks)
        return fingerprints.selectExpr(
            "fingerprint", f"explode(array({mask_literals})) AS mask"
        )

    variant = expr("fingerprint ^ mask")
    in_ball = bit_count("mask") <= half_radius
    hubs = (
        explode_masks(ball_masks)
        .select(variant.alias("variant"), "fingerprint")
        .repartition(num_partitions, "variant")
        .groupBy("variant")
        .agg(F.min("fingerprint").alias("hub"))
    )
    probes = explode_masks(ball_masks + shell_masks).filter(
        in_ball | expr("fingerprint & mask = mask")
    )
    distance = expr("bit_count(fingerprint ^ hub)")
    # Pairs closer than the radius already match within the half-radius Hamming balls.
    is_match = distance.between(1, radius) & (in_ball | (distance == radius))
    return (
        probes.repartition(num_partitions, variant)
        .join(hubs.hint("shuffle_hash"), variant == col("variant"))
        .filter(is_match)
        .select("fingerprint", "hub")
        .distinct()
    )


def _generate_bit_masks(num_bits: int) -> list[int]:
    """Return all signed 64-bit integers with exactly ``num_bits`` bits set."""
    bit_values = [*(1 << position for position in range(63)), -(1 << 63)]
    return [sum(combination) for combination in combinations(bit_values, num_bits)]


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = (
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )
