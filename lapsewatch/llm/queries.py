"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lapsewatch.llm.chunk_dedup import deduplicate_chunks
from lapsewatch.llm.corpus import read, settle, select_texts
from lapsewatch.llm.decontamination import find_contamination
from lapsewatch.llm.exact_dedup import group_exact_duplicates
from lapsewatch.llm.language import fit_identifier, identify_languages
from lapsewatch.llm.packing import pack
from lapsewatch.llm.sharding import assign_shards, link_by_key
from lapsewatch.llm.simhash import group_near_duplicates
from lapsewatch.llm.suffix_dedup import remove_duplicate_substrings
from lapsewatch.llm.toxicity import CategoryModel, fit_chain, score_toxicity
from lapsewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_rules,
)

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
DEDUP_KEEP_POLICY = "largest"
TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 24
SITE_RULES = (
    SiteRule("net", "/", BLOCK),
    SiteRule("example.net", "/en/", ALLOW),
    SiteRule("example.com", "/de/", BLOCK),
    SiteRule("org", "/fr/", ALLOW),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 4,096 tokens."""
    return packing_plan(read(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the output of ``pack`` with the token ids replaced by a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack(docs, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, choosing the largest id in each group as the document to keep."""
    return group_exact_duplicates(read(spark, data_dir, "documents"), DEDUP_KEEP_POLICY)


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages whose chunks occur earlier in the corpus."""
    return deduplicate_chunks(read(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(spans)) AS n_spans", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and low-quality probabilities, and a ``toxic`` flag."""
    docs = read(spark, data_dir, "documents")
    scores = score_toxicity(docs, toxicity_chain(docs, read(spark, data_dir, "labels")))
    is_toxic = (col("p_toxic") >= TOXICITY_THRESHOLD).alias("toxic")
    return scores.select("doc_id", "p_toxic", is_toxic, "p_low_quality")


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> list[CategoryModel]:
    """Fit a classifier chain on the two labelled categories: low quality, then toxicity."""
    targets = labels.select(
        "doc_id", (1 - col("quality")).alias("low_quality"), "toxic"
    )
    return fit_chain(docs, targets, ["low_quality", "toxic"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "coalesce(longest.length, 0) AS longest_match",
        "longest.start AS longest_start",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    return identify_languages(docs, fit_identifier(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "cross_entropy",
        "accepted",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, co-locating identical texts."""
    docs = settle(
        select_texts(read(spark, data_dir, "documents")).selectExpr(
            "doc_id",
            "length(text) + 8L AS size",
            "crc32(text) AS text_crc32",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    assignments = assign_shards(docs, link_by_key(docs, "digest"), NUM_SHARDS)
    return assignments.join(
        docs.select("doc_id", "text_crc32").hint("merge"), "doc_id"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by the site rules, falling back to rules mined from the pages they match."""
    pages = read(spark, data_dir, "pages")
    mined_rules = mine_rules(apply_site_rules(pages, SITE_RULES))
    return classify_urls(pages, SITE_RULES, mined_rules).drop("url")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 3.
    """
    return group_near_duplicates(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize removals per document when only each 100-byte substring's first copy is kept."""
    return remove_duplicate_substrings(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
