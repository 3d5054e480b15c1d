"""Interpolated Kneser-Ney character models, estimated in Spark and stored in sorted hash arrays.

Each n-gram is packed into a 64-bit integer with its last character in the lowest bits. Up to order
4 this is lossless for the Basic Multilingual Plane; beyond that, characters may collide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, shiftrightunsigned

from lapsewatch.llm.blocks import lengths_to_offsets, concat_ranges
from lapsewatch.llm.corpus import settle
from lapsewatch.llm.hashing import hash_tuples
from lapsewatch.sources.literals import create_dataframe

DEFAULT_DISCOUNT = 0.75
ENTRY_KEYS = ["size", "key", "is_context"]


def symbol_bits(order: int) -> int:
    """Return the number of bits per character in a packed n-gram."""
    return min(64 // order, 21)


def extract_ngrams(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each character, and the n-gram count per text."""
    bits = symbol_bits(order)
    padding = "\0" * (order - 1)
    code_points = np.frombuffer(
        (padding + padding.join(texts)).encode("utf-32-le"), "<u4"
    )
    symbols = code_points & np.uint32((1 << bits) - 1)
    ngrams = np.zeros(len(symbols) - order + 1, np.uint64)
    for offset in range(order):
        ngrams <<= np.uint64(bits)
        ngrams |= symbols[offset : offset + len(ngrams)]
    lengths = np.array([len(text) for text in texts], np.int64)
    return (
        ngrams[concat_ranges(lengths_to_offsets(lengths + order - 1)[:-1], lengths)],
        lengths,
    )


class HashArray(NamedTuple):
    """Values keyed by sorted 64-bit hashes, looked up by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> HashArray:
        """Sum the values by hash. A trailing zero-valued sentinel keeps lookups in bounds."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        sums = np.bincount(inverse, values, len(unique_hashes) + 1)
        return cls(np.append(unique_hashes, np.uint64(2**64 - 1)), sums)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities per n-gram (``share``) and their sums per context (``spent``)."""

    order: int
    share: HashArray
    spent: HashArray


class FittedModels(NamedTuple):
    """The in-memory ``models`` and an optional table of the entries that did not fit.

    Each ``overflow`` row has a ``lang``, the ``ENTRY_KEYS``, and the ``value`` to add to the
    model's ``share`` (for an n-gram) or ``spent`` (for a context).
    """

    models: dict[str, CharacterModel]
    overflow: DataFrame | None


def get_entry_keys(ngrams: np.ndarray, order: int) -> pd.DataFrame:
    """Return the distinct ``ENTRY_KEYS`` needed to compute the probabilities of ``ngrams``."""
    bits, frames = symbol_bits(order), []
    for size in range(order, 0, -1):
        ngrams = pd.unique(ngrams & np.uint64((1 << bits * size) - 1))
        for keys, is_context in (
            (ngrams, False),
            (pd.unique(ngrams >> np.uint64(bits)), True),
        ):
            columns = np.int32(size), keys.view(np.int64), is_context
            frames.append(pd.DataFrame(dict(zip(ENTRY_KEYS, columns))))
    return pd.concat(frames, ignore_index=True)


def merge_overflow_entries(
    model: CharacterModel, entries: pd.DataFrame
) -> CharacterModel:
    """Return a copy of ``model`` with the given overflow ``entries`` merged in."""
    hashes = hash_tuples(
        entries["size"].to_numpy(), entries["key"].to_numpy().view(np.uint64)
    )
    values = entries["value"].to_numpy()
    is_context = entries["is_context"].to_numpy()
    ngram_probs, context_mass = (
        HashArray.of(
            np.append(base.hashes[:-1], hashes[mask]),
            np.append(base.values[:-1], values[mask]),
        )
        for base, mask in ((model.share, ~is_context), (model.spent, is_context))
    )
    return CharacterModel(model.order, ngram_probs, context_mass)


def compute_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Compute P(last character | context) for each n-gram under each model."""
    order = models[0].order
    bits = symbol_bits(order)
    probs = np.full((len(models), len(ngrams)), 0.5**bits)
    for size in range(1, order + 1):
        suffixes = ngrams & np.uint64((1 << bits * size) - 1)
        # Lookups are much faster on sorted, deduplicated hashes.
        (ngram_hashes, ngram_inverse), (context_hashes, context_inverse) = (
            np.unique(hashes, return_inverse=True)
            for hashes in _hash_ngrams(np.full(len(ngrams), size), suffixes, bits)
        )
        for model, model_probs in zip(models, probs, strict=True):
            model_probs *= 1 - model.spent.get(context_hashes)[context_inverse]
            model_probs += model.share.get(ngram_hashes)[ngram_inverse]
    return probs


def estimate(counts: DataFrame, order: int, max_ngrams: int) -> FittedModels:
    """Fit one model per ``lang`` from the ``count`` of each ``gram``.

    Statistics are always computed over all n-grams. If there are more than ``max_ngrams``, the
    least frequent are stored in the ``overflow`` table instead of in memory.
    """
    bits = symbol_bits(order)
    highest_order = settle(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    levels = [highest_order.withColumn("size", lit(order))]
    for size in range(order - 1, 0, -1):
        suffix = col("gram").bitwiseAND((1 << bits * size) - 1).alias("gram")
        levels.append(
            levels[-1].groupBy("lang", suffix).count().withColumn("size", lit(size))
        )
    # Window partitions are bounded: a context has at most one row per symbol.
    context_window = Window.partitionBy(
        "lang", "size", shiftrightunsigned("gram", bits)
    )
    ngrams = reduce(DataFrame.unionByName, levels)
    ngrams = settle(ngrams.withColumn("total", F.sum("count").over(context_window)))

    # Bucket the counts: keep small ones exact and round larger ones down to a power of two.
    bucket = expr("IF(count < 4, count, shiftleft(1L, length(bin(count)) - 1))").alias(
        "floor"
    )
    histogram = ngrams.groupBy("lang", "size", bucket).count().toArrow().to_pandas()
    reverse_cumsum = histogram.groupby("floor")["count"].sum()[::-1].cumsum()
    cutoff = max(reverse_cumsum.index[reverse_cumsum > max_ngrams], default=0)
    frequent = (
        ngrams.where(bucket > int(cutoff))
        .toArrow()
        .to_pandas(strings_to_categorical=True)
    )
    discounts = {
        lang: _estimate_discounts(group, order)
        for lang, group in histogram.groupby("lang")
    }
    models = {
        lang: _build_model(frequent[frequent["lang"] == lang], by_size, order)
        for lang, by_size in discounts.items()
    }
    rare = ngrams.where(bucket <= int(cutoff))
    return FittedModels(
        models, _build_overflow_table(rare, discounts, bits) if cutoff else None
    )


def _build_overflow_table(
    ngrams: DataFrame, discounts: dict[str, np.ndarray], bits: int
) -> DataFrame:
    rows = [
        (lang, *pair)
        for lang, by_size in discounts.items()
        for pair in enumerate(by_size.tolist())
    ]
    discounts_df = create_dataframe(
        ngrams.sparkSession, rows, "lang string, size int, discount double"
    )
    value = expr("(sum(count) - count(*) * first(discount)) / first(total)")
    return settle(
        ngrams.join(broadcast(discounts_df), ["lang", "size"])
        .withColumn("is_context", explode(lit([False, True])))
        .withColumn(
            "key", expr(f"IF(is_context, shiftrightunsigned(gram, {bits}), gram)")
        )
        .groupBy("lang", *ENTRY_KEYS)
        .agg(value.alias("value"))
    )


def _estimate_discounts(histogram: pd.DataFrame, order: int) -> np.ndarray:
    """Estimate the discount per n-gram size from the number of n-grams seen once and twice."""
    n1, n2 = (
        np.bincount(
            histogram["size"],
            histogram["count"] * (histogram["floor"] == freq),
            order + 1,
        )
        for freq in (1, 2)
    )
    defaults = np.full(order + 1, DEFAULT_DISCOUNT)
    return np.divide(n1, n1 + 2 * n2, out=defaults, where=(n1 > 0) & (n2 > 0))


def _build_model(
    ngrams: pd.DataFrame, discounts: np.ndarray, order: int
) -> CharacterModel:
    ngrams = ngrams.sort_values(["size", "gram"])
    sizes = ngrams["size"].to_numpy()
    probs = ((ngrams["count"] - discounts[sizes]) / ngrams["total"]).to_numpy()
    ngram_hashes, context_hashes = _hash_ngrams(
        sizes, ngrams["gram"].to_numpy().view(np.uint64), symbol_bits(order)
    )
    return CharacterModel(
        order, HashArray.of(ngram_hashes, probs), HashArray.of(context_hashes, probs)
    )


def _hash_ngrams(
    sizes: np.ndarray, ngrams: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams of the given sizes and their contexts."""
    return hash_tuples(sizes, ngrams), hash_tuples(sizes, ngrams >> np.uint64(bits))
