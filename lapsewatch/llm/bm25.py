"""BM25 inverted index shards, scored with corpus-wide statistics."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.blocks import lengths_to_offsets, concat_ranges, find_run_bounds
from lapsewatch.llm.words import TERM_COUNT, Words

# Standard BM25 parameters for term frequency saturation and length normalization.
K1 = 1.2
B = 0.75

# A term matching more than this share of query-document pairs is cheaper in a dense matrix product.
_DENSE_SHARE = 1 / 256
_TERMS_AT_ONCE = 1024
_POSTING_DTYPE = np.dtype([("doc", "<i4"), ("impact", "<f4")])


class CorpusStatistics(NamedTuple):
    """Inverse document frequency per term and mean document length in words."""

    idf: np.ndarray
    mean_words: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, docs: int, total_words: int
    ) -> "CorpusStatistics":
        idf = np.log1p((docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), total_words / docs if total_words else 1.0)


class Postings(NamedTuple):
    """Concatenated posting lists for ``terms``, with list lengths in ``sizes``."""

    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray

    def among(self, doc_mask: np.ndarray) -> "Postings":
        """Filter postings to the documents in ``doc_mask`` and reindex those documents."""
        indices = np.flatnonzero(doc_mask.take(self.docs))
        terms = np.repeat(self.terms, self.sizes).take(indices)
        bounds = find_run_bounds(terms)
        docs = (np.cumsum(doc_mask, dtype=np.int32) - 1).take(self.docs.take(indices))
        return Postings(
            terms[bounds[:-1]], np.diff(bounds), docs, self.impacts.take(indices)
        )


class QueryBatch:
    """A batch of queries scored together, each consisting of distinct terms."""

    def __init__(self, queries: Sequence[np.ndarray]):
        self.count = len(queries)
        terms = np.concatenate(queries)
        query_freqs = np.bincount(terms, minlength=TERM_COUNT)
        self._asked = np.flatnonzero(query_freqs > 0).astype(np.int32)
        self._asking = np.append(0, query_freqs[self._asked]).astype(np.int32)
        self._terms = self._numbers().take(terms)
        self._offsets = lengths_to_offsets(list(map(len, queries)))

    def scores(
        self, shards: Sequence[Postings], doc_counts: Sequence[int]
    ) -> np.ndarray:
        """Return a score matrix with one row per query and one column per document in the shards.

        Single-precision impacts are accumulated in double precision so that identical documents
        tie regardless of summation order.
        """
        local_ids = self._numbers()
        shards = [shard._replace(terms=local_ids.take(shard.terms)) for shard in shards]
        doc_freqs = np.zeros(len(self._asking), np.int64)
        for shard in shards:
            doc_freqs[shard.terms] += shard.sizes
        shard_offsets = lengths_to_offsets(doc_counts)
        pair_counts = self._asking * doc_freqs
        scores = np.zeros((self.count, shard_offsets[-1]))

        is_dense = pair_counts > _DENSE_SHARE * scores.size
        dense_terms = np.flatnonzero(is_dense)
        for start in range(0, len(dense_terms), _TERMS_AT_ONCE):
            self._add_products(
                scores,
                shards,
                shard_offsets,
                dense_terms[start : start + _TERMS_AT_ONCE],
            )
        self._add_lists(
            scores, shards, shard_offsets, doc_freqs * (~is_dense & (pair_counts > 0))
        )
        return scores

    def _numbers(self) -> np.ndarray:
        """Map each term to its 1-based ID within this batch, or 0 if no query contains it."""
        local_ids = np.zeros(TERM_COUNT, np.int32)
        local_ids[self._asked] = np.arange(1, len(self._asked) + 1)
        return local_ids

    def _add_products(
        self,
        scores: np.ndarray,
        shards: list[Postings],
        shard_offsets: np.ndarray,
        terms: np.ndarray,
    ) -> None:
        """Add the impacts of frequent ``terms`` to ``scores`` with one matrix product per shard."""
        term_mask = np.bincount(terms, minlength=len(self._asking)) > 0
        columns = np.cumsum(term_mask) - 1
        query_terms, offsets = self._only(term_mask)
        query_matrix = np.zeros((self.count, len(terms)))
        query_matrix[
            np.repeat(np.arange(self.count), np.diff(offsets)),
            columns.take(query_terms),
        ] = 1
        for shard, (start, end) in zip(shards, pairwise(shard_offsets), strict=True):
            list_indices = np.flatnonzero(term_mask.take(shard.terms))
            bounds = lengths_to_offsets(shard.sizes)
            flat_indices = np.repeat(
                columns[shard.terms[list_indices]] * (end - start),
                shard.sizes[list_indices],
            )
            flat_indices += _RaggedArray(shard.docs, bounds).joined(list_indices)
            impacts = np.zeros((len(terms), end - start))
            impacts.ravel()[flat_indices] = _RaggedArray(shard.impacts, bounds).joined(
                list_indices
            )
            scores[:, start:end] += query_matrix @ impacts

    def _add_lists(
        self,
        scores: np.ndarray,
        shards: list[Postings],
        shard_offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Add the impacts of terms with nonzero ``sizes``, merging posting lists across shards."""
        term_mask = sizes > 0
        write_offsets = lengths_to_offsets(sizes)
        merged = np.empty(write_offsets[-1], _POSTING_DTYPE)
        for shard, shard_offset in zip(shards, shard_offsets.tolist()):
            list_indices = np.flatnonzero(term_mask.take(shard.terms))
            terms = shard.terms.take(list_indices)
            counts = shard.sizes.take(list_indices)
            postings = np.empty(len(shard.docs), _POSTING_DTYPE)
            postings["doc"], postings["impact"] = (
                shard.docs + shard_offset,
                shard.impacts,
            )
            postings = _RaggedArray(postings, lengths_to_offsets(shard.sizes)).joined(
                list_indices
            )
            merged.put(concat_ranges(write_offsets.take(terms), counts), postings)
            write_offsets[terms] += counts

        posting_lists = _RaggedArray(merged, lengths_to_offsets(sizes))
        query_terms, offsets = self._only(term_mask)
        for row, (start, end) in zip(scores, pairwise(offsets.tolist()), strict=True):
            matches = posting_lists.joined(query_terms[start:end])
            np.add.at(
                row,
                matches["doc"].astype(np.intp),
                matches["impact"].astype(np.float64),
            )

    def _only(self, term_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated query terms selected by ``term_mask`` and per-query offsets."""
        indices = np.flatnonzero(term_mask.take(self._terms))
        return self._terms.take(indices), np.searchsorted(indices, self._offsets)


class _RaggedArray:
    """Lists in a flat buffer. Arrow copies whole lists, whereas NumPy would index every element."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        self._bytes = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        self._dtype = values.dtype

    def joined(self, indices: np.ndarray) -> np.ndarray:
        """Concatenate the lists at ``indices``."""
        # Use the system pool because Arrow's default pool cannot reuse memory freed by NumPy.
        selected = pc.take(self._bytes, indices, memory_pool=pa.system_memory_pool())
        return np.frombuffer(selected.buffers()[2] or b"", self._dtype)


class ShardIndex:
    """An inverted index over a shard of documents, each of which can also serve as a query."""

    def __init__(self, words: Words, corpus_stats: CorpusStatistics):
        docs, terms, term_freqs = words.term_counts()
        length_norm = K1 * (1 - B + B * words.per_row() / corpus_stats.mean_words)
        impacts = (
            corpus_stats.idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[docs])
        )

        term_order = np.argsort(terms)
        bounds = find_run_bounds(terms[term_order])
        self._terms = terms[term_order[bounds[:-1]]]
        self._docs = docs[term_order]
        self._impacts = impacts[term_order].astype(np.float32)
        self._starts = bounds[:-1]
        self._lengths = np.diff(bounds)
        self._lists = np.empty(len(terms), np.int64)
        self._lists[term_order] = np.repeat(np.arange(len(self._starts)), self._lengths)
        self._offsets = np.searchsorted(docs, np.arange(len(words.offsets)))

    def postings(self) -> Postings:
        """Return the posting lists in their compact 32-bit storage format."""
        int32_arrays = (
            array.astype(np.int32) for array in (self._terms, self._lengths, self._docs)
        )
        return Postings(*int32_arrays, self._impacts)

    def scores(self, doc_idx: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``doc_idx`` as the query."""
        list_indices = self._lists[self._offsets[doc_idx] : self._offsets[doc_idx + 1]]
        postings = concat_ranges(
            self._starts[list_indices], self._lengths[list_indices]
        )
        return np.bincount(
            self._docs[postings], self._impacts[postings], len(self._offsets) - 1
        )
