"""Exact BM25 search for the neighbours of seed documents, over all shards of a stored index.

Each shard is stored as one row with its ``shard`` id and the serialized ``SHARD_ARRAYS``. Every
task scores all seeds against its shards, and the per-task top-k hits are then merged by seed.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from lapsewatch.llm.bm25 import Postings, QueryBatch

SHARD_ARRAYS = {
    "doc_ids": "<i8",
    "doc_tokens": "<i8",
    "terms": "<i4",
    "sizes": "<i4",
    "docs": "<i4",
    "impacts": "<f4",
}
HIT_DTYPE = np.dtype(
    [("score", "<f8"), ("doc_id", "<i8"), ("number", "<i8"), ("tokens", "<i8")]
)
NEIGHBOUR_DTYPE = np.dtype([("doc_id", "<i8"), ("number", "<i8"), ("tokens", "<i4")])

# Sentinel for an empty query: all documents tie and are returned in id order.
NO_SEED = -1
SEEDS_PER_BATCH = 512
SHARDS_PER_BATCH = 8
DOCS_PER_BATCH = 8192


def deserialize_shards(
    batches: Iterable[pa.RecordBatch], **extra_dtypes: str
) -> Iterator[tuple[int, dict]]:
    """Yield each shard's id and arrays, decoded using ``SHARD_ARRAYS`` and ``extra_dtypes``."""
    for batch in batches:
        dtypes = {
            name: (SHARD_ARRAYS | extra_dtypes)[name] for name in batch.column_names[1:]
        }
        for row, shard in enumerate(batch["shard"].to_pylist()):
            yield shard, {
                n: np.frombuffer(batch[n][row].as_py(), dtypes[n]) for n in dtypes
            }


def best_unused(
    index: DataFrame, used: np.ndarray, depths: Mapping[int, int]
) -> dict[int, np.ndarray]:
    """Return each seed's top ``depths[seed]`` unused neighbours, in descending score order.

    ``used`` is a mask with one row per shard, and a document's number is its flat index into it.
    """
    sc = index.sparkSession.sparkContext
    index = index.select("shard", *SHARD_ARRAYS).coalesce(sc.defaultParallelism)
    used_bitmap = np.packbits(used, axis=1)
    stride = used.shape[1]
    request = sc.broadcast(
        (_fetch_seed_terms(index, depths, stride), used_bitmap, stride)
    )
    results = (
        index.mapInArrow(
            partial(_search, request=request, depths=depths), "seed long, hits binary"
        )
        .groupBy("seed")
        .agg(collect_list("hits").alias("hits"))
        .coalesce(sc.defaultParallelism)
        .mapInArrow(partial(_merge_hits, depths=depths), "seed long, hits binary")
        .collect()
    )
    request.destroy()
    return {seed: np.frombuffer(hits, NEIGHBOUR_DTYPE) for seed, hits in results}


def batch_shards(shards: Iterable[tuple[Postings, np.ndarray]]) -> Iterator[list]:
    """Yield batches of (postings, documents) pairs whose postings and scores fit in task memory."""
    batch, n_docs = [], 0
    for postings, shard_docs in shards:
        if batch and (
            len(batch) == SHARDS_PER_BATCH or n_docs + len(shard_docs) > DOCS_PER_BATCH
        ):
            yield batch
            batch, n_docs = [], 0
        batch.append((postings, shard_docs))
        n_docs += len(shard_docs)
    if batch:
        yield batch


def _fetch_seed_terms(
    index: DataFrame, seeds: Iterable[int], stride: int
) -> dict[int, bytes]:
    terms = dict.fromkeys(seeds, b"")
    if doc_numbers := sorted(terms.keys() - {NO_SEED}):
        read_fn = partial(_read_terms, seeds=np.array(doc_numbers), stride=stride)
        postings = index.select("shard", "terms", "sizes", "docs")
        terms.update(
            map(
                tuple, postings.mapInArrow(read_fn, "seed long, terms binary").collect()
            )
        )
    return terms


def _read_terms(
    batches: Iterator[pa.RecordBatch], seeds: np.ndarray, stride: int
) -> Iterator[pa.RecordBatch]:
    for shard, arrays in deserialize_shards(batches):
        if len(shard_seeds := seeds[seeds // stride == shard]):
            indices = np.flatnonzero(
                np.isin(np.arange(stride), shard_seeds % stride).take(arrays["docs"])
            )
            indices = indices[np.argsort(arrays["docs"][indices])]
            terms = arrays["terms"][
                np.searchsorted(np.cumsum(arrays["sizes"]), indices, "right")
            ]
            starts = np.searchsorted(arrays["docs"][indices], shard_seeds[1:] % stride)
            yield _to_seed_batch(
                "terms", dict(zip(shard_seeds.tolist(), np.split(terms, starts)))
            )


def _search(
    batches: Iterator[pa.RecordBatch], request: Broadcast, depths: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    terms, used, stride = request.value
    query_batches = list(_batch_queries(terms))
    shards = _iter_unused_postings(batches, used, stride)
    hits_by_seed = dict.fromkeys(depths, np.zeros(0, HIT_DTYPE))
    for shard_batch in batch_shards(shards):
        postings, shard_docs = zip(*shard_batch)
        docs = np.concatenate(shard_docs)
        for seeds, queries in query_batches:
            for seed, scores in zip(
                seeds, queries.scores(postings, list(map(len, shard_docs)))
            ):
                top_hits, k = hits_by_seed[seed], depths[seed]
                if len(top_hits) < k:
                    candidates = _top_k_indices(scores, docs["doc_id"], k)
                elif not len(
                    candidates := np.flatnonzero(scores >= top_hits["score"][-1])
                ):
                    continue
                new_hits = docs.take(candidates)
                new_hits["score"] = scores[candidates]
                hits_by_seed[seed] = _top_k_hits(
                    [top_hits.tobytes(), new_hits.tobytes()], k
                )
            # The last row is a view that would keep its matrix alive while the next one is built.
            del scores
    for seeds, _ in query_batches:
        yield _to_seed_batch("hits", {seed: hits_by_seed.pop(seed) for seed in seeds})


def _batch_queries(
    terms: Mapping[int, bytes],
) -> Iterator[tuple[list[int], QueryBatch]]:
    """Yield batches of seeds, each with the ``QueryBatch`` built from their ``terms``."""
    query_terms = {
        seed: np.frombuffer(raw, SHARD_ARRAYS["terms"]) for seed, raw in terms.items()
    }
    seeds = iter(query_terms)
    while seed_batch := list(islice(seeds, SEEDS_PER_BATCH)):
        yield seed_batch, QueryBatch([query_terms[seed] for seed in seed_batch])


def _iter_unused_postings(
    batches: Iterator[pa.RecordBatch], used: np.ndarray, stride: int
) -> Iterator[tuple[Postings, np.ndarray]]:
    """Yield the postings and unscored hit records for each shard's unused documents."""
    for shard, arrays in deserialize_shards(batches):
        unused = np.unpackbits(used[shard], count=len(arrays["doc_ids"])) == 0
        if len(rows := np.flatnonzero(unused)):
            docs = np.zeros(len(rows), HIT_DTYPE)
            docs["doc_id"], docs["tokens"] = (
                arrays["doc_ids"][rows],
                arrays["doc_tokens"][rows],
            )
            docs["number"] = shard * stride + rows
            yield _to_postings(arrays).among(unused), docs


def _merge_hits(
    batches: Iterator[pa.RecordBatch], depths: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["seed"].to_pylist(), batch["hits"].to_pylist())
        top_hits = {
            seed: _top_k_hits(buffers, depths[seed])[[*NEIGHBOUR_DTYPE.names]]
            for seed, buffers in rows
        }
        yield _to_seed_batch(
            "hits",
            {seed: hits.astype(NEIGHBOUR_DTYPE) for seed, hits in top_hits.items()},
        )


def _top_k_indices(scores: np.ndarray, doc_ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first. Ties go to the smaller id."""
    threshold = np.partition(scores, -k)[-k] if k < len(scores) else 0
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.lexsort([doc_ids[indices], -scores[indices]])[:k]]


def _top_k_hits(buffers: Iterable[bytes], k: int) -> np.ndarray:
    hits = np.frombuffer(b"".join(buffers), HIT_DTYPE)
    return hits.take(_top_k_indices(hits["score"], hits["doc_id"], k))


def _to_postings(arrays: dict) -> Postings:
    return Postings(*(arrays[name] for name in Postings._fields))


def _to_seed_batch(name: str, arrays: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array([array.tobytes() for array in arrays.values()], pa.binary())
    return pa.record_batch({"seed": pa.array(list(arrays), pa.int64()), name: values})
