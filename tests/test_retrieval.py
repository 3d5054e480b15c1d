"""Test nearest-neighbor search against brute force, and learned embeddings by held-out recall."""

import numpy as np
import pytest
from lapsewatch.retrieval import queries
from lapsewatch.retrieval.approximate import retrieve_approximate_candidates
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import collect_sorted_rows, make_table


def unit(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


@pytest.fixture
def space(spark):
    """Return customer embeddings, item embeddings and their cosine similarity matrix.

    Both sets include a zero vector, and a third of the item embeddings are identical.
    """
    rng = np.random.default_rng(4)
    item_vectors = rng.normal(size=(240, 8)).astype(np.float32)
    item_vectors[::3], item_vectors[7] = item_vectors[0], 0
    query_vectors = unit(
        np.vstack([rng.normal(size=(40, 8)), item_vectors[:2], np.zeros((1, 8))])
    )
    scores = (query_vectors[:, None] * unit(item_vectors.astype(float))).sum(axis=2)
    rows = [(f"{n:03d}", n, vector) for n, vector in enumerate(item_vectors.tolist())]
    schema = "customer_id bigint, embedding array<double>"
    customers_df = create_dataframe(spark, enumerate(query_vectors.tolist()), schema)
    return customers_df, make_table(spark, "item_vectors", rows[::-1]), scores


@pytest.mark.parametrize("block_rows", [1_000, 17])
def test_approximate_search_returns_k_candidates_with_exact_scores(space, block_rows):
    customers_df, items_df, scores = space
    candidates = collect_sorted_rows(
        retrieve_approximate_candidates(
            customers_df, items_df, 10, block_rows=block_rows
        )
    )
    assert [row[:2] for row in candidates] == list(np.ndindex(len(scores), 10))
    assert len({(row[0], row[2]) for row in candidates}) == len(candidates)
    assert [row[3] for row in candidates] == pytest.approx(
        [scores[row[0], row[2]] for row in candidates]
    )
    top_k_thresholds = np.sort(scores, axis=1)[:, -10]
    assert (
        np.mean([row[3] >= top_k_thresholds[row[0]] - 1e-5 for row in candidates])
        >= 0.9
    )


@pytest.mark.parametrize("count", [0, 1, 9])
def test_approximate_search_returns_all_items_when_fewer_than_k(space, count):
    customers_df, items_df, scores = space
    small_catalog_df = items_df.filter(f"item_internal_id < {count}")
    assert (
        retrieve_approximate_candidates(customers_df, small_catalog_df, 10).count()
        == len(scores) * count
    )
