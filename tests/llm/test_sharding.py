"""Tests for balanced label propagation, checking shard balance and edge cut ratio."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lapsewatch.llm import queries, sharding
from lapsewatch.llm.sharding import assign_shards, link_by_key
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import get_physical_plan
from tests.llm.corpora import collect_by_doc_id, read_texts

NODES = "doc_id bigint, size bigint"
LINKS = "doc_id bigint, neighbour bigint"


def validate_and_get_shard_loads(assignments):
    """Assert that slots are contiguous and return each shard's size relative to the mean."""
    slots, loads = defaultdict(list), Counter()
    for _, row in sorted(assignments.items()):
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    sizes = np.array([loads[shard] for shard in range(len(loads))])
    return sizes / sizes.mean()


def edge_cut_ratio(assignments, edges):
    return np.mean(
        [assignments[src].shard != assignments[dst].shard for src, dst in edges]
    )


def test_colocates_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(7)
    nodes = [(n, rng.randint(1, 3)) for n in range(4_000)]
    edges = [
        (n, n % 400 + 400 * rng.randrange(10)) for n in range(4_000) for _ in range(4)
    ]
    graph_dfs = create_dataframe(spark, nodes, NODES), create_dataframe(
        spark, edges, LINKS
    )
    assignments = collect_by_doc_id(assign_shards(*graph_dfs, shards=4, max_rounds=5))
    assert (
        len(assignments) == 4_000
        and validate_and_get_shard_loads(assignments).max() < 1.02
    )
    assert edge_cut_ratio(assignments, edges) < 0.1


@pytest.mark.usefixtures("many_partitions")
def test_oversized_group_fills_shard_without_exceeding_capacity(spark):
    group_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 300 THEN id div 6 END AS group"
    docs_df = spark.range(3_000).selectExpr("id AS doc_id", "10 AS size", group_expr)
    assignments = collect_by_doc_id(
        assign_shards(docs_df, link_by_key(docs_df, "group"), shards=6)
    )
    assert validate_and_get_shard_loads(assignments) == pytest.approx(
        np.ones(6), abs=0.011
    )
    assert (
        Counter(assignments[n].shard for n in range(0, 3_000, 3)).most_common(1)[0][1]
        > 450
    )
    assert (
        edge_cut_ratio(assignments, [(n, n // 6 * 6 + 1) for n in range(300) if n % 3])
        < 0.05
    )


def test_handles_invalid_and_duplicate_nodes_and_edges_deterministically(spark):
    nodes = [
        (1, 5),
        (1, 9),
        (2, None),
        (3, -4),
        (None, 7),
        *((n, 10) for n in range(4, 30)),
    ]
    edges = [(2, 3), (3, 2), (2, 3), (4, 4), (5, None), (None, 6), (7, 999)]
    conflicting_cols = [
        "*",
        "7 AS shard",
        "'x' AS degree",
        "NULL AS target",
        "1 AS size_through",
    ]
    docs_df = create_dataframe(spark, nodes, NODES).selectExpr(*conflicting_cols)
    assignments = collect_by_doc_id(
        assign_shards(
            docs_df,
            create_dataframe(spark, edges, LINKS).selectExpr(*conflicting_cols),
            3,
        )
    )
    assert [assignments[n].size for n in range(1, 30)] == [9, 1, 1] + [10] * 26
    assert (
        assignments[2].shard == assignments[3].shard
        and validate_and_get_shard_loads(assignments).max() < 1.12
    )
    reassigned_df = assign_shards(
        docs_df.repartition(5), create_dataframe(spark, edges, LINKS), 3
    )
    assert collect_by_doc_id(reassigned_df) == assignments


@pytest.mark.parametrize(
    ("nodes", "shards"), [([], 3), ([(1, 10**12), (2, 1)], 1), ([(1, 1)], 5)]
)
def test_handles_empty_input_single_shard_and_single_document(spark, nodes, shards):
    graph_dfs = create_dataframe(spark, nodes, NODES), create_dataframe(
        spark, [], LINKS
    )
    assignments = collect_by_doc_id(assign_shards(*graph_dfs, shards))
    assert len(assignments) == len(nodes) and all(
        0 <= row.shard < shards for row in assignments.values()
    )


def test_balanced_shards_query_colocates_duplicates_without_python_udfs(
    spark, medium_dir, monkeypatch
):
    def spy_settle(df):
        plans.append(get_physical_plan(df))
        return original_settle(df)

    plans, original_settle = [], sharding.settle
    monkeypatch.setattr(sharding, "settle", spy_settle)
    assignments = collect_by_doc_id(queries.balanced_shards(spark, medium_dir))
    texts = read_texts(spark, medium_dir)
    assert plans and not re.search("Python|Pandas|Arrow|RDD", "".join(plans))
    assert validate_and_get_shard_loads(assignments) == pytest.approx(
        np.ones(24), abs=0.04
    )
    assert len({(text, assignments[n].shard) for n, text in texts.items()}) == len(
        set(texts.values())
    )
    for doc_id, text in texts.items():
        assert assignments[doc_id][1:4] == (
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "bytes",
        )
