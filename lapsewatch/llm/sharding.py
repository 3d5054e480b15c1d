"""Sharding by balanced label propagation, using only DataFrame operations.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents start evenly distributed. In each round, a join looks up their neighbours' shards,
and a move is proposed for each document that would cut fewer edges in another shard. Moves are
accepted in order of gain, as long as they are offset by moves in the opposite direction or fit in
the target's spare capacity. Isolated documents can go anywhere, so they are assigned last to
balance the shards.

Documents are assigned and moves are accepted in hash buckets, so individual moves are never sorted.
Only a fixed number of sums per shard is collected to the driver.
"""

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    split,
    when,
    xxhash64,
)

from lapsewatch.llm.corpus import narrow_lookup, settle
from lapsewatch.operators.joins import SizedTable
from lapsewatch.operators.running import with_row_numbers

BUCKETS_PER_SHARD = 512

# Maps a proposed move to one of 2,048 priority buckets: highest gain first, then small groups
# (which can still be fully co-located), then by hash.
_MOVE_PRIORITY_SQL = (
    "512 * (4 - least(gain, 4)) + 64 * least(int(log(4, best.pull)), 7) "
    "+ pmod(xxhash64(doc_id, best.target), 64)"
)


def link_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Link each ``doc_id`` to a ``neighbour``: the smallest id with the same non-null ``key``."""
    keyed = docs.select("doc_id", col(key).alias("value"))
    hubs = keyed.groupBy("value").agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("n")
    )
    linked = narrow_lookup(keyed, hubs.filter("n > 1").drop("n"), ["value"], "inner")
    return linked.filter("doc_id != neighbour").select("doc_id", "neighbour")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.01,
    max_rounds: int = 12,
) -> DataFrame:
    """Partition documents into ``shards`` of roughly equal total ``size``, cutting few ``links``.

    ``docs`` has ``doc_id`` and ``size``; ``links`` holds undirected edges as ``doc_id`` and
    ``neighbour``. Shard capacity is the mean shard size times ``1 + slack``; swapping whole buckets
    can exceed it slightly. Returns ``doc_id``, ``size``, ``shard`` and ``slot``, the zero-based row
    number within the shard, ordered by id.

    Sizes that are null or below 1 are treated as 1. Rows with a null id are dropped, and ids are
    deduplicated by keeping the largest size. Duplicate links count once. Self-loops and links to
    null or unknown ids are ignored, as are all other columns. Ties are broken by the smaller
    neighbour id, and empty input produces empty output.
    """
    pairs = links.select("doc_id", "neighbour").filter("doc_id != neighbour")
    symmetric = "array(struct(doc_id, neighbour), struct(neighbour AS doc_id, doc_id AS neighbour))"
    edges = settle(pairs.selectExpr(f"inline({symmetric})").distinct())
    sizes = docs.selectExpr("doc_id", "greatest(bigint(size), 1L) AS size").dropna()
    nodes = settle(
        sizes.unionByName(edges, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), F.count("neighbour").alias("degree"))
        .dropna()
    )
    num_buckets = shards * BUCKETS_PER_SHARD
    is_linked = col("degree") > 0
    bucket = pmod(xxhash64("doc_id"), lit(num_buckets)).cast("int")
    linked_sizes, isolated_sizes = _sum_sizes_by_key(
        nodes, num_buckets, when(is_linked, bucket), when(~is_linked, bucket)
    )
    capacity = (sum(linked_sizes) + sum(isolated_sizes)) / shards * (1 + slack)

    linked = nodes.filter(is_linked).withColumn(
        "shard", _assign_buckets(linked_sizes, [0] * shards)[bucket]
    )
    linked, loads = _propagate_labels(linked, edges, shards, capacity, max_rounds)
    isolated = nodes.filter(~is_linked).withColumn(
        "shard", _assign_buckets(isolated_sizes, loads)[bucket]
    )
    numbered = with_row_numbers(
        linked.select(isolated.columns).union(isolated), ["shard"], ["doc_id"]
    )
    return numbered.select("doc_id", "size", "shard", col("position").alias("slot"))


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    max_rounds: int,
) -> tuple[DataFrame, list[int]]:
    """Propagate labels until convergence or ``max_rounds``; return assignments and shard loads.

    Two neighbours moving in the same round would just swap shards, so rounds alternate between
    documents moving towards a neighbour with a smaller id and those moving towards a larger one.
    """
    has_smaller_leader = col("leader") < col("doc_id")
    idle_rounds = 0
    targets = [
        when(has_smaller_leader, col("target")),
        when(~has_smaller_leader, col("target")),
    ]
    for iteration in range(max_rounds):
        if not idle_rounds:
            assignments = settle(_with_proposed_moves(assignments, edges))
            loads, *demands = _sum_sizes_by_key(
                assignments, shards, col("shard"), *targets
            )
        spare_capacity = [capacity - load for load in loads]
        updated = _apply_moves(
            assignments, targets[iteration % 2], demands[iteration % 2], spare_capacity
        )
        assignments, idle_rounds = (
            (assignments, idle_rounds + 1) if updated is None else (updated, 0)
        )
        if idle_rounds == 2:
            return assignments, loads
    return assignments, _sum_sizes_by_key(assignments, shards, col("shard"))[0]


def _with_proposed_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``target`` shard holding more of the document's neighbours than its own, if any.

    Also adds ``leader``, the smallest neighbour id in that shard, and ``ticket``, the move priority.
    """
    neighbour_shards = assignments.selectExpr(
        "doc_id AS neighbour", "shard AS target", "degree AS pull"
    )
    current_shards = assignments.selectExpr(
        "doc_id", "size", "degree", "shard", "shard AS target"
    )
    node_aggs = [F.max(name).alias(name) for name in ("size", "degree", "shard")]
    return (
        narrow_lookup(edges, neighbour_shards, ["neighbour"], "inner")
        .unionByName(current_shards, allowMissingColumns=True)
        .groupBy("doc_id", "target")
        .agg(
            *node_aggs,
            F.count("neighbour").alias("votes"),
            F.min("neighbour").alias("leader"),
            F.max("pull").alias("pull"),
        )
        .groupBy("doc_id")
        .agg(
            *node_aggs,
            expr(
                "min_by(struct(target, leader, pull), struct(-votes, leader)) AS best"
            ),
            expr("max(votes) - sum(IF(target = shard, votes, 0)) AS gain"),
        )
        .dropna(subset="shard")
        .selectExpr(
            "doc_id",
            "size",
            "degree",
            "shard",
            "IF(gain > 0, best.target, NULL) AS target",
            "best.leader",
            f"{_MOVE_PRIORITY_SQL} AS ticket",
        )
    )


def _apply_moves(
    assignments: DataFrame,
    target: Column,
    demand: Sequence[int],
    spare_capacity: Sequence[float],
) -> DataFrame | None:
    """Apply the proposed moves that fit within the quotas, or return None if there are none."""
    if not any(demand):
        return None
    if any(
        requested > max(spare, 0)
        for requested, spare in zip(demand, spare_capacity, strict=True)
    ):
        quotas = SizedTable.of(
            _compute_move_quotas(assignments.filter(target.isNotNull()), spare_capacity)
        )
        if not quotas.count:
            return None
        assignments = narrow_lookup(assignments, quotas, ["shard", "target"])
        target = when(col("ticket") <= col("last_ticket"), target)
    return assignments.withColumn("shard", coalesce(target, "shard"))


def _compute_move_quotas(
    moves: DataFrame, spare_capacity: Sequence[float]
) -> DataFrame:
    """Return the priority cutoff ``last_ticket`` per (``shard``, ``target``) with accepted moves."""
    buckets = moves.groupBy("shard", "target", "ticket").agg(
        F.sum("size").alias("size")
    )
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    is_forward = col("shard") < col("target")
    flows = [
        F.sum(when(direction, col("size")).otherwise(0))
        for direction in (is_forward, ~is_forward)
    ]
    forward_flow, reverse_flow = (
        flow.over(pair_window.orderBy("ticket")) for flow in flows
    )
    # Subtract the largest bucket so that only flows much larger than their buckets are swapped.
    swap_limit = least(*(flow.over(pair_window) for flow in flows)) - F.max(
        "size"
    ).over(pair_window)
    excess = when(
        when(is_forward, forward_flow).otherwise(reverse_flow) > swap_limit, col("size")
    )

    cumulative_excess = F.sum("extra").over(
        Window.partitionBy("target").orderBy("ticket", "shard")
    )
    return (
        buckets.withColumn("extra", excess)
        .withColumn(
            "fits", cumulative_excess <= lit(list(spare_capacity))[col("target")]
        )
        .filter("extra IS NULL OR fits")
        .groupBy("target", "shard")
        .agg(F.max("ticket").alias("last_ticket"))
    )


def _assign_buckets(sizes: Sequence[int], loads: Sequence[int]) -> Column:
    """Assign buckets, largest first, to the least loaded shard; return a bucket-to-shard array."""
    load_heap = sorted(zip(loads, range(len(loads))))
    shard_by_bucket = [0] * len(sizes)
    for bucket in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        load, shard_by_bucket[bucket] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[bucket], shard_by_bucket[bucket]))
    # Spark constant-folds this much faster than an array with one literal per bucket.
    return split(lit(",".join(map(str, shard_by_bucket))), ",").cast("array<int>")


def _sum_sizes_by_key(rows: DataFrame, count: int, *keys: Column) -> list[list[int]]:
    """For each of ``keys``, return the total ``size`` per key value in ``range(count)``."""
    keyed = rows.select(posexplode(array(*keys)), "size").dropna()
    sums = [[0] * count for _ in keys]
    for key_index, value, total in keyed.groupBy("pos", "col").sum("size").collect():
        sums[key_index][value] = total
    return sums
