"""Distributed connected components for graphs too large for a single machine.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Two steps alternate:
each task contracts its edges into stars rooted at their smallest nodes, then pointer jumping moves
every node to its root's root. The edge count never grows. Roots can be heavily skewed, so edges are
partitioned by their other endpoint, and roots are looked up with a join that splits hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from lapsewatch.llm.blocks import rebatch_by_key
from lapsewatch.llm.corpus import narrow_lookup, settle
from lapsewatch.operators.joins import SizedTable

LINKS_PER_BATCH = 1_000_000


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between IDs ``a`` and ``b``.

    The root is the component's smallest ID and has no row of its own.
    """
    edges_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        stars_df = settle(
            partitioned_df.mapInArrow(_contract_to_stars, "node bigint, root bigint")
        )
        parent_table = SizedTable.of(
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "further")
        )
        joined_df = narrow_lookup(stars_df, parent_table, ["root"])
        edge_count, update_count = joined_df.agg(
            count("node"), count("further")
        ).first()
        if edge_count == parent_table.count and not update_count:
            return stars_df
        edges_df = joined_df.select("node", coalesce("further", "root").alias("root"))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node", LINKS_PER_BATCH):
        endpoints = np.concatenate([batch["node"].to_numpy(), batch["root"].to_numpy()])
        ids, indices = np.unique(endpoints, return_inverse=True)
        roots = ids[_union_find(*indices.reshape(2, -1), len(ids))]
        yield pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})


def _union_find(left: np.ndarray, right: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node in each node's component, with nodes indexed from 0."""
    parent = np.arange(node_count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent
