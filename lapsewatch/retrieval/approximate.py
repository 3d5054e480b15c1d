"""Approximate nearest-neighbour search that probes only a customer's closest product clusters."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    expr,
    lit,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
)

from lapsewatch.functions.arrays import MIN_NORM, l2_normalize
from lapsewatch.functions.matrices import to_list_array, to_matrix
from lapsewatch.operators.joins import lookup
from lapsewatch.operators.parallel import repartition_deterministically
from lapsewatch.retrieval.search import (
    BLOCK_ROWS,
    CANDIDATE_SCHEMA,
    exact_candidates,
    search_cells,
)
from lapsewatch.settings import DEFAULTS, CellSettings, Settings
from lapsewatch.sources.literals import create_dataframe
from lapsewatch.sources.scratch import materialize


@dataclass(frozen=True)
class CellIndex:
    """Reusable index of materialized ``items``, each in the ``cell`` of its nearest centroid."""

    items: DataFrame
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        items: DataFrame,
        settings: CellSettings = CellSettings(),
        seed: int = DEFAULTS.seed,
    ) -> CellIndex:
        """Build the index by clustering normalized embeddings. ``items`` must not be empty."""
        unit_vector = l2_normalize(col("embedding")).alias("unit")
        distinct_vectors = materialize(items.select(unit_vector).distinct())
        num_vectors = distinct_vectors.count()
        if num_vectors > 1:
            points = repartition_deterministically(
                distinct_vectors, num_vectors, ["unit"]
            ).select(array_to_vector("unit"))
            kmeans = KMeans(initMode="random", maxIter=8, seed=seed)
            kmeans.setK(max(settings.count or math.isqrt(num_vectors), 2))
            centroids = np.array(kmeans.fit(points.toDF("features")).clusterCenters())
        else:
            # MLlib cannot cluster a single point.
            centroids = np.array([distinct_vectors.first().unit])
        centroids /= np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), MIN_NORM
        )

        indexed_items = materialize(
            items.withColumn("cell", _find_nearest_cells(centroids, 1)[0])
        )
        cell_ids, sizes = zip(*indexed_items.groupBy("cell").count().collect())
        return cls(
            indexed_items, centroids, np.bincount(cell_ids, sizes, len(centroids))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        settings: CellSettings = CellSettings(),
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return the approximate top ``k`` candidates per customer, with exact scores.

        The number of cells to probe depends on the embeddings, so it is calibrated against
        ``exact_candidates`` on a sample of customers.
        """
        queries = materialize(queries)
        min_probes = int(np.searchsorted(np.sort(self.sizes).cumsum(), k)) + 1
        num_probes = max(
            min_probes, self._visits_for_recall(queries, k, settings, block_rows)
        )
        routed_queries = queries.withColumn(
            "cells", _find_nearest_cells(self.centres, num_probes)
        )
        return search_cells(routed_queries, self.items, k, block_rows)

    def _visits_for_recall(
        self, queries: DataFrame, k: int, settings: CellSettings, block_rows: int
    ) -> int:
        nonzero_queries = queries.filter(exists("embedding", lambda x: x != 0))
        min_fraction = settings.calibration_customers / max(nonzero_queries.count(), 1)
        uniform_hash = (
            shiftrightunsigned(xxhash64(lit("calibration"), "customer_id"), 11)
            / 2.0**53
        )
        sample = materialize(
            nonzero_queries.filter(
                uniform_hash < max(settings.calibration_share, min_fraction)
            )
        )
        ranked_cells = _find_nearest_cells(self.centres, len(self.centres)).alias(
            "cells"
        )
        candidates = exact_candidates(sample, self.items, k, block_rows).join(
            sample.select("customer_id", ranked_cells), "customer_id"
        )
        candidate_cells = lookup(
            candidates, self.items.select("stock_code", "cell"), ["stock_code"]
        )
        required_probes = percentile_approx(
            expr("array_position(cells, cell)"), settings.recall
        )
        return candidate_cells.agg(required_probes).first()[0] or 1


def retrieve_approximate_candidates(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    settings: Settings = DEFAULTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build a ``CellIndex`` and search it once. Return no candidates if ``items`` is empty."""
    if items.isEmpty():
        return create_dataframe(items.sparkSession, [], CANDIDATE_SCHEMA)
    cell_settings = settings.retrieval.cells
    return CellIndex.of(items, cell_settings, settings.seed).search(
        queries, k, cell_settings, block_rows
    )


def _find_nearest_cells(centroids: np.ndarray, count: int) -> Column:
    @arrow_udf("array<int>")
    def nearest_cells_udf(embedding: pa.Array) -> pa.Array:
        similarities = to_matrix(embedding) @ centroids.T
        return to_list_array(
            np.argsort(-similarities, axis=1, kind="stable")[:, :count].astype(np.int32)
        )

    return nearest_cells_udf("embedding")
