"""Lloyd's algorithm with cosine distance, on blocks of unit vectors.

MLlib collects every cluster's full dense sum on each iteration. This implementation keeps running sums and
collects only the deltas from reassigned documents, which shrink as the clusters converge.
Centre and sum matrices have one row per word and one column per cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from threadtide.operators.mining import blocks
from threadtide.operators.mining.blocks import Block

# The fit has converged once no centre moves by more than this cosine distance, as in MLlib.
TOLERANCE = 1e-4
BLOCK_CELLS = 2**14


@dataclass(frozen=True)
class KMeansResult:
    """Fitted `centres`, with the per-cluster vector `sums` and document counts (`sizes`)."""

    centres: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray

    @property
    def cost(self) -> float:
        """The sum of cosine distances from each document to its centre."""
        return float(self.sizes.sum() - np.einsum("wc,wc->", self.centres, self.sums))


def _dot_products(block: Block, matrix: np.ndarray) -> np.ndarray:
    indices, values = block
    return np.einsum("wdc,wd->dc", matrix.take(indices, axis=0), values)


def _find_nearest_centres(block: Block, centres: np.ndarray) -> np.ndarray:
    return (1 - _dot_products(block, centres)).argmin(axis=1)


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("wc,wc->c", matrix, matrix))


def compute_cluster_deltas(
    points: RDD,
    prev_centres_bc: Broadcast | None,
    centres_bc: Broadcast,
    vocab_size: int,
    k: int,
) -> np.ndarray:
    """Return the change in cluster sums from the previous to the current centres, with size deltas in the last row."""

    def compute_partition_deltas(partition: Iterator[Block]) -> np.ndarray:
        deltas = np.zeros((vocab_size + 1) * k)
        for indices, values in partition:
            clusters_by_sign = {
                1: _find_nearest_centres((indices, values), centres_bc.value)
            }
            if prev_centres_bc is not None:
                clusters_by_sign[-1] = _find_nearest_centres(
                    (indices, values), prev_centres_bc.value
                )
            reassigned = np.flatnonzero(
                clusters_by_sign[1] != clusters_by_sign.get(-1, -1)
            )
            offsets = indices[:, reassigned].astype(np.intp) * k
            weights = values[:, reassigned].ravel()
            for sign, clusters in clusters_by_sign.items():
                np.add.at(
                    deltas, (offsets + clusters[reassigned]).ravel(), sign * weights
                )
                deltas[-k:] += sign * np.bincount(clusters[reassigned], minlength=k)
        return deltas

    return blocks.add_up(
        points, compute_partition_deltas, (vocab_size + 1) * k, np.float64
    ).reshape(-1, k)


def refine_centres(
    points: RDD, centres: np.ndarray, max_iterations: int
) -> KMeansResult:
    """Run Lloyd's algorithm from `centres` until convergence or `max_iterations`. Empty clusters keep their centre."""
    centres = centres / _lengths(centres)
    centres_bc = points.context.broadcast(centres)
    totals = compute_cluster_deltas(points, None, centres_bc, *centres.shape)
    sums, sizes = totals[:-1], totals[-1]
    for _ in range(max_iterations):
        prev_centres = centres
        centres = np.divide(sums, _lengths(sums), out=centres.copy(), where=sizes > 0)
        prev_centres_bc = centres_bc
        centres_bc = points.context.broadcast(centres)
        totals += compute_cluster_deltas(
            points, prev_centres_bc, centres_bc, *centres.shape
        )
        prev_centres_bc.destroy()
        if (1 - np.einsum("wc,wc->c", prev_centres, centres) <= TOLERANCE).all():
            break
    centres_bc.destroy()
    return KMeansResult(centres, sums, sizes)


def silhouette(points: RDD, model: KMeansResult) -> float | None:
    """Return the mean silhouette score, or None with fewer than two non-empty clusters. Singletons score 0."""
    sizes = model.sizes.copy()
    if np.count_nonzero(sizes) < 2:
        return None
    model_bc = points.context.broadcast((model.centres, model.sums))

    def sum_scores(block: Block) -> float:
        centres, sums = model_bc.value
        clusters = _find_nearest_centres(block, centres)
        assigned_idx = (np.arange(len(clusters)), clusters)
        distances = np.where(
            sizes > 0, 1 - _dot_products(block, sums) / np.maximum(sizes, 1), np.inf
        )
        intra_dist = (
            distances[assigned_idx]
            * sizes[clusters]
            / np.maximum(sizes[clusters] - 1, 1)
        )
        distances[assigned_idx] = np.inf
        inter_dist = distances.min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        valid_mask = (sizes[clusters] > 1) & (max_dist > 0)
        return float(
            ((inter_dist - intra_dist)[valid_mask] / max_dist[valid_mask]).sum()
        )

    total = points.map(sum_scores).sum()
    model_bc.destroy()
    return total / float(sizes.sum())


def assign_clusters(vectors: DataFrame, column: str, centres: np.ndarray) -> DataFrame:
    """Add `cluster`, the index of the centre nearest to each sparse vector in `column`. Ties go to the lowest index."""
    centres_bc = vectors.sparkSession.sparkContext.broadcast(centres)

    @arrow_udf("int")
    def nearest_centre(indices: pa.Array, values: pa.Array) -> pa.Array:
        clusters = np.empty(len(indices), np.int32)
        for rows, block in blocks.cut(indices, values, BLOCK_CELLS):
            clusters[rows] = _find_nearest_centres(block, centres_bc.value)
        return pa.array(clusters)

    return vectors.withColumn("cluster", nearest_centre(*blocks.entries(column)))
