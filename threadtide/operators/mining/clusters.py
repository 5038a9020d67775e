"""K-means clustering with cosine distance, evaluated by silhouette score."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark import RDD
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from threadtide.operators.mining import blocks, kmeans
from threadtide.operators.mining.features import Features
from threadtide.operators.mining.model_fits import (
    FitSettings,
    run_with_restarts,
    run_in_parallel,
    in_tasks,
)


@dataclass(frozen=True)
class Clustering:
    """`members` holds the documents with their `cluster`. `silhouette` is None with fewer than two non-empty clusters."""

    k: int
    members: DataFrame
    silhouette: float | None

    def scored_members(self) -> DataFrame:
        return self.members.withColumn(
            "silhouette", lit(self.silhouette).cast("double")
        )


def _with_unit_vectors(vectors: DataFrame) -> DataFrame:
    return Normalizer(inputCol="features", outputCol="unit").transform(vectors)


@contextmanager
def _cache_unit_vectors(features: Features) -> Iterator[tuple[DataFrame, RDD]]:
    """Cache the unit vectors as a DataFrame and a block RDD shared by all fits. MLlib would cache a copy per fit."""
    unit_df = (
        _with_unit_vectors(
            in_tasks(replace(features, vectors=features.vectors.select("features")))
        )
        .select("unit")
        .persist()
    )
    try:
        with blocks.cached(unit_df, "unit", kmeans.BLOCK_CELLS, np.float64) as points:
            # Materialize the cache up front so that concurrent fits do not each compute it.
            points.count()
            yield unit_df, points
    finally:
        unit_df.unpersist()


def _fit_clusterings(
    features: Features, k_values: Sequence[int], settings: FitSettings
) -> list[Clustering]:
    spark = features.vectors.sparkSession
    zero_vector_df = features.blank.withColumn("cluster", lit(0))
    if not features.documents:
        return [Clustering(k, zero_vector_df, None) for k in k_values]

    def fit(k: int, seed: int) -> kmeans.KMeansResult:
        initializer = KMeans(
            k=k, seed=seed, maxIter=0, featuresCol="unit", distanceMeasure="cosine"
        )
        return kmeans.refine_centres(
            points,
            np.column_stack(initializer.fit(unit_df).clusterCenters()),
            settings.iterations,
        )

    def build_clustering(k: int) -> Clustering:
        best = run_with_restarts(
            spark, lambda seed: fit(k, seed), settings, lambda model: model.cost
        )
        assigned_df = kmeans.assign_clusters(
            _with_unit_vectors(features.vectors), "unit", best.centres
        ).drop("features", "unit")
        return Clustering(
            k, assigned_df.unionByName(zero_vector_df), kmeans.silhouette(points, best)
        )

    with _cache_unit_vectors(features) as (unit_df, points):
        return run_in_parallel(spark, build_clustering, k_values)


def cluster(features: Features, k: int, settings: FitSettings) -> Clustering:
    """Group the documents into `k` clusters and compute the silhouette score.

    The score uses per-cluster sums, so its cost is linear in the number of documents. Zero vectors have
    no direction, so their documents are assigned to cluster 0 and excluded from the score.
    """
    return _fit_clusterings(features, [k], settings)[0]


def sweep_k(
    features: Features, k_values: Sequence[int], settings: FitSettings
) -> DataFrame:
    """For each `k`, return the documents with their `cluster` and the overall `silhouette` score.

    `is_best` marks the clustering with the highest score, breaking ties by smallest k.
    """
    results = _fit_clusterings(features, sorted(set(k_values)), settings)
    best = max(
        results,
        key=lambda result: (
            -math.inf if result.silhouette is None else result.silhouette
        ),
    )
    per_k_dfs = [
        result.scored_members().select(
            lit(result.k).alias("k"), "*", lit(result is best).alias("is_best")
        )
        for result in results
    ]
    return reduce(DataFrame.unionByName, per_k_dfs)
