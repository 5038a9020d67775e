"""Partition training data and run model fits in parallel across the cluster."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from threadtide.operators.mining.features import Features

# Run fits concurrently, since a single fit leaves cores idle between iterations.
PARALLEL_FITS = 5
# Every task sends model-sized partial sums on each iteration, so avoid small partitions.
BYTES_PER_TASK = 128 * 2**20


@dataclass(frozen=True)
class FitSettings:
    """Training settings. Multiple `starts` help topic and clustering models avoid poor local optima.

    The runs use consecutive seeds beginning at `seed`. Each run reads the whole corpus.
    """

    iterations: int
    seed: int
    starts: int = 1


def run_in_parallel(
    spark: SparkSession, function: Callable, arguments: Iterable
) -> list:
    """Call `function` on each argument and return the results in order. Their Spark jobs may run concurrently."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]


def in_tasks(features: Features) -> DataFrame:
    """Coalesce the vectors to at most one partition per core, or repartition evenly if their size requires more."""
    vectors = features.vectors
    min_partitions = math.ceil(features.stored_bytes / BYTES_PER_TASK)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    # Coalescing avoids a shuffle, but cannot split oversized partitions or rebalance skewed ones.
    if min_partitions > min(num_cores, vectors.rdd.getNumPartitions()):
        return vectors.repartition(max(min_partitions, num_cores))
    return vectors.coalesce(num_cores)


def in_even_tasks(features: Features) -> DataFrame:
    """Like `in_tasks`, but repartition any sizeable corpus to balance the load across cores.

    Every iteration waits for its slowest task, so stragglers quickly cost more than a single shuffle.
    """
    if 2 * features.stored_bytes < BYTES_PER_TASK:
        return in_tasks(features)
    num_cores = features.vectors.sparkSession.sparkContext.defaultParallelism
    return features.vectors.repartition(
        num_cores * math.ceil(features.stored_bytes / (num_cores * BYTES_PER_TASK))
    )


def run_with_restarts(
    spark: SparkSession,
    fit: Callable[[int], Any],
    effort: FitSettings,
    cost: Callable[[Any], float],
) -> Any:
    """Call `fit` once per seed and return the result with the lowest `cost`."""
    models = run_in_parallel(
        spark, fit, range(effort.seed, effort.seed + effort.starts)
    )
    return models[0] if len(models) == 1 else min(models, key=cost)


def fit_best_model(
    estimator: Estimator,
    features: Features,
    effort: FitSettings,
    cost: Callable[[Model], float],
    partition_fn: Callable[[Features], DataFrame] = in_tasks,
) -> Model:
    """Fit `estimator` once per seed and return the model with the lowest `cost`."""
    vectors = partition_fn(features)

    def fit(seed: int) -> Model:
        return estimator.fit(
            vectors, {estimator.seed: seed, estimator.maxIter: effort.iterations}
        )

    return run_with_restarts(vectors.sparkSession, fit, effort, cost)
