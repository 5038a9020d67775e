"""Utilities for limiting the size of Arrow batches passed to Python UDFs."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit unless already configured. Text grows tenfold in memory during processing."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def chunk_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], target_weight: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each once its total weight reaches `target_weight`."""
    chunk, chunk_weight = [], 0
    for item in items:
        chunk.append(item)
        chunk_weight += weight_fn(item)
        if chunk_weight >= target_weight:
            yield chunk
            chunk, chunk_weight = [], 0
    if chunk:
        yield chunk


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal elements in `values`."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(values)])
        if end > start
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()
