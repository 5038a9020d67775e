"""Pack sparse vectors into NumPy blocks for iterative model fitting.

Spark caches the blocks and sums the per-partition results. A block is a pair of matrices, `indices` and
`values`, with one column per document, so a single NumPy call processes thousands of documents.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unwrap_udt

from threadtide.scaling.chunks import coalesce_batches

# Number of array elements per slice in a distributed sum.
SLICE_CELLS = 2**18

Block = tuple[np.ndarray, np.ndarray]


def entries(column: str) -> tuple[Column, Column]:
    """Extract the `indices` and `values` arrays from a sparse vector column."""
    vector = unwrap_udt(column)
    return vector["indices"].alias("indices"), vector["values"].alias("values")


def cut(
    indices: pa.ListArray, values: pa.ListArray, cells: int
) -> Iterator[tuple[np.ndarray, Block]]:
    """Split sparse vectors into blocks of about `cells` entries, yielding (row indices, block) pairs.

    Vectors are bucketed by length and zero-padded to the same length within each block.
    """
    lengths = indices.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    flat_indices = np.append(indices.flatten().to_numpy(), np.int32(0))
    flat_values = np.append(values.flatten().to_numpy(), 0)
    step = 2 ** (np.log2(np.maximum(lengths, 2)).astype(int) - 1)
    widths = np.maximum(-(-lengths // step) * step, 1)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        offsets = np.arange(width)[:, None]
        max_rows = max(cells // width, 1)
        for block_start in range(0, len(bucket), max_rows):
            rows = bucket[block_start : block_start + max_rows]
            positions = np.where(offsets < lengths[rows], starts[rows] + offsets, -1)
            yield rows, (flat_indices[positions], flat_values[positions])


def merged(blocks: Iterable[Block], cells: int) -> Iterator[Block]:
    """Concatenate blocks of equal width until they have at least `cells` / 2 entries, flushing the rest at the end."""
    buffers: dict[int, list[Block]] = {}

    def flush(width: int) -> Block:
        indices, values = zip(*buffers.pop(width))
        return np.hstack(indices), np.hstack(values)

    for block in blocks:
        width = len(block[0])
        buffers.setdefault(width, []).append(block)
        if 2 * sum(indices.size for indices, _ in buffers[width]) >= cells:
            yield flush(width)
    yield from map(flush, list(buffers))


@contextmanager
def cached(vectors: DataFrame, column: str, cells: int, dtype: type) -> Iterator[RDD]:
    """Yield the vectors in `column` as an RDD of blocks with `dtype` values, persisted until the context exits."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            for _, (indices, values) in cut(*chunk.columns, cells):
                record = {
                    "width": len(indices),
                    "places": indices.tobytes(),
                    "values": values.astype(dtype).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([record])

    def unpack(row: tuple) -> Block:
        width, indices, values = row
        return np.frombuffer(indices, np.int32).reshape(width, -1), np.frombuffer(
            values, dtype
        ).reshape(width, -1)

    packed_df = vectors.select(*entries(column)).mapInArrow(
        pack, "width bigint, places binary, values binary"
    )
    blocks = packed_df.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _compact(array: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """Return sparse (indices, values) if under half the elements are nonzero, otherwise dense (slice, values)."""
    nonzero = np.flatnonzero(array != 0).astype(np.int32)
    return (
        (nonzero, array[nonzero])
        if 2 * len(nonzero) < len(array)
        else (slice(len(array)), array)
    )


def add_up(
    blocks: RDD, tally: Callable[[Iterator[Block]], np.ndarray], size: int, dtype: type
) -> np.ndarray:
    """Apply `tally` to each partition and sum the resulting arrays of length `size` element-wise.

    Executors reduce the arrays slice by slice, so the driver collects a single result regardless of the
    number of tasks. Mostly zero slices are sent in sparse form.
    """
    starts = range(0, size, SLICE_CELLS)

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[tuple]:
        sums = tally(partition).astype(dtype, copy=False)
        return (
            (slice_id, _compact(sums[start : start + SLICE_CELLS]))
            for slice_id, start in enumerate(starts)
        )

    def sum_slices(partial_sums: Iterable[tuple]) -> tuple:
        sums = np.zeros(SLICE_CELLS)
        for indices, values in partial_sums:
            sums[indices] += values
        return _compact(sums.astype(dtype, copy=False))

    num_tasks = min(len(starts), blocks.context.defaultParallelism)
    total = np.zeros((len(starts), SLICE_CELLS), dtype)
    for slice_id, (indices, values) in (
        blocks.mapPartitions(aggregate_partition)
        .groupByKey(num_tasks)
        .mapValues(sum_slices)
        .collect()
    ):
        total[slice_id, indices] = values
    return total.ravel()[:size]
