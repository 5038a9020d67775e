"""Coalesce a task's Arrow batches into chunks large enough to vectorise while limiting memory use."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

import threadtide

# Pickle this package's code by value, so executors need numpy and Arrow installed but not threadtide.
cloudpickle.register_pickle_by_value(threadtide)

CHUNK_BYTES = 16 * 2**20


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate `batches` into non-empty batches of about `CHUNK_BYTES`."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
