"""Batched numerical transforms on series, for logic that SQL cannot express, such as recursions and solvers.

Spark aggregates the counts into series and partitions them. Each task then processes its partition as
small matrices with one row per term, so a transform handles hundreds of terms per numpy call.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import threadtide

# Serialize transforms by value with their tasks, so executors need numpy and Arrow but not this package.
cloudpickle.register_pickle_by_value(threadtide)

TERMS_PER_MATRIX = 256

BatchTransform = Callable[[np.ndarray], Sequence[np.ndarray]]


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays to a float matrix with one row per array."""
    if len(arrays.value_lengths().unique()) > 1:
        raise ValueError("all series must have the same number of weeks")
    return arrays.flatten().to_numpy().astype(float).reshape(len(arrays), -1)


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow column, or a matrix to a list column. NaN becomes null."""
    flat = pa.array(values.ravel(), from_pandas=True)
    if values.ndim == 1:
        return flat
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, flat)


def apply_batch_transform(
    series: DataFrame, fn: BatchTransform, result_ddl: str, column: str = "counts"
) -> DataFrame:
    """Apply `fn` to batches of the arrays in `column` and append the columns declared in `result_ddl`."""
    schema = StructType(series.schema.fields + StructType.fromDDL(result_ddl).fields)
    names = schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TERMS_PER_MATRIX):
                chunk = batch.slice(start, TERMS_PER_MATRIX)
                with np.errstate(divide="ignore", invalid="ignore"):
                    outputs = fn(to_matrix(chunk.column(column)))
                yield pa.record_batch(
                    [*chunk.columns, *map(to_column, outputs)], names=names
                )

    return series.mapInArrow(transform_batches, schema)


def compute_row_statistic(
    fn: Callable[[np.ndarray, np.ndarray], float | None], values: str, labels: str
) -> Column:
    """Compute one scalar per row by applying `fn` to its `values` and `labels` arrays. Lengths may vary by row."""

    def split_rows(arrays: pa.ListArray) -> list[np.ndarray]:
        return np.split(
            arrays.flatten().to_numpy(), arrays.value_lengths().to_numpy().cumsum()
        )[:-1]

    @arrow_udf("double")
    def statistic_udf(value_arrays: pa.Array, label_arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(fn, split_rows(value_arrays), split_rows(label_arrays))),
            pa.float64(),
        )

    return statistic_udf(values, labels)
