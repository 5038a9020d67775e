"""Materialize DataFrames to durable storage and collect size metrics in the same pass.

Operators use these metrics to choose between their small-input and large-input plans, without
relying on optimiser estimates or running an extra scan.
"""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    count,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    unwrap_udt,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from threadtide import storage
from threadtide.scaling.limits import (
    ROWS_PER_TASK,
    broadcast_bytes,
    estimate_num_partitions,
)

# Size of a fixed-width value, or of a variable-width value's header, in a Spark row.
WORD_BYTES = 8
# Observed metrics arrive as a listener event, which a busy session may drop, so the wait needs a timeout.
OBSERVATION_TIMEOUT_SECONDS = 10
POLL_SECONDS = 0.002


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame and its metrics.

    rows: row count
    size: estimated in-memory size in bytes
    figures: additional aggregate metrics requested at materialization
    """

    frame: DataFrame
    rows: int
    size: int
    figures: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= broadcast_bytes(self.frame.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return self.rows <= ROWS_PER_TASK.of(self.frame.sparkSession)

    def tasks(self, growth: int = 1) -> int:
        """Estimate the number of tasks needed if each row expands to `growth` rows."""
        return estimate_num_partitions(self.frame.sparkSession, self.rows * growth)

    def bounding(self, derived_df: DataFrame) -> "Stored":
        """Wrap `derived_df`, reusing `rows` and `size` as upper bounds. It must be no larger than this table."""
        return replace(self, frame=derived_df)

    def where(self, condition: Column) -> "Stored":
        return self.bounding(self.frame.where(condition))

    def select(self, *columns: Column | str) -> "Stored":
        return self.bounding(self.frame.select(*columns))


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the in-memory size of `value`. Returns an int for fixed-width types, otherwise a Column."""
    if isinstance(data_type, UserDefinedType):
        return _estimate_bytes(unwrap_udt(value), data_type.sqlType())
    if isinstance(data_type, StringType | BinaryType):
        return 2 * WORD_BYTES + coalesce(octet_length(value), lit(0)).cast("bigint")
    if isinstance(data_type, StructType):
        return 2 * WORD_BYTES + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return _estimate_bytes(map_keys(value), keys_type) + _estimate_bytes(
            map_values(value), values_type
        )
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        element_bytes = _estimate_bytes(get(value, 0), data_type.elementType)
        if isinstance(element_bytes, int):
            payload_bytes = element_bytes * array_size(value).cast("bigint")
        else:
            payload_bytes = aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            )
        return 2 * WORD_BYTES + coalesce(payload_bytes, zero)
    return WORD_BYTES


def _has_arrived(observation: Observation) -> bool:
    future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_TIMEOUT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(POLL_SECONDS)
    return future.isCompleted()


def _materialize_with_metrics(
    table: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
    figures: Mapping[str, Column],
) -> Stored:
    row_bytes = lit(WORD_BYTES) + sum(
        _estimate_bytes(table[i], field.dataType)
        for i, field in enumerate(table.schema)
    )
    metric_exprs = {"rows": count("*"), "size": F.sum(row_bytes), **figures}
    aggregates = [expr.alias(name) for name, expr in metric_exprs.items()]
    observation = Observation()
    df = keep(table.observe(observation, *aggregates))
    metrics = (
        dict(observation.get)
        if _has_arrived(observation)
        else df.agg(*aggregates).first().asDict()
    )
    return Stored(df, metrics.pop("rows"), metrics.pop("size") or 0, metrics)


def store(table: DataFrame, **figures: Column) -> Stored:
    """Checkpoint `table` to the shared directory so that it survives executor loss.

    `figures` are aggregates over the whole table; they are computed in the same pass.
    """
    storage.get_shared_dir(table.sparkSession)
    return _materialize_with_metrics(
        table, lambda observed: observed.checkpoint(), figures
    )


def store_as_files(table: DataFrame) -> Stored:
    """Materialize `table` as Parquet in the shared directory. Iterative jobs should call this periodically.

    A checkpoint from `store` retains the optimiser's size estimate, which every join multiplies. After a dozen
    iterations the estimate has millions of digits and planning takes minutes. Files reset it to the actual size.
    """
    spark = table.sparkSession
    output_dir = storage.resolve_output_dir(spark, None)

    def write_and_reload(observed: DataFrame) -> DataFrame:
        observed.write.parquet(output_dir)
        return spark.read.schema(table.schema).parquet(output_dir)

    return _materialize_with_metrics(table, write_and_reload, {})


def ensure_materialized(table: DataFrame | Stored) -> Stored:
    """Checkpoint `table` unless it is already materialized."""
    return table if isinstance(table, Stored) else store(table)
