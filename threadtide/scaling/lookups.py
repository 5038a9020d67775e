"""Looking up every element of an array in a table, such as a text's words in a dictionary.

A join would have to explode the arrays and shuffle all their elements to gather them again, which
moves more data than the texts themselves. A table that is measured to be small is therefore
copied to the executors and applied inside each row, and nothing is shuffled.
"""

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import ArrayType

from threadtide.functions.arrays import collect_sorted_structs
from threadtide.scaling.checkpoints import Stored, ensure_materialized, store
from threadtide.scaling.joins import salted_join


def _broadcast_lookup(elements: Column, table: DataFrame) -> Column:
    # SQL maps are searched entry by entry. An index hashes its keys when first used, and a worker
    # keeps a broadcast from batch to batch, so each worker builds the hash table once.
    keys, values = table.dropna(subset=table.columns[:1]).toArrow().columns
    shared = table.sparkSession.sparkContext.broadcast(
        (pd.Index(keys.to_numpy()), values.combine_chunks())
    )

    @arrow_udf(ArrayType(table.schema[1].dataType))
    def look_up_elements(arrays: pa.Array) -> pa.Array:
        index, indexed_values = shared.value
        distinct = arrays.values.dictionary_encode()
        rows = index.get_indexer(distinct.dictionary.to_numpy(zero_copy_only=False))
        found = indexed_values.take(
            pa.array(rows, mask=rows < 0).take(distinct.indices)
        )
        return pa.ListArray.from_arrays(arrays.offsets, found)

    return look_up_elements(elements)


def _lookup_via_join(
    rows: DataFrame, column: str, table: DataFrame, name: str
) -> DataFrame:
    # The checkpoint fixes the row numbers, so that both sides of the last join see the same ones.
    numbered = store(rows.withColumn("_row", monotonically_increasing_id())).frame
    elements = numbered.select("_row", posexplode(column).alias("position", "key"))
    found = (
        salted_join(elements, table.toDF("key", "value"), "key", "left")
        .groupBy("_row")
        .agg(collect_sorted_structs("position", "value")["value"].alias(name))
    )
    return numbered.join(found, "_row", "left").select(
        *rows.columns, coalesce(name, array()).alias(name)
    )


def lookup_array_values(
    rows: DataFrame, column: str, table: DataFrame | Stored, name: str
) -> DataFrame:
    """Add the array `name`, with the value of each element of the array `column`, or null.

    `table` has two columns: a key, which is unique, and its value.
    """
    table = ensure_materialized(table)
    if table.fits_broadcast:
        return rows.withColumn(name, _broadcast_lookup(col(column), table.frame))
    return _lookup_via_join(rows, column, table.frame, name)
