"""Pearson correlation of selected series with all others, computed by block matrix multiplication."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from threadtide.operators.text.word_lists import WordList
from threadtide.operators.timeseries.series_batches import to_column, to_matrix
from threadtide.scaling.checkpoints import store
from threadtide.scaling.limits import TILE_ROWS

_RESULT_SCHEMA = pa.schema(
    [("term", pa.string()), ("other_term", pa.string()), ("correlation", pa.float64())]
)


def _normalize_rows(tile: pa.Table) -> np.ndarray:
    counts = to_matrix(tile["counts"].combine_chunks())
    centered = counts - counts.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def _correlate_tile(chosen: pa.Table, others: pa.Table) -> pa.Table:
    if not len(chosen) or not len(others):
        return _RESULT_SCHEMA.empty_table()
    with np.errstate(invalid="ignore"):
        correlations = np.clip(
            _normalize_rows(chosen) @ _normalize_rows(others).T, -1, 1
        )
    row_indices, col_indices = np.indices(correlations.shape).reshape(2, -1)
    arrays = [
        chosen["term"].take(row_indices),
        others["term"].take(col_indices),
        to_column(correlations.ravel()),
    ]
    return pa.table(arrays, schema=_RESULT_SCHEMA)


def correlate(series: DataFrame, watchlist: WordList) -> DataFrame:
    """Return (term, other_term, correlation) for each watchlist series against all others; null if either is constant.

    Both sides are hashed into blocks of bounded size and each tile is a small matrix product
    computed in one task, so neither side has to fit on an executor.
    """
    all_series = store(series.select("term", "counts"))
    selected = store(watchlist.keep_rows(all_series.frame, "term"))
    tile_size = TILE_ROWS.of(series.sparkSession)
    num_row_blocks, num_col_blocks = (
        max(1, math.ceil(table.rows / tile_size)) for table in (selected, all_series)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(block_col, pmod(F.hash("term"), lit(num_blocks)))
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .repartition(all_series.tasks(growth=selected.rows), "row", "column")
            .groupBy("row", "column")
        )

    return (
        group_by_tile(selected.frame, "row", num_row_blocks, "column", num_col_blocks)
        .cogroup(
            group_by_tile(
                all_series.frame, "column", num_col_blocks, "row", num_row_blocks
            )
        )
        .applyInArrow(
            _correlate_tile, "term string, other_term string, correlation double"
        )
        .where(col("term") != col("other_term"))
    )
