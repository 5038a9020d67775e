"""Per-row value counts for array columns, computed without a shuffle or a row ID.

The counts come from run-length encoding the sorted array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    coalesce,
    col,
    explode,
    get,
    inline_outer,
    lit,
    negative,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)


def with_value_counts(
    rows: DataFrame, elements: Column, values_col: str, counts_col: str
) -> DataFrame:
    """Add the distinct `elements` in ascending order as `values_col`, and their counts as `counts_col`."""
    sorted_values = col("_ordered")
    ends = col("_ends")
    run_ends = array_compact(
        transform(
            sorted_values,
            lambda element, i: when(~element.eqNullSafe(get(sorted_values, i + 1)), i),
        )
    )
    run_lengths = transform(
        ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(-1))
    )
    return (
        rows.withColumn("_ordered", sort_array(elements))
        .withColumn("_ends", run_ends)
        .withColumns(
            {
                values_col: transform(ends, lambda end: sorted_values[end]),
                counts_col: run_lengths,
            }
        )
        .drop("_ordered", "_ends")
    )


def explode_zipped(
    rows: DataFrame, keep: Sequence[str], **arrays: Column | str
) -> DataFrame:
    """Zip and explode equal-length `arrays`, retaining the `keep` columns. The first array must contain no nulls."""
    zipped = arrays_zip(*arrays.values())
    # An inner explode would make Spark add a size filter that evaluates the arrays a second time.
    return (
        rows.select(*keep, inline_outer(zipped))
        .toDF(*keep, *arrays)
        .where(col(next(iter(arrays))).isNotNull())
    )


def explode_top_k(
    rows: DataFrame, keep: Sequence[str], limit: int, **arrays: str
) -> DataFrame:
    """Like `explode_zipped`, but emit only the `limit` positions with the largest values in the first array.

    The other arrays break ties, in ascending order. `place` is the 1-based rank within each input row.
    """
    score_col, *tiebreak_cols = arrays
    zipped = arrays_zip(
        transform(arrays[score_col], negative).alias(score_col),
        *(col(arrays[name]).alias(name) for name in tiebreak_cols),
    )
    return rows.select(
        *keep,
        posexplode(F.slice(sort_array(zipped), 1, limit)).alias("position", "entry"),
    ).select(
        *keep,
        (col("position") + 1).alias("place"),
        negative(f"entry.{score_col}").alias(score_col),
        *(f"entry.{name}" for name in tiebreak_cols),
    )


def where_not_empty(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows whose array `column` is non-empty.

    Spark would push a plain filter below the projections that compute the array, evaluating them twice.
    """
    return rows.withColumn(
        column, explode(F.filter(F.array(column), lambda array: size(array) > 0))
    )
