"""Rankings, running totals and exact quantiles that avoid sorting a large table in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, floor, lit, spark_partition_id, when

from threadtide.scaling.checkpoints import Stored, ensure_materialized, store
from threadtide.scaling.joins import lookup_join

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows, with the 1-based row number `place` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with the 1-based row number as `place`.

    Spark applies the limit in every task before the shuffle, so even a very large group shuffles at most
    `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def running_total(
    df: DataFrame | Stored, order_by: SortOrder, amount: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `amount` through the current row, ordered by `order_by`.

    Large tables are range-partitioned and summed in parallel, with each partition offset by the
    total of the preceding partitions.
    """
    df = ensure_materialized(df)
    frame_bounds = (Window.unboundedPreceding, Window.currentRow)
    if df.fits_one_task:
        global_window = Window.orderBy(*order_by).rowsBetween(*frame_bounds)
        return df.frame.withColumn(output_col, F.sum(amount).over(global_window))

    # Range boundaries are sampled, so checkpoint to keep them consistent across both uses below.
    partitioned = df.frame.repartitionByRange(df.tasks(), *order_by)
    partitioned = store(partitioned.withColumn("_range", spark_partition_id())).frame
    preceding_total = F.sum("_sum").over(Window.orderBy("_range")) - col("_sum")
    offsets = partitioned.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    offsets = offsets.select("_range", preceding_total.alias("_offset"))
    partition_window = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*frame_bounds)
    )
    return (
        lookup_join(partitioned, offsets, "_range")
        .withColumn(output_col, col("_offset") + F.sum(amount).over(partition_window))
        .drop("_range", "_offset")
    )


def with_row_number(df: DataFrame | Stored, order_by: SortOrder) -> DataFrame:
    """Add `place`, a global 1-based row number ordered by `order_by`."""
    return running_total(df, order_by, lit(1), "place")


def with_group_row_number(
    df: DataFrame | Stored, group_col: str, order_by: SortOrder
) -> DataFrame:
    """Add `place`, a 1-based row number within groups of any size. `group_col` must not contain nulls."""
    df = ensure_materialized(df)
    if df.fits_one_task:
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy(*order_by)
        )
        return df.frame.withColumn("place", row_number)

    ranked = with_row_number(df, [group_col, *order_by])
    group_starts = ranked.groupBy(group_col).agg(F.min("place").alias("_first"))
    row_number = (col("place") - col("_first") + 1).cast("int")
    return lookup_join(ranked, group_starts, group_col).select(
        *df.frame.columns, row_number.alias("place")
    )


def _interpolate(position: Column, lower: Column, upper: Column) -> Column:
    """Interpolate linearly at a fractional `position`. Returns exactly `lower` when it equals `upper`."""
    return lower + (upper - lower) * (position - floor(position))


def exact_quantiles(
    df: DataFrame, value_col: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute linearly interpolated quantiles of `value_col` from its cumulative histogram."""
    histogram = store(
        df.where(col(value_col).isNotNull()).groupBy(value_col).count(),
        values=F.sum("count"),
    )
    if not histogram.rows:
        return [None] * len(probabilities)

    def value_at(index: int) -> Column:
        return F.min(when(col("through") > index, col(value_col)))

    positions = [
        probability * (histogram.figures["values"] - 1) for probability in probabilities
    ]
    quantiles = [
        _interpolate(lit(pos), value_at(math.floor(pos)), value_at(math.ceil(pos)))
        for pos in positions
    ]
    return list(
        running_total(histogram, [value_col], col("count"), "through")
        .agg(*quantiles)
        .first()
    )


def rank_with_cutoff(
    df: DataFrame, group_col: str, value_col: str, tiebreak_col: str, probability: float
) -> DataFrame:
    """Add `place` by descending `value_col` within each group, and the group's `probability` quantile as `cutoff`."""
    df = store(df)
    ranked = with_group_row_number(df, group_col, [desc(value_col), tiebreak_col])
    position = probability * (col("count") - 1)
    ascending_index = col("count") - col("place")
    cutoffs = (
        lookup_join(ranked, df.frame.groupBy(group_col).count(), group_col)
        .where(ascending_index.between(floor(position), ceil(position)))
        .groupBy(group_col)
        .agg(
            _interpolate(F.max(position), F.min(value_col), F.max(value_col)).alias(
                "cutoff"
            )
        )
    )
    return lookup_join(ranked, cutoffs, group_col)
