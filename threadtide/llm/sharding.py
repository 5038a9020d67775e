"""Split an ordered table into contiguous shards of roughly equal byte size.

Uses a distributed prefix sum. Rows are range-partitioned by sort key, and only per-partition totals
leave the executors. Their cumulative sums give each partition's starting offset, which is added to
the running sum within that partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from threadtide.llm.common.documents import string_or_empty, unused_column_name
from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.limits import MAX_PARTITIONS

# Per-document overhead in a shard: a 64-bit length field.
FRAMING_BYTES = 8
BYTES_PER_RANGE = 128 * 2**20


def document_bytes() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the framing overhead."""
    return octet_length(string_or_empty("text")).cast("bigint") + FRAMING_BYTES


def _choose_partition_count(checkpoint: Stored) -> int:
    return max(
        checkpoint.tasks(), min(checkpoint.size // BYTES_PER_RANGE, MAX_PARTITIONS)
    )


def _with_prefix_sums(df: DataFrame) -> tuple[DataFrame, int]:
    """Return `df` (order, size, ...) with `bytes_before` and `rows_before` added, and the total size in bytes."""
    # The tag is a tiebreaker that spreads a skewed sort key across partitions. Tags and sampled range
    # bounds would change if recomputed after executor loss, so both steps are checkpointed.
    tagged = store(
        df.withColumn("tag", monotonically_increasing_id()), total=F.sum("size")
    )
    repartitioned_df = tagged.frame.repartitionByRange(
        _choose_partition_count(tagged), "order", "tag"
    )
    ranges = store(repartitioned_df.withColumn("range", spark_partition_id()))

    totals_df = ranges.frame.groupBy("range").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    offsets_df = totals_df.select(
        "range",
        *(
            (F.sum(name).over(Window.orderBy("range")) - col(name)).alias(name)
            for name in ("bytes", "rows")
        ),
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("order", "tag")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums_df = lookup_join(ranges.frame, offsets_df, "range").select(
        *df.columns,
        (col("bytes") + F.sum("size").over(cumulative_window) - col("size")).alias(
            "bytes_before"
        ),
        (col("rows") + row_number().over(cumulative_window) - 1).alias("rows_before"),
    )
    return prefix_sums_df, tagged.figures["total"] or 0


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add `shard` (0 to `num_shards` - 1) and `slot` (the row's zero-based position within its shard).

    Rows are sorted by `order` and split at equal byte intervals, with each row assigned to the shard
    containing its midpoint. A shard therefore deviates from its target size by at most the size of
    the largest row, and can be empty only if a row exceeds the target size.

    `size` defaults to `document_bytes`; a null size counts as 0. Nulls sort first. Tied and
    duplicate rows each get their own slot. Existing `shard` or `slot` columns are overwritten, and
    an empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = coalesce((document_bytes() if size is None else size).cast("bigint"), lit(0))
    prefix_sums_df, total_bytes = _with_prefix_sums(
        df.select(
            struct("*").alias("row"), struct(*order).alias("order"), size.alias("size")
        )
    )
    doubled_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20, 0)")
    shard = call_function(
        "div", doubled_midpoint * num_shards, lit(max(2 * total_bytes, 1))
    )
    sharded_df = prefix_sums_df.withColumn(
        "shard", least(shard, lit(num_shards - 1)).cast("int")
    )

    shard_offsets_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first")
    )
    assignment = struct("shard", (col("rows_before") - col("first")).alias("slot"))
    temp_column = unused_column_name(df)
    return (
        lookup_join(sharded_df, shard_offsets_df, "shard")
        .select(assignment.alias(temp_column), "row.*")
        .withColumns(
            {"shard": col(temp_column)["shard"], "slot": col(temp_column)["slot"]}
        )
        .drop(temp_column)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by `shard`. `output_dir` must not exist.

    A shard may be too large for a single task, so each task writes a range of slots. Reading a
    shard's files in part-number order returns its rows in slot order.
    """
    checkpoint = store(sharded_df)
    repartitioned_df = checkpoint.frame.repartitionByRange(
        _choose_partition_count(checkpoint), "shard", "slot"
    )
    repartitioned_df.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )
