"""Inner and left joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from threadtide.scaling.checkpoints import Stored, ensure_materialized
from threadtide.scaling.limits import ROWS_PER_TASK

# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/100,000 of the rows and
# is joined without salting.
MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `df` into task-sized buckets.

    Rows of `lookup` are replicated once per salt bucket of their key.
    """
    rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
    hot_keys = broadcast(
        df.groupBy(join_key)
        .count()
        .where(col("count") > rows_per_task)
        .orderBy(desc("count"), join_key)
        .limit(MAX_HOT_KEYS)
        .select(
            join_key, ceil(col("count") / rows_per_task).cast("int").alias("_slices")
        )
    )
    num_buckets = coalesce("_slices", lit(1))
    # Salting by input partition ID also spreads duplicate rows, and is deterministic across retries.
    # Null keys never match, so they can take any salt.
    salt = when(isnull(join_key), spark_partition_id()).otherwise(
        spark_partition_id() % num_buckets
    )
    salted = df.join(hot_keys, join_key, "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [join_key, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame | Stored, join_key: str, how: str = "inner"
) -> DataFrame:
    """Materialize `lookup`, then use a broadcast join if it is small enough and a salted join otherwise."""
    lookup = ensure_materialized(lookup)
    if lookup.fits_broadcast:
        return df.join(broadcast(lookup.frame), join_key, how)
    return salted_join(df, lookup.frame, join_key, how)
